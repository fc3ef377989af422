SELECT user_id,
       arg_min(row(state), row(export_file, line_no))[1] AS first_state,
       arg_max(row(state), row(export_file, line_no))[1] AS latest_state,
       arg_min(row(role), row(export_file, line_no))[1] AS first_role,
       arg_max(row(role), row(export_file, line_no))[1] AS latest_role,
       count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) AS state_count,
       count(DISTINCT role) + max(CASE WHEN role IS NULL THEN 1 ELSE 0 END) AS role_count
FROM user_rows
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING state_count > 1 OR role_count > 1
