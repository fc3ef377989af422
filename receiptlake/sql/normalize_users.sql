SELECT user_id, state, created_date, last_login, role, active FROM first_users
