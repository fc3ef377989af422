SELECT rtrim(upper(status)) AS status,
       CAST(sum(CAST(total_spent AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS avg_spend
FROM receipts
WHERE rtrim(upper(status)) IN ('ACCEPTED', 'REJECTED')
GROUP BY rtrim(upper(status))
