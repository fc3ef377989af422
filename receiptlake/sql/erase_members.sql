, erased AS (SELECT user_id FROM users WHERE NOT active AND user_id IS NOT NULL),
gone AS (SELECT receipt_id FROM receipts WHERE user_id IN (SELECT user_id FROM erased))
SELECT 'users', count(*) FILTER (user_id IN (SELECT user_id FROM erased)), count(*) FILTER (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM erased)) FROM users
UNION ALL
SELECT 'receipts', count(*) FILTER (receipt_id IN (SELECT receipt_id FROM gone)), count(*) FILTER (receipt_id NOT IN (SELECT receipt_id FROM gone)) FROM receipts
UNION ALL
SELECT 'items', count(*) FILTER (receipt_id IN (SELECT receipt_id FROM gone)), count(*) FILTER (receipt_id NOT IN (SELECT receipt_id FROM gone)) FROM items
