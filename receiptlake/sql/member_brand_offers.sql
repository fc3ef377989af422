, bought AS (SELECT DISTINCT user_id, name FROM item_brand_lines WHERE user_id IS NOT NULL AND name IS NOT NULL),
buyers AS (SELECT name, count(*) AS n FROM bought GROUP BY name),
likeness AS (
    SELECT a.name, b.name AS other, count(*) / sqrt(any_value(x.n)::DOUBLE * any_value(y.n)) AS likeness
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.name <> b.name
    JOIN buyers x ON x.name = a.name JOIN buyers y ON y.name = b.name
    GROUP BY a.name, b.name
),
scores AS (
    SELECT b.user_id, l.other AS name, sum(l.likeness) AS score
    FROM bought b JOIN likeness l USING (name)
    WHERE (b.user_id, l.other) NOT IN (SELECT (user_id, name) FROM bought)
    GROUP BY b.user_id, l.other
),
gaps AS (SELECT *, coalesce(lag(score) OVER (PARTITION BY user_id ORDER BY score DESC, name) - score >= 1e-9, true) AS lower FROM scores),
ties AS (SELECT *, count(*) FILTER (WHERE lower) OVER (PARTITION BY user_id ORDER BY score DESC, name ROWS UNBOUNDED PRECEDING) AS tie FROM gaps),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY tie, name) AS offer_rank FROM ties)
SELECT user_id, offer_rank, name, score FROM ranked WHERE offer_rank <= 5
