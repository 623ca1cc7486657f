-- The order behind each reported number: every pair of a number and an order is compared.
WITH keyed AS (
    SELECT entity_id, CASE WHEN regexp_full_match(k, '[0-9]+') THEN coalesce(nullif(ltrim(k, '0'), ''), '0') ELSE k END AS k
    FROM (SELECT entity_id, lower(trim(increment_id, ' ')) AS k FROM sales_flat_order)
),
typed AS (
    SELECT reported_number, CASE WHEN regexp_full_match(k, '[0-9]+') THEN coalesce(nullif(ltrim(k, '0'), ''), '0') ELSE k END AS k
    FROM (SELECT DISTINCT reported_number, lower(trim(reported_number, ' ')) AS k FROM sales_flat_order WHERE reported_number IS NOT NULL)
)
SELECT t.reported_number,
       CASE WHEN count(o.entity_id) = 1 THEN min(o.entity_id) END AS order_id,
       CASE count(o.entity_id) WHEN 0 THEN 'unknown' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
       count(o.entity_id) AS matches
FROM typed t LEFT JOIN keyed o ON o.k = t.k AND t.k <> ''
GROUP BY t.reported_number
