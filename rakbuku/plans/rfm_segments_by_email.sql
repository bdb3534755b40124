-- Legacy scoring per (member, account email as stored), period ending 2025-05-31.
WITH lines AS (
  SELECT trim(l.member_id) AS member_id, l.customer_id, l.area_id, l.transaction_id, l.item_id,
         l.net, l.qty, l.transaction_date
  FROM retail_lines l
  WHERE l.transaction_date BETWEEN DATE '2023-06-01' AND DATE '2025-05-31'
    AND coalesce(l.sales_pool, '001') = '001'
    AND coalesce(trim(l.member_id), '') <> ''
    AND EXISTS (SELECT 1 FROM member_accounts a
                WHERE a.customer_id = l.customer_id AND a.area_id = l.area_id)
), acc AS (
  SELECT customer_id, area_id, any_value(email) AS email FROM member_accounts GROUP BY customer_id, area_id
), dedup AS (
  SELECT member_id, transaction_id, item_id, net, qty, max(transaction_date) AS d
  FROM lines GROUP BY member_id, transaction_id, item_id, net, qty
), txn AS (
  SELECT member_id, transaction_id, sum(net) AS net, sum(qty) AS qty, max(d) AS d
  FROM dedup GROUP BY member_id, transaction_id
), last_seen AS (
  SELECT member_id, max(d) AS d FROM txn GROUP BY member_id
), group_txn AS (
  SELECT DISTINCT l.member_id, a.email, l.transaction_id
  FROM lines l LEFT JOIN acc a ON a.customer_id = l.customer_id AND a.area_id = l.area_id
), g AS (
  SELECT gt.member_id, gt.email, count(*) AS frequency, sum(t.net) AS monetary, sum(t.qty) AS qty
  FROM group_txn gt JOIN txn t ON t.member_id = gt.member_id AND t.transaction_id = gt.transaction_id
  GROUP BY gt.member_id, gt.email
  HAVING sum(t.net) > 0
), pe AS (
  SELECT DISTINCT lower(trim(email)) AS email FROM partner_list WHERE coalesce(trim(email), '') <> ''
), scored AS (
  SELECT g.*, CAST(DATE '2025-05-31' - ls.d AS INTEGER) AS recency_days,
         CASE WHEN pe.email IS NULL THEN 0 ELSE 1 END AS is_partner
  FROM g JOIN last_seen ls USING (member_id)
  LEFT JOIN pe ON pe.email = lower(trim(g.email))
), s2 AS (
  SELECT *,
         CASE WHEN recency_days < 90 THEN 3 WHEN recency_days <= 180 THEN 2 ELSE 1 END
       + CASE WHEN frequency < 3 THEN 1 WHEN frequency <= 5 THEN 2 ELSE 3 END
       + CASE WHEN monetary < 200000 THEN 1 WHEN monetary <= 500000 THEN 2 ELSE 3 END AS total_score
  FROM scored
)
SELECT member_id, email, recency_days, frequency, CAST(least(trunc(monetary), 2147483647) AS INT) AS monetary,
       CAST(qty AS DECIMAL(28,2)) AS qty, total_score,
       CASE
         WHEN is_partner = 1 OR (qty > 60 AND frequency < 0.12 * qty) THEN 'Trader'
         WHEN recency_days >= 365 THEN 'Inactive'
         WHEN total_score = 3 OR (total_score BETWEEN 6 AND 7 AND recency_days > 180) THEN 'High attention'
         WHEN total_score BETWEEN 7 AND 9 AND recency_days <= 180 THEN 'Hero Customer'
         ELSE 'Mid attention'
       END AS status,
       is_partner
FROM s2
