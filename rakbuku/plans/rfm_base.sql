-- Per member: distinct transactions, net and quantity after dropping repeated
-- lines, last date and days to the period end (2023-06-01 .. 2025-05-31).
WITH lines AS (
  SELECT trim(l.member_id) AS member_id, l.transaction_id, l.item_id, l.net, l.qty, l.transaction_date
  FROM retail_lines l
  WHERE l.transaction_date BETWEEN DATE '2023-06-01' AND DATE '2025-05-31'
    AND coalesce(l.sales_pool, '001') = '001'
    AND coalesce(trim(l.member_id), '') <> ''
    AND EXISTS (SELECT 1 FROM member_accounts a
                WHERE a.customer_id = l.customer_id AND a.area_id = l.area_id)
), dedup AS (
  SELECT member_id, transaction_id, item_id, net, qty, max(transaction_date) AS d
  FROM lines GROUP BY member_id, transaction_id, item_id, net, qty
), txn AS (
  SELECT member_id, transaction_id, sum(net) AS net, sum(qty) AS qty, max(d) AS d
  FROM dedup GROUP BY member_id, transaction_id
)
SELECT member_id,
       count(*) AS frequency,
       CAST(sum(net) AS DECIMAL(28,2)) AS monetary,
       CAST(sum(qty) AS DECIMAL(28,2)) AS qty,
       max(d) AS last_date,
       CAST(DATE '2025-05-31' - max(d) AS INTEGER) AS recency_days
FROM txn
GROUP BY member_id
HAVING sum(net) > 0
