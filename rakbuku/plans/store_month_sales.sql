-- Monthly net, transactions and member share per store over distinct sales lines.
WITH l AS (
  SELECT DISTINCT * FROM retail_lines WHERE transaction_date BETWEEN DATE '2022-12-01' AND DATE '2025-05-31'
)
SELECT l.store_id, CAST(date_trunc('month', l.transaction_date) AS DATE) AS month, o.region_name,
       CAST(sum(l.net) AS DECIMAL(28,2)) AS net, count(DISTINCT l.transaction_id) AS transactions,
       count(DISTINCT CASE WHEN coalesce(trim(l.member_id), '') <> '' THEN l.transaction_id END) AS member_transactions,
       count(DISTINCT CASE WHEN coalesce(trim(l.member_id), '') <> '' THEN l.transaction_id END)
         / count(DISTINCT l.transaction_id) AS member_share
FROM l LEFT JOIN outlets o ON o.store_id = l.store_id
GROUP BY ALL
