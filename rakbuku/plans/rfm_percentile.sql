-- Members scored 1-3 against the population's own tertile cut-offs.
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
), base AS (
  SELECT member_id, count(*) AS frequency, sum(net) AS monetary, sum(qty) AS qty,
         CAST(DATE '2025-05-31' - max(d) AS INTEGER) AS recency_days
  FROM txn GROUP BY member_id HAVING sum(net) > 0
), cut AS (
SELECT quantile_cont(CAST(recency_days AS DOUBLE), 0.3333) AS r_33,
       quantile_cont(CAST(recency_days AS DOUBLE), 0.6666) AS r_67,
       quantile_cont(CAST(frequency AS DOUBLE), 0.6667) AS f_33,
       quantile_cont(CAST(frequency AS DOUBLE), 0.3334) AS f_67,
       quantile_cont(CAST(monetary AS DOUBLE), 0.6667) AS m_33,
       quantile_cont(CAST(monetary AS DOUBLE), 0.3334) AS m_67
FROM base
), s AS (
SELECT b.member_id, b.recency_days, b.frequency, CAST(b.monetary AS DECIMAL(28,2)) AS monetary,
       CASE WHEN recency_days <= r_33 THEN 3 WHEN recency_days <= r_67 THEN 2 ELSE 1 END AS r_score,
       CASE WHEN frequency <= f_67 THEN 1 WHEN frequency <= f_33 THEN 2 ELSE 3 END AS f_score,
       CASE WHEN monetary <= m_67 THEN 1 WHEN monetary <= m_33 THEN 2 ELSE 3 END AS m_score
FROM base b CROSS JOIN cut
)
SELECT *, r_score + f_score + m_score AS total_score FROM s
