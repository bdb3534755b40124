-- rfm_segments for every month end from 2024-06-30 to 2025-05-31.
SELECT period, member_id, recency_days, frequency, monetary, total_score, status, is_partner FROM (
WITH periods AS (
  SELECT CAST(last_day(m) AS DATE) AS period
  FROM range(DATE '2024-06-01', DATE '2025-05-02', INTERVAL 1 MONTH) t(m)
), lines AS (
  SELECT p.period, trim(l.member_id) AS member_id, l.transaction_id, l.item_id, l.net, l.qty, l.transaction_date
  FROM retail_lines l
  JOIN periods p ON l.transaction_date BETWEEN p.period - INTERVAL 730 DAY AND p.period
  WHERE true
    AND coalesce(l.sales_pool, '001') = '001'
    AND coalesce(trim(l.member_id), '') <> ''
    AND EXISTS (SELECT 1 FROM member_accounts a
                WHERE a.customer_id = l.customer_id AND a.area_id = l.area_id)
), dedup AS (
  SELECT period, member_id, transaction_id, item_id, net, qty, max(transaction_date) AS d
  FROM lines GROUP BY period, member_id, transaction_id, item_id, net, qty
), txn AS (
  SELECT period, member_id, transaction_id, sum(net) AS net, sum(qty) AS qty, max(d) AS d
  FROM dedup GROUP BY period, member_id, transaction_id
), base AS (
  SELECT period, member_id, count(*) AS frequency, sum(net) AS monetary, sum(qty) AS qty,
         CAST(period - max(d) AS INTEGER) AS recency_days
  FROM txn GROUP BY period, member_id HAVING sum(net) > 0
), partners AS (
  SELECT DISTINCT trim(a.member_id) AS member_id
  FROM member_accounts a
  JOIN (SELECT DISTINCT lower(trim(email)) AS email FROM partner_list
        WHERE coalesce(trim(email), '') <> '') p
    ON lower(trim(a.email)) = p.email
  WHERE coalesce(trim(a.member_id), '') <> ''
), scored AS (
  SELECT b.*,
         CASE WHEN recency_days < 90 THEN 3 WHEN recency_days <= 180 THEN 2 ELSE 1 END AS r_score,
         CASE WHEN frequency < 3 THEN 1 WHEN frequency <= 5 THEN 2 ELSE 3 END AS f_score,
         CASE WHEN monetary < 200000 THEN 1 WHEN monetary <= 500000 THEN 2 ELSE 3 END AS m_score,
         CASE WHEN p.member_id IS NULL THEN 0 ELSE 1 END AS is_partner
  FROM base b LEFT JOIN partners p USING (member_id)
)
SELECT member_id, recency_days, frequency,
       CAST(least(trunc(monetary), 2147483647) AS INT) AS monetary,
       CAST(qty AS DECIMAL(28,2)) AS qty,
       r_score, f_score, m_score, r_score + f_score + m_score AS total_score,
       CASE
         WHEN is_partner = 1 OR (qty > 60 AND frequency < 0.12 * qty) THEN 'Trader'
         WHEN recency_days >= 365 THEN 'Inactive'
         WHEN r_score + f_score + m_score = 3
              OR (r_score + f_score + m_score BETWEEN 6 AND 7 AND recency_days > 180) THEN 'High attention'
         WHEN r_score + f_score + m_score BETWEEN 7 AND 9 AND recency_days <= 180 THEN 'Hero Customer'
         ELSE 'Mid attention'
       END AS status,
       is_partner,
       period
FROM scored

)