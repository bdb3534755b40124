-- Non-trader members who bought in the 2024 June-July season, nothing after 2024-12-31, sales >= 500000.
WITH lines AS (
  SELECT trim(member_id) AS member_id, area_id, transaction_id, net, transaction_date
  FROM retail_lines
  WHERE sales_pool = '001' AND coalesce(trim(member_id), '') <> ''
), g AS (
  SELECT member_id, area_id, count(*) AS transactions, count(DISTINCT transaction_id) AS visits,
         CAST(sum(net) AS DECIMAL(28,2)) AS total_sales, max(transaction_date) AS last_date,
         count(*) FILTER (WHERE transaction_date BETWEEN DATE '2024-06-01' AND DATE '2024-07-31') AS season
  FROM lines GROUP BY member_id, area_id
), c AS (
  SELECT trim(member_id) AS member_id, area_id, customer_name, phone, email,
         row_number() OVER (PARTITION BY trim(member_id), area_id ORDER BY customer_id) AS rn
  FROM member_accounts WHERE coalesce(trim(member_id), '') <> ''
), seg AS (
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
       CAST(trunc(monetary) AS BIGINT) AS monetary,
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
       DATE '2025-05-31' AS period
FROM scored

)
, rows AS (
  SELECT g.member_id, g.area_id, c.customer_name, c.phone, c.email, g.transactions, g.visits, g.total_sales,
         CAST(g.total_sales / g.transactions AS DECIMAL(38,6)) AS average_sales, seg.is_partner
  FROM g JOIN seg ON seg.member_id = g.member_id AND seg.status <> 'Trader'
  LEFT JOIN c ON c.member_id = g.member_id AND c.area_id = g.area_id AND c.rn = 1
  WHERE g.season > 0 AND g.last_date <= DATE '2024-12-31' AND g.total_sales >= 500000
)
SELECT member_id, area_id, customer_name, phone, email, transactions, visits, total_sales, average_sales FROM rows
