-- Members buying 'Harbor Import' goods 2024-06-01..2025-05-31, amount over distinct lines.
WITH l AS (
  SELECT DISTINCT trim(r.member_id) AS member_id, r.transaction_id, r.item_id, r.net, r.qty
  FROM retail_lines r
  JOIN (SELECT DISTINCT item_id, area_id, prod_owner FROM catalog) k ON k.item_id = r.item_id AND k.area_id = r.area_id
  WHERE r.transaction_date BETWEEN DATE '2024-06-01' AND DATE '2025-05-31'
    AND coalesce(r.sales_pool, '001') = '001' AND coalesce(trim(r.member_id), '') <> ''
    AND k.prod_owner IN ('Harbor Import')
), agg AS (
  SELECT member_id, count(DISTINCT transaction_id) AS orders, CAST(sum(qty) AS DECIMAL(28,2)) AS qty,
         CAST(sum(net) AS DECIMAL(28,2)) AS amount
  FROM l GROUP BY member_id HAVING sum(net) > 0
), c AS (
  SELECT * FROM (
    SELECT trim(member_id) AS member_id, customer_name, phone, email,
           row_number() OVER (PARTITION BY trim(member_id) ORDER BY area_id, customer_id) AS rn
    FROM member_accounts WHERE coalesce(trim(member_id), '') <> '') WHERE rn = 1
)
SELECT agg.member_id, c.customer_name, c.phone, c.email, agg.orders, agg.qty, agg.amount
FROM agg LEFT JOIN c USING (member_id)
