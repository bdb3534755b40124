-- Lines, quantity, amount and buyers of 'Harbor Import' goods per department.
WITH l AS (
  SELECT DISTINCT r.*, k.prod_owner, k.dept_name
  FROM retail_lines r
  JOIN (SELECT DISTINCT item_id, area_id, prod_owner, dept_name FROM catalog) k
    ON k.item_id = r.item_id AND k.area_id = r.area_id
  WHERE r.transaction_date BETWEEN DATE '2024-06-01' AND DATE '2025-05-31' AND k.prod_owner IN ('Harbor Import')
)
SELECT prod_owner, dept_name, count(*) AS lines, CAST(sum(qty) AS DECIMAL(28,2)) AS qty,
       CAST(sum(net) AS DECIMAL(28,2)) AS amount,
       count(DISTINCT CASE WHEN coalesce(trim(member_id), '') <> '' THEN trim(member_id) END) AS buyers
FROM l GROUP BY prod_owner, dept_name
