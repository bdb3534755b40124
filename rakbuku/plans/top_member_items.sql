-- Top 100 products by member quantity 2024-06-01..2025-05-31 (ties by item id).
WITH l AS (
  SELECT DISTINCT * FROM retail_lines
  WHERE transaction_date BETWEEN DATE '2024-06-01' AND DATE '2025-05-31'
    AND coalesce(trim(member_id), '') <> '' AND qty > 0
), a AS (
  SELECT l.item_id, min(c.item_desc) AS item_desc, CAST(sum(l.qty) AS DECIMAL(28,2)) AS qty,
         count(DISTINCT trim(l.member_id)) AS buyers
  FROM l JOIN (SELECT DISTINCT item_id, area_id, item_desc FROM catalog) c
    ON c.item_id = l.item_id AND c.area_id = l.area_id
  GROUP BY l.item_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY qty DESC, item_id) AS INTEGER) AS rank, item_id, item_desc, qty, buyers
  FROM a) WHERE rank <= 100
