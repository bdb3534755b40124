-- Member sales lines since 2023-01-01 with product hierarchy and unit price.
WITH l AS (
  SELECT DISTINCT * FROM retail_lines
  WHERE transaction_date >= DATE '2023-01-01' AND coalesce(trim(member_id), '') <> ''
)
SELECT l.transaction_id, l.line_num, l.transaction_date, trim(l.member_id) AS member_id, l.item_id,
       c.item_desc, c.dept_name, l.qty, l.net, l.discount, l.promo_name, l.store_id,
       CASE WHEN l.qty <> 0 THEN CAST(l.net / l.qty AS DECIMAL(38,6)) END AS unit_price
FROM l LEFT JOIN (SELECT DISTINCT item_id, area_id, item_desc, dept_name FROM catalog) c
  ON c.item_id = l.item_id AND c.area_id = l.area_id
