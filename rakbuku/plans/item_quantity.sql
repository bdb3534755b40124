-- Quantity, lines and amount per product over valid POS sales at all stores.
WITH h AS (
  SELECT * FROM pos_header
  WHERE type IN (2, 19) AND entry_status IN (0, 2)
    AND trans_date BETWEEN DATE '2022-12-01' AND DATE '2025-05-31'
), l AS (
  SELECT DISTINCT * FROM pos_line WHERE transaction_status IN (0, 2)
), c AS (
  SELECT DISTINCT item_id, area_id, item_desc FROM catalog
)
SELECT l.item_id, l.area_id, c.item_desc, CAST(sum(-l.qty) AS DECIMAL(28,2)) AS qty, count(*) AS lines,
       CAST(sum(-l.net_amount) AS DECIMAL(28,2)) AS amount
FROM l JOIN h ON h.transaction_id = l.transaction_id AND h.area_id = l.area_id
JOIN outlets o ON o.store_id = h.store_id AND contains(lower(o.store_name), '')
LEFT JOIN c ON c.item_id = l.item_id AND c.area_id = l.area_id
GROUP BY l.item_id, l.area_id, c.item_desc
