-- Valid POS sale lines (sign flipped) with product, store, region and member.
WITH h AS (
  SELECT * FROM pos_header
  WHERE type IN (2, 19) AND entry_status IN (0, 2)
    AND trans_date BETWEEN DATE '2022-12-01' AND DATE '2025-05-31'
), l AS (
  SELECT DISTINCT * FROM pos_line WHERE transaction_status IN (0, 2)
), c AS (
  SELECT DISTINCT item_id, area_id, item_desc, dept_name FROM catalog
), a AS (
  SELECT DISTINCT customer_id, area_id, member_id FROM member_accounts
)
SELECT l.transaction_id, l.line_num, h.trans_date,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(h.trans_time), '%H:%M:%S') AS trans_time,
       h.store_id, o.store_name, o.region_name, l.item_id, c.item_desc, c.dept_name,
       CAST(-l.qty AS DECIMAL(18,2)) AS qty, CAST(-l.net_amount AS DECIMAL(18,2)) AS net_amount,
       a.member_id
FROM l JOIN h ON h.transaction_id = l.transaction_id AND h.area_id = l.area_id
LEFT JOIN c ON c.item_id = l.item_id AND c.area_id = l.area_id
LEFT JOIN outlets o ON o.store_id = h.store_id
LEFT JOIN a ON a.customer_id = h.cust_account AND a.area_id = h.area_id
