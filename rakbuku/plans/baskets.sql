-- Per valid POS receipt, the sorted distinct 'Books' departments bought.
WITH h AS (
  SELECT * FROM pos_header
  WHERE type IN (2, 19) AND entry_status IN (0, 2)
    AND trans_date BETWEEN DATE '2022-12-01' AND DATE '2025-05-31'
), l AS (
  SELECT DISTINCT * FROM pos_line WHERE transaction_status IN (0, 2)
)
SELECT l.transaction_id, list_sort(list_distinct(list(c.dept_name))) AS depts
FROM l JOIN h ON h.transaction_id = l.transaction_id AND h.area_id = l.area_id
JOIN outlets o ON o.store_id = h.store_id AND contains(lower(o.store_name), '')
JOIN (SELECT DISTINCT item_id, area_id, dept_name, div_name FROM catalog) c
  ON c.item_id = l.item_id AND c.area_id = l.area_id
WHERE lower(c.div_name) = 'books' AND c.dept_name IS NOT NULL
GROUP BY l.transaction_id
