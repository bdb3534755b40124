-- Every member's tied favourite department, class and subclass by line count.
WITH l AS (
  SELECT trim(r.member_id) AS member_id, c.dept_name, c.class_name, c.subclass_name
  FROM retail_lines r
  JOIN (SELECT DISTINCT item_id, area_id, dept_name, class_name, subclass_name FROM catalog) c
    ON c.item_id = r.item_id AND c.area_id = r.area_id
  WHERE r.transaction_date BETWEEN DATE '2024-06-01' AND DATE '2025-05-31'
    AND coalesce(trim(r.member_id), '') <> ''
), d AS (
  SELECT member_id, dept_name, n AS dept_lines FROM (
    SELECT member_id, dept_name, count(*) AS n, max(count(*)) OVER (PARTITION BY member_id) AS mx
    FROM l WHERE dept_name IS NOT NULL GROUP BY member_id, dept_name) WHERE n = mx
), k AS (
  SELECT member_id, class_name, n AS class_lines FROM (
    SELECT member_id, class_name, count(*) AS n, max(count(*)) OVER (PARTITION BY member_id) AS mx
    FROM l WHERE class_name IS NOT NULL GROUP BY member_id, class_name) WHERE n = mx
), s AS (
  SELECT member_id, subclass_name, n AS subclass_lines FROM (
    SELECT member_id, subclass_name, count(*) AS n, max(count(*)) OVER (PARTITION BY member_id) AS mx
    FROM l WHERE subclass_name IS NOT NULL GROUP BY member_id, subclass_name) WHERE n = mx
), m AS (SELECT DISTINCT member_id FROM l)
SELECT m.member_id, d.dept_name, d.dept_lines, k.class_name, k.class_lines, s.subclass_name, s.subclass_lines
FROM m LEFT JOIN d USING (member_id) LEFT JOIN k USING (member_id) LEFT JOIN s USING (member_id)
