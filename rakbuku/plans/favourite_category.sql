-- Every member's tied favourite 'dept / class / subclass' label by line count.
WITH l AS (
  SELECT trim(r.member_id) AS member_id,
         coalesce(c.dept_name, '') || ' / ' || coalesce(c.class_name, '') || ' / ' || coalesce(c.subclass_name, '') AS category
  FROM retail_lines r
  JOIN (SELECT DISTINCT item_id, area_id, dept_name, class_name, subclass_name FROM catalog) c
    ON c.item_id = r.item_id AND c.area_id = r.area_id
  WHERE r.transaction_date BETWEEN DATE '2024-06-01' AND DATE '2025-05-31'
    AND coalesce(trim(r.member_id), '') <> ''
)
SELECT member_id, category, lines FROM (
  SELECT member_id, category, count(*) AS lines, max(count(*)) OVER (PARTITION BY member_id) AS mx
  FROM l GROUP BY member_id, category) WHERE lines = mx
