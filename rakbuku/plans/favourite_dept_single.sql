-- One favourite department per member: most lines, then larger net, then name.
WITH l AS (
  SELECT trim(r.member_id) AS member_id, c.dept_name, r.net
  FROM retail_lines r
  JOIN (SELECT DISTINCT item_id, area_id, dept_name FROM catalog) c
    ON c.item_id = r.item_id AND c.area_id = r.area_id
  WHERE r.transaction_date BETWEEN DATE '2024-06-01' AND DATE '2025-05-31'
    AND coalesce(trim(r.member_id), '') <> '' AND c.dept_name IS NOT NULL
)
SELECT member_id, dept_name, lines FROM (
  SELECT member_id, dept_name, count(*) AS lines,
         row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, sum(net) DESC, dept_name) AS rn
  FROM l GROUP BY member_id, dept_name) WHERE rn = 1
