-- Departments bought from on ever later dates, up to three, followed by 1% of the members or more.
WITH bought AS (
  SELECT DISTINCT trim(l.member_id) AS member_id, l.transaction_date AS d, c.dept_name AS dept
  FROM retail_lines l JOIN catalog c ON c.item_id = l.item_id AND c.area_id = l.area_id
  WHERE l.transaction_date BETWEEN DATE '2022-12-01' AND DATE '2025-05-31'
    AND l.qty > 0 AND coalesce(trim(l.member_id), '') <> ''
), one AS (
  SELECT member_id, [dept] AS departments, min(d) AS done FROM bought GROUP BY ALL
), two AS (
  SELECT member_id, list_append(departments, dept) AS departments, min(d) AS done
  FROM one JOIN bought USING (member_id) WHERE d > done GROUP BY ALL
), three AS (
  SELECT member_id, list_append(departments, dept) AS departments, min(d) AS done
  FROM two JOIN bought USING (member_id) WHERE d > done GROUP BY ALL
), counted AS (
  SELECT departments, count(*) AS members
  FROM (FROM one UNION ALL FROM two UNION ALL FROM three) GROUP BY departments
), total AS (SELECT count(DISTINCT member_id) AS n FROM bought)
SELECT s.departments, s.members, s.members / n AS support, s.members / b.members AS confidence
FROM counted s JOIN counted b ON b.departments = s.departments[:-2], total
WHERE len(s.departments) > 1 AND s.members / n >= 0.01
