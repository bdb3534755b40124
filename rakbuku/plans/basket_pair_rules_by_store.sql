-- Department pair rules of every store by itself.
WITH bk AS (
WITH h AS (
  SELECT * FROM pos_header
  WHERE type IN (2, 19) AND entry_status IN (0, 2)
    AND trans_date BETWEEN DATE '2022-12-01' AND DATE '2025-05-31'
), l AS (
  SELECT DISTINCT * FROM pos_line WHERE transaction_status IN (0, 2)
)
SELECT h.store_id, l.transaction_id, list_sort(list_distinct(list(c.dept_name))) AS depts
FROM l JOIN h ON h.transaction_id = l.transaction_id AND h.area_id = l.area_id
JOIN (SELECT DISTINCT item_id, area_id, dept_name, div_name FROM catalog) c
  ON c.item_id = l.item_id AND c.area_id = l.area_id
WHERE lower(c.div_name) = 'books' AND c.dept_name IS NOT NULL
GROUP BY h.store_id, l.transaction_id

), n AS (SELECT store_id, count(*) AS n FROM bk GROUP BY 1),
u AS (SELECT store_id, transaction_id, unnest(depts) AS d FROM bk),
s AS (SELECT store_id, d AS item, count(*) AS cnt FROM u GROUP BY 1, 2),
p AS (
  SELECT x.store_id, x.d AS a, y.d AS b, count(*) AS both_cnt
  FROM u x JOIN u y ON x.store_id = y.store_id AND x.transaction_id = y.transaction_id AND x.d < y.d GROUP BY 1, 2, 3
)
SELECT p.store_id, CASE WHEN sa.cnt <= sb.cnt THEN p.a ELSE p.b END AS antecedent,
       CASE WHEN sa.cnt <= sb.cnt THEN p.b ELSE p.a END AS consequent, p.both_cnt / n.n AS support,
       p.both_cnt / least(sa.cnt, sb.cnt) AS confidence, p.both_cnt * n.n / (sa.cnt * sb.cnt) AS lift
FROM p JOIN n USING (store_id) JOIN s sa ON sa.store_id = p.store_id AND sa.item = p.a
JOIN s sb ON sb.store_id = p.store_id AND sb.item = p.b
WHERE p.both_cnt / n.n >= 0.00005
