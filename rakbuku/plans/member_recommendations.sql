-- The ten best products for each member among the twenty nearest neighbours of what it bought.
WITH mi AS (
  SELECT DISTINCT trim(member_id) AS member_id, item_id
  FROM retail_lines
  WHERE transaction_date BETWEEN DATE '2024-06-01' AND DATE '2025-05-31'
    AND coalesce(sales_pool, '001') = '001' AND coalesce(trim(member_id), '') <> '' AND qty > 0
    AND trim(member_id) NOT IN (
      SELECT trim(a.member_id) FROM member_accounts a JOIN partner_list p ON lower(trim(p.email)) = lower(trim(a.email))
      WHERE trim(p.email) <> '' AND trim(a.member_id) <> '')
), buyers AS (
  SELECT item_id, count(*) AS n FROM mi GROUP BY 1
), both_bought AS (
  SELECT x.item_id AS a, y.item_id AS b, count(*) AS n
  FROM mi x JOIN mi y ON x.member_id = y.member_id AND x.item_id <> y.item_id GROUP BY 1, 2
), near AS (
  SELECT a, b, CAST(round(p.n / sqrt(ba.n * bb.n), 6) AS DECIMAL(18, 6)) AS similarity
  FROM both_bought p JOIN buyers ba ON ba.item_id = a JOIN buyers bb ON bb.item_id = b
  QUALIFY row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) <= 20
), scores AS (
  SELECT mi.member_id, near.b AS item_id, CAST(sum(similarity) AS DECIMAL(18, 6)) AS score
  FROM mi JOIN near ON near.a = mi.item_id
  WHERE NOT EXISTS (SELECT 1 FROM mi o WHERE o.member_id = mi.member_id AND o.item_id = near.b)
  GROUP BY 1, 2
)
SELECT member_id, item_id, row_number() OVER (PARTITION BY member_id ORDER BY score DESC, item_id) AS position, score
FROM scores QUALIFY position <= 10
