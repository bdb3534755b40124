-- Spending from 2025-03-01 to 2025-05-29 of members who bought with a promotion from 2024-12-01 to
-- 2025-02-28, beside that of members with equal scores on 2024-11-30 who bought without any.
WITH visits AS (
  SELECT trim(member_id) AS member_id, transaction_id, sum(net) AS net, sum(qty) AS qty, max(d) AS d
  FROM (SELECT member_id, transaction_id, item_id, net, qty, max(transaction_date) AS d
        FROM (SELECT trim(member_id) AS member_id, transaction_id, item_id, net, qty, transaction_date
              FROM retail_lines l SEMI JOIN member_accounts a ON a.customer_id = l.customer_id AND a.area_id = l.area_id
              WHERE transaction_date BETWEEN DATE '2024-11-30' - 730 AND DATE '2024-11-30'
                AND coalesce(sales_pool, '001') = '001' AND trim(member_id) <> '')
        GROUP BY ALL)
  GROUP BY ALL
), partners AS (
  SELECT DISTINCT trim(member_id) AS member_id FROM member_accounts
  WHERE lower(trim(email)) IN (SELECT lower(trim(email)) FROM partner_list WHERE trim(email) <> '')
), scored AS (
  SELECT member_id,
         CASE WHEN DATE '2024-11-30' - max(d) < 90 THEN 3 WHEN DATE '2024-11-30' - max(d) <= 180 THEN 2 ELSE 1 END * 100
         + CASE WHEN count(*) < 3 THEN 1 WHEN count(*) <= 5 THEN 2 ELSE 3 END * 10
         + CASE WHEN sum(net) < 200000 THEN 1 WHEN sum(net) <= 500000 THEN 2 ELSE 3 END AS scores,
         member_id IN (FROM partners) OR (sum(qty) > 60 AND count(*) < 0.12 * sum(qty)) AS trader
  FROM visits GROUP BY member_id HAVING sum(net) > 0
), lines AS (
  SELECT DISTINCT ON (transaction_id, line_num) trim(member_id) AS member_id, transaction_date AS d, qty, net,
         nullif(trim(promo_name), '') AS promo_name
  FROM retail_lines WHERE trim(member_id) <> ''
), bought AS (
  SELECT DISTINCT member_id, promo_name FROM lines
  WHERE qty > 0 AND d BETWEEN DATE '2024-12-01' AND DATE '2025-02-28'
), members AS (
  SELECT b.member_id, coalesce(any_value(scores), 0) AS scores, count(promo_name) = 0 AS control,
         coalesce((SELECT sum(net) FROM lines l WHERE l.member_id = b.member_id
                   AND d BETWEEN DATE '2025-03-01' AND DATE '2025-05-29'), 0) AS later
  FROM bought b LEFT JOIN scored s ON s.member_id = b.member_id
  WHERE NOT coalesce(trader, false) GROUP BY b.member_id
), controls AS (
  SELECT scores, avg(later) AS expected FROM members WHERE control GROUP BY scores
)
SELECT promo_name, count(*) AS buyers, count(expected) AS matched,
       avg(later) FILTER (expected IS NOT NULL) AS mean_net, avg(expected) AS expected_net,
       mean_net - expected_net AS uplift
FROM bought JOIN members USING (member_id) LEFT JOIN controls USING (scores)
WHERE promo_name IS NOT NULL GROUP BY promo_name
