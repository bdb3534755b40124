-- Non-partner buyers of ten seed titles who never bought the target title.
WITH nop AS (
WITH mi AS (
  SELECT trim(member_id) AS member_id, item_id, min(transaction_date) AS first_date
  FROM retail_lines
  WHERE transaction_date BETWEEN DATE '2024-06-01' AND DATE '2025-05-31'
    AND coalesce(sales_pool, '001') IN ('001') AND coalesce(trim(member_id), '') <> '' AND qty > 0
  GROUP BY 1, 2
), pm AS (
  SELECT DISTINCT trim(a.member_id) AS member_id FROM member_accounts a
  JOIN (SELECT DISTINCT lower(trim(email)) AS email FROM partner_list WHERE coalesce(trim(email), '') <> '') p
    ON p.email = lower(trim(a.email))
  WHERE coalesce(trim(a.member_id), '') <> ''
)
SELECT * FROM mi WHERE member_id NOT IN (SELECT member_id FROM pm)

), tb AS (
  SELECT DISTINCT trim(member_id) AS member_id FROM retail_lines
  WHERE item_id IN ('IT0100001') AND coalesce(trim(member_id), '') <> ''
)
SELECT member_id, count(DISTINCT item_id) AS seed_items_bought, max(first_date) AS last_seed_date
FROM nop
WHERE item_id IN ('IT0100002', 'IT0100003', 'IT0100004', 'IT0100005', 'IT0100006',
                  'IT0100007', 'IT0100008', 'IT0100009', 'IT0100010', 'IT0100011')
  AND NOT EXISTS (SELECT 1 FROM tb WHERE tb.member_id = nop.member_id)
GROUP BY member_id
