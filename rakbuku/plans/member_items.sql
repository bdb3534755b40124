-- Distinct (member, item) retail purchases 2024-06-01..2025-05-31 with first date.
SELECT trim(member_id) AS member_id, item_id, min(transaction_date) AS first_date
FROM retail_lines
WHERE transaction_date BETWEEN DATE '2024-06-01' AND DATE '2025-05-31'
  AND coalesce(sales_pool, '001') IN ('001') AND coalesce(trim(member_id), '') <> '' AND qty > 0
GROUP BY 1, 2
