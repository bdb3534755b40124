-- Distinct member customers per first-activity month and calendar-month offset.
WITH act AS (
  SELECT DISTINCT coalesce(h.cust_account, h.description) AS customer_id,
         date_trunc('month', CAST(h.created_at AS DATE)) AS month
  FROM pos_header h
  WHERE h.created_at BETWEEN TIMESTAMPTZ '2022-12-01 00:00:00+00' AND TIMESTAMPTZ '2025-05-31 00:00:00+00'
    AND EXISTS (SELECT 1 FROM member_accounts a
                WHERE a.customer_id = coalesce(h.cust_account, h.description) AND a.area_id = h.area_id
                  AND coalesce(trim(a.member_id), '') <> '')
), c AS (
  SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM act
)
SELECT CAST(cohort_month AS DATE) AS cohort_month, strftime(cohort_month, '%B %Y') AS cohort_label,
       CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset,
       count(DISTINCT customer_id) AS active_users
FROM c GROUP BY ALL
