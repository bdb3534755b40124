-- Cohorts per (customer, store kind of first purchases); later activity anywhere counts.
WITH act AS (
  SELECT coalesce(h.cust_account, h.description) AS customer_id, o.area,
         date_trunc('month', CAST(h.created_at AS DATE)) AS month
  FROM pos_header h JOIN outlets o ON o.store_id = h.store_id
  WHERE h.created_at BETWEEN TIMESTAMPTZ '2022-12-01 00:00:00+00' AND TIMESTAMPTZ '2025-05-31 00:00:00+00'
    AND EXISTS (SELECT 1 FROM member_accounts a
                WHERE a.customer_id = coalesce(h.cust_account, h.description) AND a.area_id = h.area_id
                  AND coalesce(trim(a.member_id), '') <> '')
), coh AS (
  SELECT customer_id, area, min(month) AS cohort_month FROM act GROUP BY customer_id, area
), m AS (SELECT DISTINCT customer_id, month FROM act)
SELECT coh.area, CAST(coh.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', coh.cohort_month, m.month) AS INTEGER) AS month_offset,
       count(DISTINCT coh.customer_id) AS active_users
FROM coh JOIN m ON m.customer_id = coh.customer_id AND m.month >= coh.cohort_month
GROUP BY ALL
