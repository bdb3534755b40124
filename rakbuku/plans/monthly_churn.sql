-- Opening, closing, new and stopped referred members and churn rate per store and month.
WITH q AS (
  SELECT h.transaction_id, h.store_id, o.store_name, h.cust_account, h.trans_date AS h_date,
         l.trans_date AS l_date, nullif(trim(a.member_id), '') AS member_id
  FROM pos_header h
  JOIN pos_line l ON l.transaction_id = h.transaction_id
  JOIN (SELECT DISTINCT customer_id, area_id, member_id FROM member_accounts) a
    ON a.customer_id = h.cust_account AND a.area_id = h.area_id
  JOIN outlets o ON o.store_id = h.store_id
  WHERE h.type IN (2, 19) AND h.entry_status IN (0, 2) AND h.cust_account IS NOT NULL
    AND l.transaction_status IN (0, 2) AND coalesce(trim(l.receipt_id), '') <> ''
    AND (lower(h.comment) LIKE 'v%' OR nullif(trim(a.member_id), '') IS NOT NULL)
    AND EXISTS (SELECT 1 FROM member_signups s
                WHERE trim(s.member_id) = nullif(trim(a.member_id), '')
                  AND coalesce(trim(s.referral_from), '') <> '' AND trim(s.referral_from) = h.store_id)
)
, act AS (
  SELECT strftime(h_date, '%Y-%m') AS month, store_id, store_name, count(DISTINCT cust_account) AS active_members
  FROM q WHERE h_date BETWEEN DATE '2023-01-01' AND DATE '2025-05-31' GROUP BY ALL
), f AS (
  SELECT member_id, store_id, store_name, min(least(h_date, l_date)) AS first_date FROM q GROUP BY ALL
), nw AS (
  SELECT strftime(first_date, '%Y-%m') AS month, store_id, store_name, count(DISTINCT member_id) AS new_members
  FROM f WHERE first_date BETWEEN DATE '2023-01-01' AND DATE '2025-05-31' GROUP BY ALL
), m AS (
  SELECT coalesce(act.month, nw.month) AS month, coalesce(act.store_id, nw.store_id) AS store_id,
         coalesce(act.store_name, nw.store_name) AS store_name,
         coalesce(active_members, 0) AS closing, coalesce(new_members, 0) AS new
  FROM act FULL OUTER JOIN nw ON act.month = nw.month AND act.store_id = nw.store_id
), o AS (
  SELECT *, lag(closing) OVER (PARTITION BY store_id ORDER BY month) AS opening FROM m
), s AS (
  SELECT *, opening + new - closing AS stopped FROM o
)
SELECT store_id, store_name, substr(month, 1, 4) AS year, substr(month, 6, 2) AS month_number,
       opening, closing, new, stopped,
       CASE WHEN opening IS NULL THEN NULL
            WHEN opening = 0 THEN CAST(0 AS DECIMAL(5,2))
            ELSE TRY_CAST(sign(stopped) * floor((abs(stopped) * 40000 + (opening + closing))
                                                / (2 * (opening + closing))) / 100.0 AS DECIMAL(5,2))
       END AS churn_rate
FROM s
