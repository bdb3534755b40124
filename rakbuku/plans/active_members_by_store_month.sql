-- Referred members buying at their acquiring store, per month (2023-01 .. 2025-05).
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
SELECT strftime(h_date, '%Y-%m') AS month, store_id, store_name, count(DISTINCT cust_account) AS active_members
FROM q WHERE h_date BETWEEN DATE '2023-01-01' AND DATE '2025-05-31'
GROUP BY ALL
