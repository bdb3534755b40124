-- Valid receipts with line count, quantity and amount (sales positive) and buyer.
WITH h AS (
  SELECT * FROM pos_header
  WHERE type IN (2, 19) AND entry_status IN (0, 2) AND coalesce(trim(receipt_id), '') <> ''
    AND trans_date BETWEEN DATE '2022-12-01' AND DATE '2025-05-31'
), l AS (
  SELECT transaction_id, count(*) AS items, CAST(-sum(qty) AS DECIMAL(28,2)) AS qty,
         CAST(-sum(net_amount) AS DECIMAL(28,2)) AS amount
  FROM (SELECT DISTINCT * FROM pos_line WHERE transaction_status IN (0, 2))
  GROUP BY transaction_id
), a AS (
  SELECT DISTINCT customer_id, area_id, nullif(trim(member_id), '') AS member_id FROM member_accounts
)
SELECT h.transaction_id, h.store_id, h.trans_date, h.created_at, a.member_id, l.items, l.qty, l.amount
FROM h JOIN l USING (transaction_id)
LEFT JOIN a ON a.customer_id = h.cust_account AND a.area_id = h.area_id
