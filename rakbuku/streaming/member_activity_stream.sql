-- Per-member first and last purchase date, distinct transactions and net (the stream's final state).
WITH l AS (SELECT DISTINCT * FROM retail_lines WHERE coalesce(trim(member_id), '') <> '')
SELECT trim(member_id) AS member_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(DISTINCT transaction_id) AS transactions, CAST(sum(net) AS DECIMAL(28,2)) AS net
FROM l GROUP BY 1
