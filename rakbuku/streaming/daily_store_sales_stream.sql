-- Daily sales per store over distinct sales lines (the stream's final state).
WITH l AS (SELECT DISTINCT * FROM retail_lines)
SELECT store_id, transaction_date, count(*) AS lines, count(DISTINCT transaction_id) AS transactions,
       CAST(sum(net) AS DECIMAL(28,2)) AS net, CAST(sum(qty) AS DECIMAL(28,2)) AS qty
FROM l GROUP BY store_id, transaction_date
