-- Valid distinct sales lines with member id trimmed ('' -> null) and channel null -> '001'.
SELECT DISTINCT transaction_id, line_num, transaction_date, nullif(trim(member_id), '') AS member_id,
       customer_id, area_id, item_id, qty, net, discount, promo_name, store_id,
       coalesce(sales_pool, '001') AS sales_pool, loaded_at
FROM retail_lines
WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL AND customer_id IS NOT NULL
  AND area_id IS NOT NULL AND item_id IS NOT NULL AND qty IS NOT NULL AND net IS NOT NULL
  AND transaction_date <= CAST(loaded_at AS DATE)
