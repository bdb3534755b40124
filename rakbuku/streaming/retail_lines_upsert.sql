-- Per line key the row with the greatest loaded_at (the merged table after all batches).
SELECT transaction_id, line_num, arg_max(transaction_date, loaded_at) AS transaction_date,
       arg_max(member_id, loaded_at) AS member_id, arg_max(item_id, loaded_at) AS item_id,
       arg_max(qty, loaded_at) AS qty, arg_max(net, loaded_at) AS net, arg_max(store_id, loaded_at) AS store_id,
       max(loaded_at) AS loaded_at
FROM retail_lines GROUP BY transaction_id, line_num
