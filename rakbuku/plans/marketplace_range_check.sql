-- Every listing with the items of the most similar catalog title, from 0.8 up, and what they sold.
WITH own AS (
  SELECT DISTINCT item_id,
         trim(regexp_replace(regexp_replace(lower(regexp_replace(item_desc, '\[[^\]]*\]|\([^)]*\)', '', 'g')),
                                            '[^\p{L}\p{Nd}_\s\p{Z}]', '', 'g'), '[\s\p{Z}]+', ' ', 'g')) AS title
  FROM catalog
), listed AS (
  SELECT *, regexp_replace(regexp_replace(revenue, '^Rp', ''), '\s', '', 'g') AS r,
         trim(replace(replace(sales, ' terjual', ''), '+', '')) AS u,
         trim(regexp_replace(regexp_replace(lower(regexp_replace(product, '\[[^\]]*\]|\([^)]*\)', '', 'g')),
                                            '[^\p{L}\p{Nd}_\s\p{Z}]', '', 'g'), '[\s\p{Z}]+', ' ', 'g')) AS title
  FROM marketplace_listings
), pairs AS (
  SELECT a.title, b.title AS other, 1 - levenshtein(a.title, b.title) / greatest(length(a.title), length(b.title)) AS similarity
  FROM (SELECT DISTINCT title FROM listed WHERE title <> '') a
  JOIN (SELECT DISTINCT title FROM own WHERE title <> '') b
    ON 5 * least(length(a.title), length(b.title)) >= 4 * greatest(length(a.title), length(b.title))
  WHERE 5 * levenshtein(a.title, b.title) <= greatest(length(a.title), length(b.title))
), best AS (
  FROM pairs QUALIFY rank() OVER (PARTITION BY title ORDER BY similarity DESC) = 1
), sold AS (
  SELECT item_id, sum(qty) AS qty, sum(net) AS net
  FROM (SELECT DISTINCT ON (transaction_id, line_num) * FROM retail_lines
        WHERE transaction_date BETWEEN DATE '2022-12-01' AND DATE '2025-05-31')
  GROUP BY item_id
), matched AS (
  SELECT title, any_value(similarity) AS similarity, list_sort(list(item_id)) AS item_ids,
         coalesce(sum(qty), 0) AS own_qty, coalesce(sum(net), 0) AS own_net
  FROM (SELECT DISTINCT b.title, b.similarity, o.item_id FROM best b JOIN own o ON o.title = b.other)
  LEFT JOIN sold USING (item_id) GROUP BY title
)
SELECT listing_id, product,
       CASE category WHEN 'Buku' THEN 'Books' WHEN 'Alat Tulis & Hobi' THEN 'Stationery & Hobby' ELSE category END AS category,
       CAST(CASE WHEN regexp_matches(r, '(?i)jt$')
                 THEN TRY_CAST(replace(regexp_replace(r, '(?i)jt$', ''), ',', '.') AS DECIMAL(24,6)) * 1000000
                 ELSE TRY_CAST(replace(r, '.', '') AS DECIMAL(24,6)) END AS DOUBLE) AS revenue,
       CAST(CASE WHEN u = '' THEN NULL
                 WHEN regexp_matches(u, '(?i)rb$')
                 THEN TRY_CAST(replace(regexp_replace(u, '(?i)rb$', ''), ',', '.') AS DECIMAL(24,6)) * 1000
                 ELSE TRY_CAST(replace(u, ',', '.') AS DECIMAL(24,6)) END AS DOUBLE) AS units_sold,
       item_ids, similarity, own_qty, own_net
FROM listed LEFT JOIN matched USING (title)
