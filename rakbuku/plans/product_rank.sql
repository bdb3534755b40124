-- Book listings without stationery words, ranked by revenue (nulls last, then listing id).
WITH src AS (
SELECT listing_id, product,
       CASE category WHEN 'Buku' THEN 'Books' WHEN 'Alat Tulis & Hobi' THEN 'Stationery & Hobby' ELSE category END AS category,
       CAST(CASE WHEN regexp_matches(r, '(?i)jt$')
                 THEN TRY_CAST(replace(regexp_replace(r, '(?i)jt$', ''), ',', '.') AS DECIMAL(24,6)) * 1000000
                 ELSE TRY_CAST(replace(r, '.', '') AS DECIMAL(24,6)) END AS DOUBLE) AS revenue,
       CAST(CASE WHEN u = '' THEN NULL
                 WHEN regexp_matches(u, '(?i)rb$')
                 THEN TRY_CAST(replace(regexp_replace(u, '(?i)rb$', ''), ',', '.') AS DECIMAL(24,6)) * 1000
                 ELSE TRY_CAST(replace(u, ',', '.') AS DECIMAL(24,6)) END AS DOUBLE) AS units_sold,
       shop_name, 'marketplace' AS source
FROM (SELECT *, regexp_replace(regexp_replace(revenue, '^Rp', ''), '\s', '', 'g') AS r,
             trim(replace(replace(sales, ' terjual', ''), '+', '')) AS u
      FROM marketplace_listings)

)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, listing_id) AS INTEGER) AS rank,
       listing_id, product, revenue, units_sold
FROM src
WHERE category = 'Books' AND product IS NOT NULL
  AND NOT regexp_matches(product, '(?i)\b(notebook|pencil|pen|eraser|ruler|stapler|marker|crayon|sticker)\b')
