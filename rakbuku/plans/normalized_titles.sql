-- Titles without bracketed spans and punctuation, lower-cased, single-spaced.
SELECT listing_id, product,
       trim(regexp_replace(regexp_replace(lower(regexp_replace(product, '\[[^\]]*\]|\([^)]*\)', '', 'g')),
                                                '[^\p{L}\p{Nd}_\s\p{Z}]', '', 'g'),
                           '[\s\p{Z}]+', ' ', 'g')) AS title_norm
FROM marketplace_listings WHERE product IS NOT NULL
