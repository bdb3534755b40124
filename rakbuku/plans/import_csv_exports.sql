-- Good lines of CSV exports, their fields in the column order of the table that each file feeds.
WITH lines AS (
  SELECT file_name, line_num, line, regexp_replace(line, '^\x{FEFF}', '') AS clean,
         regexp_full_match(regexp_replace(line, '^\x{FEFF}', ''), '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS good
  FROM export_lines),
cells AS (
  SELECT *, list_transform(regexp_extract_all(',' || clean, ',("(?:[^"]|"")*"|[^",]*)', 1), lambda f: trim(
    CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)) AS fields
  FROM lines WHERE good),
headers AS (
  SELECT file_name, list_transform(fields, lambda f: lower(f)) AS names FROM cells WHERE line_num = 1),
kinds AS (
  SELECT *, CASE WHEN list_contains(names, 'response_id') THEN 'survey' WHEN list_contains(names, 'listing_id') THEN 'listing'
                 WHEN list_contains(names, 'customer_name') THEN 'name' END AS kind
  FROM headers),
wanted AS (
  SELECT 'survey' AS kind, ['response_id', 'products_bought', 'purchase_motives', 'hobbies', 'interests', 'shop_channel',
                            'statement_1', 'statement_2', 'statement_3', 'statement_4'] AS columns
  UNION ALL SELECT 'listing', ['listing_id', 'product', 'category', 'revenue', 'sales', 'shop_name']
  UNION ALL SELECT 'name', ['customer_name', 'gender']),
ordered AS (
  SELECT c.file_name, c.line_num, k.kind,
         list_transform(w.columns, lambda n: nullif(c.fields[list_position(k.names, n)], '')) AS fields
  FROM cells c JOIN kinds k USING (file_name) JOIN wanted w USING (kind)
  WHERE c.line_num > 1 AND trim(c.line) <> '' AND len(c.fields) = len(k.names))
SELECT file_name, line_num, kind, fields FROM ordered
WHERE kind = 'name' OR regexp_full_match(fields[1], '[0-9]+')
