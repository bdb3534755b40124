-- Cleaned member names (brackets removed, spaces collapsed, words capitalised) split into parts.
WITH one AS (
  SELECT * FROM (
    SELECT trim(member_id) AS member_id, customer_name,
           row_number() OVER (PARTITION BY trim(member_id) ORDER BY customer_id, area_id) AS rn
    FROM member_accounts WHERE customer_name IS NOT NULL AND coalesce(trim(member_id), '') <> '') WHERE rn = 1
), c AS (
  SELECT member_id,
         trim(regexp_replace(regexp_replace(customer_name, '\[[^\]]*\]|\([^)]*\)', '', 'g'), '[\s\p{Z}]+', ' ', 'g')) AS s
  FROM one
), t AS (
  SELECT member_id,
         array_to_string(list_transform(string_split(s, ' '),
                                        lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS name_clean
  FROM c
), w AS (
  SELECT member_id, name_clean, CASE WHEN name_clean = '' THEN [] ELSE string_split(name_clean, ' ') END AS ws FROM t
)
SELECT member_id, name_clean,
       CASE WHEN len(ws) >= 1 THEN ws[1] END AS first_name,
       CASE WHEN len(ws) >= 2 THEN ws[2] END AS second_name,
       CASE WHEN len(ws) >= 3 THEN ws[3] END AS third_name,
       CASE WHEN len(ws) >= 4 THEN ws[4] END AS fourth_name,
       CASE WHEN len(ws) >= 2 THEN ws[len(ws)] END AS last_name,
       regexp_full_match(name_clean, '[A-Za-z0-9 .''"-]*') AS valid
FROM w
