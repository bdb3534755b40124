-- Registrations per acquiring store and month, and how many later bought.
WITH s AS (
  SELECT * FROM (
    SELECT trim(member_id) AS member_id, trim(referral_from) AS store_id, signup_date,
           row_number() OVER (PARTITION BY trim(member_id) ORDER BY signup_date, trim(referral_from)) AS rn
    FROM member_signups
    WHERE coalesce(trim(referral_from), '') <> '' AND coalesce(trim(member_id), '') <> '') WHERE rn = 1
), b AS (
  SELECT trim(member_id) AS member_id, max(transaction_date) AS last_buy FROM retail_lines
  WHERE coalesce(trim(member_id), '') <> '' GROUP BY 1
)
SELECT store_id, strftime(signup_date, '%Y-%m') AS month, count(*) AS signups,
       count(*) FILTER (WHERE b.last_buy >= s.signup_date) AS buyers,
       count(*) FILTER (WHERE b.last_buy >= s.signup_date) / count(*) AS buyer_share
FROM s LEFT JOIN b USING (member_id) GROUP BY ALL
