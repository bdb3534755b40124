-- One clean contact profile per member from its accounts and earliest registration.
WITH acc AS (
  SELECT trim(member_id) AS member_id, customer_id, area_id, trim(customer_name) AS name,
         nullif(lower(trim(email)), '') AS email,
         CASE WHEN upper(trim(gender)) IN ('F', 'FEMALE') THEN 'F'
              WHEN upper(trim(gender)) IN ('M', 'MALE') THEN 'M' END AS g
  FROM member_accounts WHERE coalesce(trim(member_id), '') <> ''
), agg AS (
  SELECT member_id, count(*) AS accounts, count(DISTINCT area_id) AS areas, min(email) AS email,
         arg_min_null(name, (customer_id, area_id)) AS name
  FROM acc GROUP BY member_id
), gen AS (
  SELECT member_id, arg_min(g, (customer_id, area_id)) AS gender FROM acc WHERE g IS NOT NULL GROUP BY member_id
), su AS (
  SELECT * FROM (
    SELECT trim(member_id) AS member_id, signup_date, nullif(trim(referral_from), '') AS referral_from,
           CASE WHEN birthdate = DATE '1900-01-01' THEN NULL ELSE birthdate END AS birthdate,
           row_number() OVER (PARTITION BY trim(member_id)
                              ORDER BY signup_date, nullif(trim(referral_from), '') NULLS LAST,
                                       CASE WHEN birthdate = DATE '1900-01-01' THEN NULL ELSE birthdate END NULLS LAST) AS rn
    FROM member_signups WHERE coalesce(trim(member_id), '') <> '') WHERE rn = 1
)
SELECT agg.member_id, agg.accounts, agg.areas, agg.name, agg.email, gen.gender, su.signup_date,
       su.referral_from, su.birthdate
FROM agg LEFT JOIN gen USING (member_id) LEFT JOIN su USING (member_id)
