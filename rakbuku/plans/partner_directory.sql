-- Partner emails with the member ids and smallest phone of matching accounts.
WITH p AS (
  SELECT lower(trim(email)) AS email, min(partner_name) AS partner_name FROM partner_list
  WHERE coalesce(trim(email), '') <> '' GROUP BY 1
), a AS (
  SELECT lower(trim(email)) AS email, trim(member_id) AS member_id, min(phone) AS phone
  FROM member_accounts
  WHERE coalesce(trim(member_id), '') <> '' AND coalesce(trim(email), '') <> ''
  GROUP BY 1, 2
)
SELECT p.email, p.partner_name, a.member_id, a.phone FROM p LEFT JOIN a USING (email)
