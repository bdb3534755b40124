-- One row per combination of single answers, later columns varying fastest.
WITH lab AS (
SELECT response_id,
       list_sort(list_distinct(list_transform(list_filter(list_transform(string_split(coalesce(products_bought, ''), ';'), lambda x: trim(x)), lambda x: x <> ''), lambda x: coalesce(list_filter(['Art supplies', 'Children''s books', 'Comics', 'Gadget accessories', 'Home decor', 'Novels', 'Office supplies', 'Planners, agendas & journals', 'Stationery', 'Textbooks', 'Toys'], lambda k: lower(k) = lower(x))[1], x)))) AS products_bought,
       list_sort(list_distinct(list_transform(list_filter(list_transform(string_split(coalesce(purchase_motives, ''), ';'), lambda x: trim(x)), lambda x: x <> ''), lambda x: coalesce(list_filter(['Gift for someone', 'Hobby', 'New releases', 'Price & promotions', 'Recommendation from friends', 'School needs', 'Store ambience', 'Work needs'], lambda k: lower(k) = lower(x))[1], x)))) AS purchase_motives,
       list_sort(list_distinct(list_transform(list_filter(list_transform(string_split(coalesce(hobbies, ''), ';'), lambda x: trim(x)), lambda x: x <> ''), lambda x: coalesce(list_filter(['Cooking', 'Crafts, DIY & sewing', 'Drawing', 'Gaming', 'Music', 'Photography', 'Reading', 'Sports', 'Travelling', 'Writing'], lambda k: lower(k) = lower(x))[1], x)))) AS hobbies,
       list_sort(list_distinct(list_transform(list_filter(list_transform(string_split(coalesce(interests, ''), ';'), lambda x: trim(x)), lambda x: x <> ''), lambda x: coalesce(list_filter(['Arts', 'Business', 'Education', 'Fashion', 'Health', 'Parenting', 'Religion', 'Science', 'Self development', 'Technology'], lambda k: lower(k) = lower(x))[1], x)))) AS interests,
       trim(shop_channel) AS shop_channel,
       CAST(CASE lower(trim(statement_1)) WHEN 'strongly disagree' THEN 1 WHEN 'disagree' THEN 2 WHEN 'neutral' THEN 3 WHEN 'agree' THEN 4 WHEN 'strongly agree' THEN 5 END AS INTEGER) AS statement_1,
       CAST(CASE lower(trim(statement_2)) WHEN 'strongly disagree' THEN 1 WHEN 'disagree' THEN 2 WHEN 'neutral' THEN 3 WHEN 'agree' THEN 4 WHEN 'strongly agree' THEN 5 END AS INTEGER) AS statement_2,
       CAST(CASE lower(trim(statement_3)) WHEN 'strongly disagree' THEN 1 WHEN 'disagree' THEN 2 WHEN 'neutral' THEN 3 WHEN 'agree' THEN 4 WHEN 'strongly agree' THEN 5 END AS INTEGER) AS statement_3,
       CAST(CASE lower(trim(statement_4)) WHEN 'strongly disagree' THEN 1 WHEN 'disagree' THEN 2 WHEN 'neutral' THEN 3 WHEN 'agree' THEN 4 WHEN 'strongly agree' THEN 5 END AS INTEGER) AS statement_4
FROM survey_answers
), a AS (
  SELECT response_id, CASE WHEN len(products_bought) = 0 THEN [NULL::VARCHAR] ELSE products_bought END AS products_bought, CASE WHEN len(purchase_motives) = 0 THEN [NULL::VARCHAR] ELSE purchase_motives END AS purchase_motives, CASE WHEN len(hobbies) = 0 THEN [NULL::VARCHAR] ELSE hobbies END AS hobbies, CASE WHEN len(interests) = 0 THEN [NULL::VARCHAR] ELSE interests END AS interests, shop_channel, statement_1, statement_2, statement_3, statement_4 FROM lab
)
SELECT a.response_id, CAST((((i0 - 1) * len(a.purchase_motives) + (i1 - 1)) * len(a.hobbies) + (i2 - 1)) * len(a.interests) + (i3 - 1) + 1 AS INTEGER) AS combo, a.products_bought[i0] AS products_bought, a.purchase_motives[i1] AS purchase_motives, a.hobbies[i2] AS hobbies, a.interests[i3] AS interests, a.shop_channel, a.statement_1, a.statement_2, a.statement_3, a.statement_4
FROM a
CROSS JOIN LATERAL (SELECT unnest(generate_series(1, len(a.products_bought))) AS i0) t0
CROSS JOIN LATERAL (SELECT unnest(generate_series(1, len(a.purchase_motives))) AS i1) t1
CROSS JOIN LATERAL (SELECT unnest(generate_series(1, len(a.hobbies))) AS i2) t2
CROSS JOIN LATERAL (SELECT unnest(generate_series(1, len(a.interests))) AS i3) t3
