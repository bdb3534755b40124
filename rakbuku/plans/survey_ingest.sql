-- Accepted responses (some answer or a channel) with the smallest id of identical answers.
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
)
SELECT response_id, products_bought, purchase_motives, hobbies, interests, shop_channel,
       min(response_id) OVER (PARTITION BY products_bought, purchase_motives, hobbies, interests, shop_channel, statement_1, statement_2, statement_3, statement_4) AS dup_of
FROM lab
WHERE NOT (len(products_bought) = 0 AND len(purchase_motives) = 0 AND len(hobbies) = 0 AND len(interests) = 0 AND shop_channel IS NULL)
