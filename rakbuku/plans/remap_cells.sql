-- Every label of the multi-answer cells recoded to its broad group, structure kept.
SELECT response_id,
       CASE WHEN products_bought IS NULL THEN NULL ELSE array_to_string(list_transform(list_filter(list_transform(string_split(coalesce(products_bought, ''), ';'), lambda x: trim(x)), lambda x: x <> ''), lambda x: CASE lower(x) WHEN 'novels' THEN 'Books' WHEN 'comics' THEN 'Books' WHEN 'children''s books' THEN 'Books' WHEN 'textbooks' THEN 'Books' WHEN 'stationery' THEN 'Stationery & office' WHEN 'office supplies' THEN 'Stationery & office' WHEN 'planners, agendas & journals' THEN 'Stationery & office' WHEN 'art supplies' THEN 'Arts & crafts' WHEN 'toys' THEN 'Toys & games' WHEN 'gadget accessories' THEN 'Gadgets' WHEN 'home decor' THEN 'Home' WHEN 'reading' THEN 'At home' WHEN 'writing' THEN 'At home' WHEN 'drawing' THEN 'In the studio' WHEN 'music' THEN 'In the studio' WHEN 'photography' THEN 'Out and about' WHEN 'crafts, diy & sewing' THEN 'In the studio' WHEN 'gaming' THEN 'At home' WHEN 'sports' THEN 'Out and about' WHEN 'cooking' THEN 'At home' WHEN 'travelling' THEN 'Out and about' ELSE x END), '; ') END AS products_bought,
       CASE WHEN purchase_motives IS NULL THEN NULL ELSE array_to_string(list_transform(list_filter(list_transform(string_split(coalesce(purchase_motives, ''), ';'), lambda x: trim(x)), lambda x: x <> ''), lambda x: CASE lower(x) WHEN 'novels' THEN 'Books' WHEN 'comics' THEN 'Books' WHEN 'children''s books' THEN 'Books' WHEN 'textbooks' THEN 'Books' WHEN 'stationery' THEN 'Stationery & office' WHEN 'office supplies' THEN 'Stationery & office' WHEN 'planners, agendas & journals' THEN 'Stationery & office' WHEN 'art supplies' THEN 'Arts & crafts' WHEN 'toys' THEN 'Toys & games' WHEN 'gadget accessories' THEN 'Gadgets' WHEN 'home decor' THEN 'Home' WHEN 'reading' THEN 'At home' WHEN 'writing' THEN 'At home' WHEN 'drawing' THEN 'In the studio' WHEN 'music' THEN 'In the studio' WHEN 'photography' THEN 'Out and about' WHEN 'crafts, diy & sewing' THEN 'In the studio' WHEN 'gaming' THEN 'At home' WHEN 'sports' THEN 'Out and about' WHEN 'cooking' THEN 'At home' WHEN 'travelling' THEN 'Out and about' ELSE x END), '; ') END AS purchase_motives,
       CASE WHEN hobbies IS NULL THEN NULL ELSE array_to_string(list_transform(list_filter(list_transform(string_split(coalesce(hobbies, ''), ';'), lambda x: trim(x)), lambda x: x <> ''), lambda x: CASE lower(x) WHEN 'novels' THEN 'Books' WHEN 'comics' THEN 'Books' WHEN 'children''s books' THEN 'Books' WHEN 'textbooks' THEN 'Books' WHEN 'stationery' THEN 'Stationery & office' WHEN 'office supplies' THEN 'Stationery & office' WHEN 'planners, agendas & journals' THEN 'Stationery & office' WHEN 'art supplies' THEN 'Arts & crafts' WHEN 'toys' THEN 'Toys & games' WHEN 'gadget accessories' THEN 'Gadgets' WHEN 'home decor' THEN 'Home' WHEN 'reading' THEN 'At home' WHEN 'writing' THEN 'At home' WHEN 'drawing' THEN 'In the studio' WHEN 'music' THEN 'In the studio' WHEN 'photography' THEN 'Out and about' WHEN 'crafts, diy & sewing' THEN 'In the studio' WHEN 'gaming' THEN 'At home' WHEN 'sports' THEN 'Out and about' WHEN 'cooking' THEN 'At home' WHEN 'travelling' THEN 'Out and about' ELSE x END), '; ') END AS hobbies,
       CASE WHEN interests IS NULL THEN NULL ELSE array_to_string(list_transform(list_filter(list_transform(string_split(coalesce(interests, ''), ';'), lambda x: trim(x)), lambda x: x <> ''), lambda x: CASE lower(x) WHEN 'novels' THEN 'Books' WHEN 'comics' THEN 'Books' WHEN 'children''s books' THEN 'Books' WHEN 'textbooks' THEN 'Books' WHEN 'stationery' THEN 'Stationery & office' WHEN 'office supplies' THEN 'Stationery & office' WHEN 'planners, agendas & journals' THEN 'Stationery & office' WHEN 'art supplies' THEN 'Arts & crafts' WHEN 'toys' THEN 'Toys & games' WHEN 'gadget accessories' THEN 'Gadgets' WHEN 'home decor' THEN 'Home' WHEN 'reading' THEN 'At home' WHEN 'writing' THEN 'At home' WHEN 'drawing' THEN 'In the studio' WHEN 'music' THEN 'In the studio' WHEN 'photography' THEN 'Out and about' WHEN 'crafts, diy & sewing' THEN 'In the studio' WHEN 'gaming' THEN 'At home' WHEN 'sports' THEN 'Out and about' WHEN 'cooking' THEN 'At home' WHEN 'travelling' THEN 'Out and about' ELSE x END), '; ') END AS interests,
       shop_channel
FROM survey_answers
