-- The five match keys, from strict to loose.
FROM (
    VALUES (1, 'full'), (2, 'initial'), (3, 'first'), (4, 'nickname'), (5, 'no_month')
) t(key_no, key_name)
