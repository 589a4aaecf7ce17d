-- The names of the twelve clean fields.
SELECT unnest([
    'given', 'family', 'month', 'year', 'complete', 'given_nickname',
    'given_first_word', 'given_middle_initial', 'given_all_but_first',
    'given_all_but_final', 'given_final_initial', 'given_final_word'
]) AS field
