SELECT
    record_id,
    generate_subscripts(words, 1)::INT AS word_no,
    unnest(words) AS word,
    len(words)::INT AS n_words
FROM $clean_records
