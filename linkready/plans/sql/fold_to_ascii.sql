WITH texts AS (SELECT text FROM documents)
SELECT doc_id, folded, n_unmapped
FROM documents
LEFT JOIN $folded_texts folded_texts USING (text)
