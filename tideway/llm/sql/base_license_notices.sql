WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS word_no, unnest(words) AS word FROM split
), ahead AS (
    SELECT doc_id, word_no, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS next_words
    FROM numbered
), places AS (
    SELECT doc_id, word_no, label FROM ahead JOIN (VALUES
        ('gnu general public license ', 'gpl'), ('apache license ', 'apache'), ('cc by ', 'cc-by'), ('mit license ', 'mit')
    ) notices(phrase, label) ON starts_with(next_words, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(word_no) AS n_base, min(word_no) AS first_word,
    max(word_no) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id
