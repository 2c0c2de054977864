WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, size, words, unnest(range(1, len(words) - size + 2)) AS start FROM pieces, range(1, 5) sizes(size)
), counts AS MATERIALIZED (
    SELECT lang, size, array_to_string(words[start:start + size - 1], ' ') AS phrase, count(*) AS a
    FROM occurrences GROUP BY ALL HAVING count(*) >= 30
), inner_phrases AS (
    SELECT lang, a, array_to_string(string_split(phrase, ' ')[start:stop], ' ') AS phrase
    FROM counts, range(1, 5) starts(start), range(1, 5) stops(stop)
    WHERE start < stop AND stop <= size AND stop - start + 1 < size
), cuts AS (
    SELECT lang, phrase, a, k, array_to_string(string_split(phrase, ' ')[:k], ' ') AS head,
        array_to_string(string_split(phrase, ' ')[k + 1:], ' ') AS rest
    FROM counts c, range(1, 4) places(k)
    WHERE k < size AND NOT EXISTS (
        SELECT 1 FROM inner_phrases i WHERE i.lang = c.lang AND i.phrase = c.phrase AND 100 * i.a >= 80 * c.a)
), scored AS (
    SELECT c.lang, c.phrase, c.a, h.a AS l, t.a AS r, (2000000::HUGEINT * c.a // (h.a + t.a))::BIGINT AS score
    FROM cuts c
    JOIN counts h ON h.lang = c.lang AND h.phrase = c.head
    JOIN counts t ON t.lang = c.lang AND t.phrase = c.rest
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
