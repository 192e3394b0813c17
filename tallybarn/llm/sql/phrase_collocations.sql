WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), suffixes AS (
    SELECT lang, unnest([words[first:first + 3] FOR first IN range(1, len(words) + 1)]) AS words
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS (
    SELECT lang, words[1:length] AS words, count(*) AS f
    FROM suffixes JOIN range(1, 5) lengths(length) ON length <= len(words)
    GROUP BY 1, 2 HAVING count(*) >= 30
), absorbed AS (
    SELECT lang, words[first:last] AS words, max(f) AS longer
    FROM counts JOIN (VALUES (1, 2), (2, 3), (3, 4), (1, 3), (2, 4)) spans(first, last)
        ON last <= len(words) AND last - first + 1 < len(words)
    GROUP BY 1, 2
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k
    FROM counts LEFT JOIN absorbed USING (lang, words)
    WHERE 100 * coalesce(longer, 0) < 80 * f
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
        (2000000 * a::HUGEINT // (head.f + rest.f))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[1:k]
    JOIN counts rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM suffixes GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
