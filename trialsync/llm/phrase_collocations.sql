WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(string_split_regex(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS (
    SELECT lang, tail[1:size] AS words, count(*) AS f
    FROM (SELECT lang, tail, unnest(range(1, len(tail) + 1)) AS size
          FROM (SELECT lang, unnest([words[i:i + 4] FOR i IN range(1, len(words) + 1)]) AS tail
                FROM pieces))
    GROUP BY ALL
    HAVING f >= 100
), absorbed AS (
    SELECT lang, f,
           unnest(flatten([[words[i:j] FOR j IN range(i, len(words) + 1) IF j - i + 1 < len(words)]
                           FOR i IN range(1, len(words) + 1)])) AS words
    FROM counts
), cuts AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l,
           rest.f AS r, n, (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k
          FROM counts ANTI JOIN absorbed USING (lang, words, f)) whole
    JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[1:k]
    JOIN counts rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
    JOIN totals ON totals.lang = whole.lang
    QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, k) = 1
)
SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank
FROM cuts
QUALIFY rank <= 2000
