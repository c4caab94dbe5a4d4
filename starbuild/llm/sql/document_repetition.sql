WITH
worded AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT *, length(word) AS chars
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded)
),
lines AS (
    SELECT doc_id, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars,
           count(*) - 1 AS copies
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM worded)
    GROUP BY doc_id, line
),
grams AS (
    SELECT doc_id, n, place AS start, array_to_string(ahead[1:n], ' ') AS gram
    FROM (
        SELECT *, list(word) OVER next AS ahead, unnest(range(2, 11)) AS n
        FROM words
        WINDOW next AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
    )
    WHERE len(ahead) >= n
),
repeated AS (
    SELECT *, count(*) OVER same AS times, start > min(start) OVER same AS is_copy
    FROM grams
    WINDOW same AS (PARTITION BY doc_id, gram)
    QUALIFY times > 1
),
covered AS (
    SELECT doc_id, n, place, bool_or(is_copy) AS is_copy
    FROM (SELECT *, unnest(range(start, start + n)) AS place FROM repeated)
    GROUP BY ALL
),
amounts (doc_id, name, amount) AS (
    SELECT doc_id, 'chars', sum(chars) FROM words GROUP BY ALL
    UNION ALL SELECT doc_id, 'lines', sum(copies) FROM lines WHERE chars > 0 GROUP BY ALL
    UNION ALL SELECT doc_id, 'line', sum(copies * chars) FROM lines GROUP BY ALL
    UNION ALL SELECT doc_id, 'repeats', count(*) FROM covered WHERE n = 5 GROUP BY ALL
    UNION ALL SELECT doc_id, n::VARCHAR, max(times * (length(gram) - n + 1))
              FROM repeated WHERE n < 5 GROUP BY ALL
    UNION ALL SELECT doc_id, n::VARCHAR, sum(chars)
              FROM covered JOIN words USING (doc_id, place) WHERE n >= 5 AND is_copy GROUP BY ALL
),
measured AS (
    SELECT doc_id, len(words) AS n_words, coalesce(found['chars'], 0)::BIGINT AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           coalesce(found['lines'], 0)::BIGINT AS n_dup_lines,
           coalesce(found['repeats'], 0)::BIGINT AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           [coalesce(found[name], 0) FOR name IN string_split('line 2 3 4 5 6 7 8 9 10', ' ')]
               AS chars
    FROM worded
    LEFT JOIN (
        SELECT doc_id, map_from_entries(list((name, amount))) AS found FROM amounts GROUP BY doc_id
    ) USING (doc_id)
)
SELECT * EXCLUDE (chars, s),
       NOT base_failed AND s[1] <= 0.20 AND s[2] <= 0.20 AND s[3] <= 0.18 AND s[4] <= 0.16
           AND s[5] <= 0.15 AND s[6] <= 0.14 AND s[7] <= 0.13 AND s[8] <= 0.12 AND s[9] <= 0.11
           AND s[10] <= 0.10 AS kept,
       s[1] AS dup_line_share, s[2] AS top_2gram_share, s[3] AS top_3gram_share,
       s[4] AS top_4gram_share, s[5] AS dup_5gram_share, s[6] AS dup_6gram_share,
       s[7] AS dup_7gram_share, s[8] AS dup_8gram_share, s[9] AS dup_9gram_share,
       s[10] AS dup_10gram_share
FROM (SELECT *, [least(n / greatest(word_chars, 1), 1) FOR n IN chars] AS s FROM measured)
