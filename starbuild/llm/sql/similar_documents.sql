WITH RECURSIVE
worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
windows AS (
    SELECT doc_id, string_agg(word, ' ') OVER next AS shingle
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded)
    WINDOW next AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 3 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER next = 4
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM (SELECT DISTINCT * FROM windows)
),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM members AS a JOIN members AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(class_id, doc_id) AS class_id
FROM (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN (
    SELECT doc_id, size, min(doc_id) OVER (PARTITION BY list_sort(list(shingle))) AS class_id
    FROM members
    GROUP BY doc_id, size
) USING (doc_id)
