WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingled AS (
    SELECT DISTINCT
        doc_id,
        unnest([
            array_to_string(words[start:start + 4], ' ')
            FOR start IN range(1, greatest(len(words) - 3, 2))
        ]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sized AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM worded LEFT JOIN shingled USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS overlap
    FROM shingled AS a JOIN shingled AS b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id
),
links AS (
    SELECT shared.doc_id, other_id
    FROM shared
    JOIN sized AS a ON a.doc_id = shared.doc_id
    JOIN sized AS b ON b.doc_id = other_id
    WHERE 100 * overlap >= 75 * (a.n_shingles + b.n_shingles - overlap)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM sized
    UNION
    SELECT links.doc_id, reached FROM reachable JOIN links ON other_id = reachable.doc_id
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sized.doc_id) AS component_id
FROM sized
