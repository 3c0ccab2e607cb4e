WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 2, least(len(words), 1)) + 1),
        lambda place: concat_ws(' ', words[place], words[place + 1], words[place + 2])
    )) AS shingles
    FROM texts
), held AS (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets WHERE doc_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT one.row_no AS src, other.row_no AS dst
    FROM held AS one JOIN held AS other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached (row_no, other_id) AS (
    SELECT row_no, doc_id FROM sets
    UNION
    SELECT dst, other_id FROM reached JOIN links ON src = row_no
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other_id) AS component_id,
    doc_id IS NOT DISTINCT FROM min(other_id) AS kept
FROM sets JOIN reached USING (row_no)
GROUP BY row_no, doc_id
