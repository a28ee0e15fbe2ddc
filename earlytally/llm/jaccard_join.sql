-- Every pair of documents with a common 5-word shingle is compared, and the links are followed to their end.
WITH RECURSIVE worded AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS row_id, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_id, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT row_id, doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (row_id) GROUP BY ALL
), common AS (
    SELECT a.row_id, b.row_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row_id <> b.row_id GROUP BY ALL
), links AS (
    SELECT common.row_id, other
    FROM common JOIN sizes a ON a.row_id = common.row_id JOIN sizes b ON b.row_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reached(row_id, reached_id) AS (
    SELECT row_id, doc_id FROM sizes
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (row_id)
)
SELECT doc_id, n_shingles,
       (SELECT min(reached_id) FROM reached WHERE reached.row_id = sizes.row_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.row_id = sizes.row_id) AS n_links
FROM sizes
