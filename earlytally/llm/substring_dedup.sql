-- Every 50-word window is grouped by its text, with no prefilter.
WITH worded AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS row_id, doc_id, coalesce(doc_id, 9223372036854775807) AS rank,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), passages AS (
    SELECT row_id, rank, unnest(range(1, len(words) - 48)) AS start,
           unnest([array_to_string(words[i:i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS passage
    FROM worded
), removed AS (
    SELECT DISTINCT row_id, unnest(range(start, start + 50)) AS place
    FROM (SELECT row_id, start FROM passages QUALIFY rank > min(rank) OVER (PARTITION BY passage))
), kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT row_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM worded)
    ANTI JOIN removed USING (row_id, place)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (row_id)
