-- uses: document_words
WITH RECURSIVE
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                                    FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM document_words WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
           FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
          WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reached AS (SELECT doc_id, doc_id AS found FROM documents
            UNION SELECT doc_id, other FROM reached JOIN links ON found = one)
SELECT doc_id, n AS n_shingles, min(found) AS component_id, doc_id = min(found) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n
