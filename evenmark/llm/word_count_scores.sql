-- uses: document_words
-- The figures of language_model_scores that need no backoff model, given a table of training_ids.
WITH tokens AS (SELECT doc_id, unnest(list_append(words, ' end ')) AS token FROM document_words),
counts AS (SELECT token, count(*) AS c FROM tokens JOIN training_ids USING (doc_id) GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM totals, tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, n
