-- Each document's log10 probability by the smoothed frequencies of the training words. 'END' ends every text.
-- uses: document_folds
WITH tokens AS (
    SELECT doc_id, checksum % 5 = 1 AS held_out,
           unnest(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || ' END',
               '[^\x20\x09-\x0D]+'
           )) AS token
    FROM documents JOIN document_folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS types FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (train_tokens + 0.5 * (types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
