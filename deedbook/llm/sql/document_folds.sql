-- The CRC-32 of each document's id as text, bit by bit.
WITH RECURSIVE steps (doc_id, done, state) AS (
    SELECT DISTINCT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, done + 1,
           xor(state >> 1, 3988292384 * (xor(state, ascii((doc_id::VARCHAR)[done // 8 + 1]) >> (done % 8)) & 1))
    FROM steps
    WHERE done < 8 * length(doc_id::VARCHAR)
)
SELECT doc_id, xor(arg_max(state, done), 4294967295) AS checksum FROM steps GROUP BY ALL
