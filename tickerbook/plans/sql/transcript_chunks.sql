-- Runs of consecutive turns by one speaker per conversation.
WITH t AS (
    SELECT DISTINCT conv_id, turn, role, text FROM conversations
), k AS (
    SELECT conv_id, turn, CASE role WHEN 'user' THEN 'analyst' WHEN 'assistant' THEN 'management' END AS speaker,
           coalesce(text, '') AS text
    FROM t WHERE role IN ('user', 'assistant')
), s AS (
    SELECT *, CASE WHEN lag(speaker) OVER w IS DISTINCT FROM speaker THEN 1 ELSE 0 END AS new_run
    FROM k WINDOW w AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, text)
), r AS (
    SELECT *, sum(new_run) OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, text ROWS UNBOUNDED PRECEDING) - 1 AS chunk_idx
    FROM s
)
SELECT conv_id, chunk_idx::INTEGER AS chunk_idx, min(speaker) AS speaker, min(turn) AS first_turn,
       max(turn) AS last_turn, string_agg(text, chr(10) ORDER BY turn NULLS LAST, text) AS text
FROM r GROUP BY conv_id, chunk_idx
