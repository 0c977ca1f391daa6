WITH counts AS (
-- Non-empty token counts within each text file.
WITH lines AS (
  SELECT file_id, unnest(ls) AS value, generate_subscripts(ls, 1) AS line_no
  FROM (SELECT file_id, CASE WHEN body IS NULL THEN []::VARCHAR[] WHEN regexp_split_to_array(body, '\r\n|\r|\n')[-1] = '' THEN regexp_split_to_array(body, '\r\n|\r|\n')[1:len(regexp_split_to_array(body, '\r\n|\r|\n')) - 1] ELSE regexp_split_to_array(body, '\r\n|\r|\n') END AS ls FROM text_files)),
tokens AS (SELECT file_id, line_no, unnest(ts) AS token, generate_subscripts(ts, 1) AS token_no
           FROM (SELECT file_id, line_no, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS ts FROM lines))
SELECT file_id, token AS word, count(*)::BIGINT AS count FROM tokens WHERE token <> '' GROUP BY file_id, token
),
scored AS (
  SELECT *, count * ln((SELECT count(*) FROM text_files) / files) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM counts))
SELECT file_id, CAST(rank AS INTEGER) AS rank, word, count, files, score
FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY CAST(printf('%.9e', score) AS DOUBLE) DESC, word) AS rank FROM scored)
WHERE rank <= 10
