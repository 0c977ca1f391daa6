-- Occurrences of every token over the document corpus.
WITH lines AS (SELECT unnest(CASE WHEN text IS NULL THEN []::VARCHAR[] WHEN regexp_split_to_array(text, '\r\n|\r|\n')[-1] = '' THEN regexp_split_to_array(text, '\r\n|\r|\n')[1:len(regexp_split_to_array(text, '\r\n|\r|\n')) - 1] ELSE regexp_split_to_array(text, '\r\n|\r|\n') END) AS value FROM documents),
tokens AS (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS token FROM lines)
SELECT token AS word, count(*)::BIGINT AS count FROM tokens GROUP BY token
