-- Word count over the line feed, each line id counted once.
WITH first AS (SELECT * FROM line_feed QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY arrived_at) = 1),
tokens AS (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM first WHERE value IS NOT NULL)
SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word
