-- Hourly word counts; a line is late when its hour ended two hours or more
-- before the greatest event time of the lines that arrived strictly earlier.
WITH inst AS (SELECT arrived_at, max(event_time) AS m FROM line_feed GROUP BY arrived_at),
lim AS (SELECT arrived_at, max(m) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w FROM inst),
first AS (SELECT * FROM line_feed QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY arrived_at) = 1),
kept AS (SELECT date_trunc('hour', timezone('UTC', f.event_time)) AS window_start, f.value
         FROM first f JOIN lim USING (arrived_at)
         WHERE lim.w IS NULL
            OR date_trunc('hour', timezone('UTC', f.event_time)) + INTERVAL 1 HOUR > timezone('UTC', lim.w) - INTERVAL 2 HOUR),
tokens AS (SELECT window_start, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM kept WHERE value IS NOT NULL)
SELECT window_start, word, count(*)::BIGINT AS count FROM tokens GROUP BY window_start, word
