-- Each line id once, at its earliest delivery.
WITH first AS (SELECT * FROM line_feed QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY arrived_at) = 1)
SELECT line_id, event_time, arrived_at, value FROM first
