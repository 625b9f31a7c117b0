SELECT
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS calls,
    count(*) FILTER (CASE WHEN http_status = 200 AND json_valid(payload) THEN json_type(payload) = 'ARRAY' END)
        AS good_calls,
    count(*) FILTER (http_status = 200) - good_calls AS broken_calls,
    count(*) FILTER (http_status = 429) AS throttled_calls,
    count(*) FILTER (coalesce(http_status, 0) NOT IN (200, 429)) AS failed_calls
FROM market_responses
GROUP BY hour_start
