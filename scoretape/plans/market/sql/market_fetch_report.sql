WITH responses AS (
    SELECT
        *,
        CASE WHEN http_status = 200 AND json_valid(payload) THEN json_type(payload) = 'ARRAY' END AS usable,
        CASE WHEN usable THEN json_array_length(payload) END AS bars
    FROM market_responses
)
SELECT
    ticker,
    count(response_id) AS calls,
    calls - count(bars) AS failed_calls,
    coalesce(sum(bars), 0)::BIGINT AS bars_received,
    max(fetched_at) FILTER (usable) AS last_success_at,
    CASE
        WHEN calls = 0 THEN 'never_called'
        WHEN count(bars) = 0 THEN 'failed'
        WHEN bars_received = 0 THEN 'empty'
        ELSE 'delivered'
    END AS outcome
FROM (SELECT DISTINCT ticker FROM watchlist) LEFT JOIN responses USING (ticker)
GROUP BY ticker
