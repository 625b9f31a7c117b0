WITH held AS (
    SELECT DISTINCT ticker, trade_date FROM market_bars WHERE isfinite(close_price) AND close_price > 0
), steps AS (
    SELECT ticker, lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS left_off, trade_date AS resumed
    FROM held
)
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS missing_days
FROM steps JOIN (SELECT DISTINCT trade_date AS day FROM held) ON day > left_off AND day < resumed
GROUP BY ticker, resumed
