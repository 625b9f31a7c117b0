WITH bars AS (
    FROM market_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
        AND isfinite(close_price) AND close_price > 0
), wanted AS (
    SELECT DISTINCT ticker, day::DATE AS calendar_date
    FROM watchlist, range(DATE '2024-01-01', DATE '2024-06-17', INTERVAL 1 DAY) AS days (day)
    WHERE isodow(day) <= 5
)
SELECT
    wanted.ticker, calendar_date, trade_date AS price_date, close_price,
    (calendar_date - trade_date)::INTEGER AS age_days
FROM wanted ASOF JOIN bars ON wanted.ticker = bars.ticker AND calendar_date >= trade_date
