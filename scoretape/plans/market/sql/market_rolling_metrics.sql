WITH bars AS (
    SELECT *
    FROM market_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
        AND isfinite(close_price) AND close_price > 0
), returns AS (
    SELECT *, close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS daily_return
    FROM bars
)
SELECT
    ticker,
    trade_date,
    close_price,
    daily_return,
    CASE WHEN count(*) OVER recent = 20 THEN avg(close_price) OVER recent END AS mean_close_20,
    CASE WHEN count(daily_return) OVER recent = 20 THEN stddev_samp(daily_return) OVER recent END AS volatility_20
FROM returns
WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
