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
    trade_date,
    CASE WHEN daily_return > 0 THEN 'up' ELSE 'down' END AS direction,
    (row_number() OVER (PARTITION BY trade_date, direction ORDER BY abs(daily_return) DESC, ticker))::INTEGER AS place,
    ticker,
    daily_return
FROM returns
WHERE daily_return <> 0
QUALIFY place <= 10
