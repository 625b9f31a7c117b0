WITH closes AS (
    SELECT ticker, trade_date, close_price
    FROM market_bars
    WHERE isfinite(close_price) AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
)
SELECT
    *,
    lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous_close,
    close_price / previous_close - 1 AS daily_change
FROM closes
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
