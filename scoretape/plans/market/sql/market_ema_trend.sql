WITH bars AS (
    SELECT *
    FROM market_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
        AND isfinite(close_price) AND close_price > 0
), histories AS (
    SELECT *, list(close_price ORDER BY trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS closes FROM bars
)
SELECT
    ticker,
    trade_date,
    close_price,
    list_reduce(closes, lambda average, price: 2 / 13 * price + 11 / 13 * average) AS ema_12,
    list_reduce(closes, lambda average, price: 2 / 27 * price + 25 / 27 * average) AS ema_26
FROM histories
