WITH bars AS (
    SELECT *
    FROM market_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
        AND isfinite(close_price) AND close_price > 0
)
SELECT
    ticker,
    date_trunc('month', trade_date)::DATE AS month_start,
    count(*) AS bar_count,
    arg_min(open_price, trade_date) FILTER (isfinite(open_price) AND open_price > 0) AS open_price,
    max(high_price) FILTER (isfinite(high_price) AND high_price > 0) AS high_price,
    min(low_price) FILTER (isfinite(low_price) AND low_price > 0) AS low_price,
    arg_max(close_price, trade_date) AS close_price,
    (sum(volume) FILTER (volume >= 0))::BIGINT AS volume
FROM bars
GROUP BY ticker, month_start
