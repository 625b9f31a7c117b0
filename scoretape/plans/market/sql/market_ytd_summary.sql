WITH bars AS (
    SELECT *
    FROM market_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
        AND isfinite(close_price) AND close_price > 0
), this_year AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak
    FROM bars
    WHERE trade_date >= DATE '2024-01-01' AND trade_date < DATE '2024-06-17'
)
SELECT
    ticker,
    count(trade_date) AS bar_count,
    arg_min(close_price, trade_date) AS first_close,
    arg_max(close_price, trade_date) AS last_close,
    last_close / first_close - 1 AS ytd_return,
    max(1 - close_price / peak) AS max_drawdown,
    (sum(volume) FILTER (volume >= 0))::BIGINT AS total_volume
FROM (SELECT DISTINCT ticker FROM watchlist) LEFT JOIN this_year USING (ticker)
GROUP BY ticker
