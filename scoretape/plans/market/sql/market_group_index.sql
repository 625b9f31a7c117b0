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
    market_group,
    trade_date,
    count(*) AS member_count,
    avg(daily_return) AS mean_return,
    100 * product(1 + avg(daily_return)) OVER (PARTITION BY market_group ORDER BY trade_date) AS index_level
FROM returns JOIN (SELECT DISTINCT ticker, market_group FROM watchlist) USING (ticker)
WHERE market_group IS NOT NULL AND daily_return IS NOT NULL
GROUP BY market_group, trade_date
