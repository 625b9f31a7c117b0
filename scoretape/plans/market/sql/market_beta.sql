WITH bars AS (
    SELECT *
    FROM market_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
        AND isfinite(close_price) AND close_price > 0
), pairs AS (
    SELECT
        own.ticker,
        own.close_price / lag(own.close_price) OVER history - 1 AS y,
        fund.close_price / lag(fund.close_price) OVER history - 1 AS x
    FROM bars own JOIN bars fund USING (trade_date)
    WHERE fund.ticker = 'ZORVA'
    WINDOW history AS (PARTITION BY own.ticker ORDER BY trade_date)
)
SELECT
    ticker,
    count(x) AS pair_count,
    CASE WHEN pair_count >= 20 AND count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS beta,
    CASE WHEN beta IS NOT NULL AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM (SELECT DISTINCT ticker FROM bars) LEFT JOIN pairs USING (ticker)
GROUP BY ticker
