WITH versions AS (
    SELECT
        ticker, trade_date,
        CASE WHEN NOT isnan(COLUMNS('.*_price')) THEN COLUMNS('.*_price') END,
        volume, fetched_at, bar_id
    FROM market_bars
), runs AS (
    SELECT unnest([DATE '2023-12-29', DATE '2024-01-01', DATE '2024-01-16']) AS as_of
), writes AS (
    SELECT
        as_of AS written_on,
        count(DISTINCT (ticker, trade_date)) AS row_count,
        count(DISTINCT ticker) AS ticker_count,
        min(trade_date) AS first_date,
        max(trade_date) AS last_date
    FROM runs JOIN versions ON fetched_at < as_of AND trade_date < as_of AND year(trade_date) = year(as_of)
    WHERE coalesce(open_price, high_price, low_price, close_price, volume) IS NOT NULL
    GROUP BY as_of
)
SELECT
    as_of,
    written_on IS NOT DISTINCT FROM as_of AS written,
    coalesce(row_count, 0) AS row_count,
    coalesce(ticker_count, 0) AS ticker_count,
    first_date,
    last_date
FROM runs LEFT JOIN writes ON written_on <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY written_on DESC) = 1
