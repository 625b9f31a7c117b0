WITH versions AS (
    SELECT
        ticker, trade_date,
        CASE WHEN NOT isnan(COLUMNS('.*_price')) THEN COLUMNS('.*_price') END,
        volume, fetched_at, bar_id
    FROM market_bars
)
SELECT *
FROM versions
WHERE coalesce(open_price, high_price, low_price, close_price, volume) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
