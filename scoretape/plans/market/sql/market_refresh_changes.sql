WITH versions AS (
    SELECT
        ticker, trade_date,
        CASE WHEN NOT isnan(COLUMNS('.*_price')) THEN COLUMNS('.*_price') END,
        volume, fetched_at, bar_id
    FROM market_bars
), snapshots AS (
    SELECT *, (open_price, high_price, low_price, close_price, volume) AS bar
    FROM (VALUES (DATE '2024-04-01'), (DATE '2024-05-01')) days (as_of)
    JOIN versions ON fetched_at < as_of AND trade_date < as_of
    WHERE trade_date >= DATE '2024-01-01'
        AND coalesce(open_price, high_price, low_price, close_price, volume) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
)
SELECT
    ticker,
    trade_date,
    CASE WHEN earlier.bar_id IS NULL THEN 'added' ELSE 'revised' END AS change_kind,
    earlier.close_price AS old_close,
    later.close_price AS new_close,
    earlier.volume AS old_volume,
    later.volume AS new_volume
FROM (FROM snapshots WHERE as_of = DATE '2024-05-01') later
LEFT JOIN (FROM snapshots WHERE as_of = DATE '2024-04-01') earlier USING (ticker, trade_date)
WHERE earlier.bar IS DISTINCT FROM later.bar
