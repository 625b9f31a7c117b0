WITH closes (download_id, fetched_at, bar_time, Ticker, price) AS (
    SELECT download_id, fetched_at, bar_time, 'ZORVA', zorva_close FROM market_wide
    UNION ALL
    SELECT download_id, fetched_at, bar_time, 'QELUM', qelum_close FROM market_wide
    UNION ALL
    SELECT download_id, fetched_at, bar_time, 'VUNTO', vunto_close FROM market_wide
    UNION ALL
    SELECT download_id, fetched_at, bar_time, 'KYBRA', kybra_close FROM market_wide
    UNION ALL
    SELECT download_id, fetched_at, bar_time, 'MOXEL', moxel_close FROM market_wide
    UNION ALL
    SELECT download_id, fetched_at, bar_time, 'DRAVU', dravu_close FROM market_wide
), per_download AS (
    SELECT Ticker, strftime(bar_time, '%Y-%m-%d') AS Date, download_id, max(fetched_at) AS fetched, max(price) AS price
    FROM closes
    WHERE NOT isnan(price)
    GROUP BY ALL
)
SELECT
    Ticker,
    Date,
    first(price ORDER BY fetched, download_id) AS first_close,
    last(price ORDER BY fetched, download_id) AS latest_close,
    min(price) AS lowest_close,
    max(price) AS highest_close
FROM per_download
GROUP BY ALL
HAVING count(DISTINCT price) > 1
