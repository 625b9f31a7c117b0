WITH stacked (download_id, bar_time, Ticker, o, h, l, c, Volume) AS (
    SELECT download_id, bar_time, 'ZORVA', zorva_open, zorva_high, zorva_low, zorva_close, zorva_volume FROM market_wide
    UNION ALL
    SELECT download_id, bar_time, 'QELUM', qelum_open, qelum_high, qelum_low, qelum_close, qelum_volume FROM market_wide
    UNION ALL
    SELECT download_id, bar_time, 'VUNTO', vunto_open, vunto_high, vunto_low, vunto_close, vunto_volume FROM market_wide
    UNION ALL
    SELECT download_id, bar_time, 'KYBRA', kybra_open, kybra_high, kybra_low, kybra_close, kybra_volume FROM market_wide
    UNION ALL
    SELECT download_id, bar_time, 'MOXEL', moxel_open, moxel_high, moxel_low, moxel_close, moxel_volume FROM market_wide
    UNION ALL
    SELECT download_id, bar_time, 'DRAVU', dravu_open, dravu_high, dravu_low, dravu_close, dravu_volume FROM market_wide
)
SELECT
    download_id,
    strftime(bar_time, '%Y-%m-%d') AS Date,
    CASE WHEN NOT isnan(o) THEN o END AS Open,
    CASE WHEN NOT isnan(h) THEN h END AS High,
    CASE WHEN NOT isnan(l) THEN l END AS Low,
    CASE WHEN NOT isnan(c) THEN c END AS Close,
    Volume,
    Ticker
FROM stacked
-- A plain null test may be answered from the files' statistics, which leave out NaN.
WHERE list_count([Open, High, Low, Close, Volume]) > 0
