WITH versions AS (
    SELECT
        ticker, trade_date,
        CASE WHEN NOT isnan(COLUMNS('.*_price')) THEN COLUMNS('.*_price') END,
        volume, fetched_at, bar_id
    FROM market_bars
), counted AS (
    SELECT *, [open_price, high_price, low_price, close_price] AS prices, list_count(prices || [volume]) AS filled
    FROM versions
), verdicts AS (
    SELECT bar_id, unnest([
        CASE WHEN filled = 0 THEN 'all_missing' WHEN filled < 5 THEN 'partly_missing' END,
        CASE WHEN list_min(prices) <= 0 OR isinf(list_max(prices)) THEN 'bad_price' END,
        CASE WHEN high_price < low_price THEN 'high_below_low' END,
        CASE
            WHEN open_price > high_price OR close_price > high_price THEN 'outside_range'
            WHEN open_price < low_price OR close_price < low_price THEN 'outside_range'
        END,
        CASE WHEN volume < 0 THEN 'negative_volume' END
    ]) AS broken_rule, ticker, trade_date
    FROM counted
)
SELECT DISTINCT * FROM verdicts WHERE broken_rule IS NOT NULL
