WITH usable AS MATERIALIZED (
    SELECT *
    FROM market_responses SEMI JOIN watchlist USING (ticker)
    WHERE CASE WHEN http_status = 200 AND json_valid(payload) THEN json_type(payload) = 'ARRAY' END
), elements AS (
    SELECT ticker, fetched_at, response_id, generate_subscripts(bars, 1) AS position, unnest(bars) AS bar
    FROM (SELECT *, json_extract(payload, '$[*]') AS bars FROM usable)
), bars AS (
    SELECT
        left(bar ->> 'Date', 10) AS Date,
        CASE WHEN json_type(bar, 'Open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (bar ->> 'Open')::DOUBLE END AS Open,
        CASE WHEN json_type(bar, 'High') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (bar ->> 'High')::DOUBLE END AS High,
        CASE WHEN json_type(bar, 'Low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (bar ->> 'Low')::DOUBLE END AS Low,
        CASE WHEN json_type(bar, 'Close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (bar ->> 'Close')::DOUBLE END
            AS Close,
        CASE WHEN json_type(bar, 'Adj Close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (bar ->> 'Adj Close')::DOUBLE END
            AS Adj_Close,
        try_cast(regexp_extract((bar -> 'Volume')::VARCHAR, '^[+-]?[0-9]+$') AS BIGINT) AS Volume,
        ticker AS Ticker, fetched_at, response_id, position
    FROM elements
), market AS (
    SELECT * EXCLUDE (fetched_at, response_id, position)
    FROM bars
    WHERE Date IN (
        SELECT strftime(day, '%Y-%m-%d') FROM range(DATE '2024-01-01', DATE '2024-06-17', INTERVAL 1 DAY) t(day)
    ) AND coalesce(Open, High, Low, Close, Adj_Close, Volume) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY Ticker, Date ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
), feed AS (
    SELECT ticker, strftime(trade_date, '%Y-%m-%d') AS Date, close_price
    FROM (
        SELECT
            ticker, trade_date,
            CASE WHEN NOT isnan(COLUMNS('.*_price')) THEN COLUMNS('.*_price') END,
            volume, fetched_at, bar_id
        FROM market_bars
    )
    WHERE trade_date >= DATE '2024-01-01' AND trade_date < DATE '2024-06-17'
        AND coalesce(open_price, high_price, low_price, close_price, volume) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
), days AS (
    SELECT
        coalesce(market.Ticker, feed.ticker) AS ticker,
        CASE
            WHEN feed.Date IS NULL THEN 'api only'
            WHEN market.Date IS NULL THEN 'feed only'
            WHEN market.Close IS DISTINCT FROM feed.close_price THEN 'differing'
            ELSE 'agreeing'
        END AS kind
    FROM market FULL JOIN feed ON market.Ticker = feed.ticker AND market.Date = feed.Date
)
SELECT
    ticker,
    count(*) FILTER (kind = 'agreeing') AS agreeing_days,
    count(*) FILTER (kind = 'differing') AS differing_days,
    count(*) FILTER (kind = 'api only') AS api_only_days,
    count(*) FILTER (kind = 'feed only') AS feed_only_days
FROM (SELECT DISTINCT ticker FROM watchlist) LEFT JOIN days USING (ticker)
GROUP BY ticker
