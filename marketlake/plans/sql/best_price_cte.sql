{{silver_trades}},
arb_timed AS (
    SELECT *, "timestamp" // 10000 * 10000 AS ws FROM silver WHERE "timestamp" IS NOT NULL
),
arb_buy AS (
    SELECT *, row_number() OVER (PARTITION BY standard_symbol, ws ORDER BY price ASC, volume DESC, exchange ASC) AS rn
    FROM arb_timed
),
arb_sell AS (
    SELECT *, row_number() OVER (PARTITION BY standard_symbol, ws ORDER BY price DESC, volume DESC, exchange ASC) AS rn
    FROM arb_timed
),
best AS (
    SELECT b.standard_symbol AS trading_pair, b.ws, epoch_ms(b.ws) AS window_start, epoch_ms(b.ws + 10000) AS window_end,
           b.exchange AS buy_exchange, b.price AS buy_price, b.volume AS buy_volume,
           s.exchange AS sell_exchange, s.price AS sell_price, s.volume AS sell_volume
    FROM arb_buy b JOIN arb_sell s ON b.standard_symbol IS NOT DISTINCT FROM s.standard_symbol AND b.ws = s.ws
    WHERE b.rn = 1 AND s.rn = 1
),
legs AS (
    SELECT *, sell_price - buy_price AS spread_absolute,
           (sell_price - buy_price) / nullif(buy_price, 0) * 100 AS spread_percent
    FROM best WHERE buy_exchange <> sell_exchange
),
fee_rows AS (
    SELECT l.*, coalesce(fb.taker, 0.1) AS buy_fee_percent, coalesce(fs.taker, 0.1) AS sell_fee_percent,
           coalesce(fs.withdrawal, 0.0) AS withdrawal_fee,
           coalesce(fb.taker, 0.1) + coalesce(fs.taker, 0.1) + coalesce(fs.withdrawal, 0.0) * 100 AS total_fees_percent
    FROM legs l LEFT JOIN exchange_fees fb ON l.buy_exchange = fb.exchange
                LEFT JOIN exchange_fees fs ON l.sell_exchange = fs.exchange
),
net_rows AS (
    SELECT *, spread_percent - total_fees_percent AS net_profit_percent, least(buy_volume, sell_volume) AS min_volume,
           coalesce(spread_percent - total_fees_percent > 0.5 AND buy_volume >= 1.0 AND sell_volume >= 1.0, false) AS passes
    FROM fee_rows
)
