WITH {{silver_trades}},
dollars AS (
    SELECT s."timestamp" // 10000 * 10000 AS ws, s.standard_symbol AS pair, s.exchange, s.volume,
           s.price * CASE WHEN r.quote_currency IS NOT NULL THEN r.usd_rate
                          WHEN s.standard_symbol = 'BTC/USD' THEN 1.0 END AS usd
    FROM silver s LEFT JOIN usd_rates r ON r.quote_currency = split_part(s.standard_symbol, '/', 2)
    WHERE s.standard_symbol IN ('BTC/EUR', 'BTC/USD') AND s."timestamp" IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ws, pair ORDER BY usd, volume DESC, exchange) AS cheap,
           row_number() OVER (PARTITION BY ws, pair ORDER BY usd DESC, volume DESC, exchange) AS dear
    FROM dollars WHERE usd IS NOT NULL
),
directions AS (
    SELECT b.ws, b.pair AS buy_pair, s.pair AS sell_pair, b.exchange AS buy_exchange, b.usd AS buy_price,
           s.exchange AS sell_exchange, s.usd AS sell_price, (s.usd - b.usd) / nullif(b.usd, 0) * 100 AS spread_percent,
           least(b.volume, s.volume) AS min_volume
    FROM ranked b JOIN ranked s ON b.ws = s.ws AND b.pair <> s.pair AND b.exchange <> s.exchange
    WHERE b.cheap = 1 AND s.dear = 1
),
profits AS (
    SELECT d.*, spread_percent - (coalesce(fb.taker, 0.1) + coalesce(fs.taker, 0.1) + coalesce(fs.withdrawal, 0.0) * 100)
           AS net_profit_percent
    FROM directions d LEFT JOIN exchange_fees fb ON buy_exchange = fb.exchange
                      LEFT JOIN exchange_fees fs ON sell_exchange = fs.exchange
)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, buy_pair, sell_pair, buy_exchange, buy_price,
       sell_exchange, sell_price, spread_percent, net_profit_percent, min_volume,
       coalesce(net_profit_percent > 0.5 AND min_volume >= 1.0, false) AS is_opportunity
FROM profits
