WITH {{silver_trades}},
named AS (SELECT * FROM silver),
{{currency_pair}}
SELECT standard_symbol, original_symbol, exchange, price, volume, side, trade_id, event_time, data_quality_score,
       base_currency, quote_currency
FROM pair_parts
