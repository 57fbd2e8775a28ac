WITH {{alias_lookup}},
named AS (
    SELECT t.exchange, t.trade_id, t."timestamp", t.price,
           CASE WHEN t.symbol IS NULL THEN NULL WHEN l.a_sym IS NOT NULL THEN l.a_std ELSE t.symbol END AS standard_symbol
    FROM trades t LEFT JOIN alias_lookup l ON t.exchange = l.a_ex AND upper(t.symbol) = l.a_sym
    WHERE t.price IS NOT NULL AND t.volume IS NOT NULL AND t.symbol IS NOT NULL
),
{{currency_pair}}
SELECT p.exchange, p.standard_symbol, p.trade_id, p."timestamp", p.price, p.quote_currency,
       p.price * CASE WHEN r.quote_currency IS NOT NULL THEN r.usd_rate WHEN p.quote_currency = 'USD' THEN 1.0 END AS price_usd
FROM pair_parts p LEFT JOIN usd_rates r ON p.quote_currency = r.quote_currency
