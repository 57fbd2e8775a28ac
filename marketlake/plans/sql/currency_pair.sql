WITH {{alias_lookup}},
spellings AS (SELECT DISTINCT exchange, symbol FROM trades),
named AS (
    SELECT s.exchange, s.symbol,
           CASE WHEN s.symbol IS NULL THEN NULL WHEN l.a_sym IS NOT NULL THEN l.a_std ELSE s.symbol END AS standard_symbol
    FROM spellings s LEFT JOIN alias_lookup l ON s.exchange = l.a_ex AND upper(s.symbol) = l.a_sym
),
{{currency_pair}}
SELECT exchange, symbol, standard_symbol, base_currency, quote_currency FROM pair_parts
