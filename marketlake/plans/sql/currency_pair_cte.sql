pair_parts AS (
    SELECT *,
           CASE WHEN standard_symbol IS NULL OR standard_symbol = '' THEN NULL
                WHEN contains(standard_symbol, '/') THEN split_part(standard_symbol, '/', 1)
                WHEN contains(standard_symbol, '-') THEN split_part(standard_symbol, '-', 1)
                ELSE standard_symbol END AS base_currency,
           CASE WHEN standard_symbol IS NULL OR standard_symbol = '' THEN NULL
                WHEN contains(standard_symbol, '/') THEN split_part(standard_symbol, '/', 2)
                WHEN contains(standard_symbol, '-') THEN split_part(standard_symbol, '-', 2)
                ELSE 'USD' END AS quote_currency
    FROM named
)
