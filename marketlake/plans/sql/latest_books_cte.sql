{{alias_lookup}},
named AS (
    SELECT b.*, b."timestamp" // 10000 * 10000 AS start_ms,
           CASE WHEN l.a_sym IS NOT NULL THEN l.a_std ELSE b.symbol END AS standard_symbol
    FROM full_books b LEFT JOIN alias_lookup l ON b.exchange = l.a_ex AND upper(b.symbol) = l.a_sym
    WHERE b.snapshot IS DISTINCT FROM false AND b."timestamp" IS NOT NULL
),
latest AS (
    SELECT * FROM named WHERE standard_symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY start_ms, standard_symbol, exchange
                               ORDER BY "timestamp" DESC, last_update_id DESC) = 1
)
