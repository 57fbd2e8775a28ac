alias_lookup AS (
    SELECT DISTINCT exchange AS a_ex, symbol AS a_sym, standard_symbol AS a_std
    FROM symbol_aliases WHERE symbol <> ''
    UNION ALL
    SELECT DISTINCT exchange, '', CAST(NULL AS VARCHAR) FROM symbol_aliases
)
