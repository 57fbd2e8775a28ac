WITH {{silver_trades}},
stats AS (SELECT avg(price) AS m, stddev_samp(price) AS sd FROM silver)
SELECT exchange, standard_symbol, trade_id, "timestamp", price,
       CASE WHEN sd IS NULL OR sd = 0 THEN price IS NULL ELSE abs(price - m) > 3 * sd END AS is_outlier
FROM silver, stats
