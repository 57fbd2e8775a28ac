WITH {{silver_trades}},
stats AS (SELECT standard_symbol, exchange, avg(price) AS m, stddev_samp(price) AS sd FROM silver GROUP BY ALL)
SELECT s.exchange, s.standard_symbol, s.trade_id, s."timestamp", s.price,
       coalesce(st.sd > 0 AND abs(s.price - st.m) > 3 * st.sd, false) AS is_outlier
FROM silver s JOIN stats st ON s.standard_symbol IS NOT DISTINCT FROM st.standard_symbol AND s.exchange = st.exchange
