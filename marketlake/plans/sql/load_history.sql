SELECT load_id, max(load_ts) AS load_ts, count(*) AS "rows" FROM ticker_snapshots
GROUP BY load_id ORDER BY load_id DESC LIMIT 10
