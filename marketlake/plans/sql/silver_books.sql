WITH {{silver_books}}
SELECT standard_symbol, original_symbol, exchange, bids, asks, snapshot, last_update_id, epoch_ms("timestamp") AS event_time
FROM sbooks
