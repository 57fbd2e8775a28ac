SELECT * FROM trades WHERE price IS NOT NULL AND volume IS NOT NULL AND symbol IS NOT NULL
