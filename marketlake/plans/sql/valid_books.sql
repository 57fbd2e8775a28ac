SELECT * FROM books WHERE symbol IS NOT NULL AND (bids IS NOT NULL OR asks IS NOT NULL)
