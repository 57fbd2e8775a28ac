"""Default parameters of the market-data jobs.

All of them are plain function arguments elsewhere; these are only defaults.
"""

# Gold bars: window length, slide and label.
BAR_WINDOW = "1 minute"
BAR_SLIDE = "30 seconds"
BAR_LABEL = "1 minute"

# The four configured bar settings: (window length, slide, label).
MULTI_WINDOWS = (
    ("1 minute", "30 seconds", "1 minute"),
    ("5 minutes", "1 minute", "5 minutes"),
    ("15 minutes", "5 minutes", "15 minutes"),
    ("1 hour", "15 minutes", "1 hour"),
)

# Late-data bound for every event-time stream.
WATERMARK_DELAY = "30 seconds"
WATERMARK_DELAY_MS = 30_000

# Arbitrage detection.
ARBITRAGE_WINDOW = "10 seconds"
ARBITRAGE_THRESHOLD_PERCENT = 0.5
ARBITRAGE_MIN_VOLUME = 1.0
EXECUTE_PROFIT_PERCENT = 1.0
MIN_LIQUIDITY_SCORE = 0.5

# Fees for an exchange missing from the fee table: taker percent, withdrawal amount.
DEFAULT_TAKER_FEE_PERCENT = 0.1
DEFAULT_WITHDRAWAL_FEE = 0.0

# Order books.
BOOK_DEPTH_LEVELS = 10
FEED_BOOK_LEVELS = 20

# Standard pairs the platform tracks.
TRACKED_PAIRS = ("BTC/USD", "ETH/USD", "BNB/USD", "SOL/USD", "XRP/USD")

# Data-quality thresholds.
OUTLIER_STD_THRESHOLD = 3.0
MAX_NULL_PERCENTAGE = 5.0
MIN_RECORDS_PER_BATCH = 10
FRESHNESS_THRESHOLD_SECONDS = 60.0
LATE_ARRIVAL_MS = 30_000

# Tickers: gap to the traded price, and move since the opening price, that deserve attention.
DRIFT_PERCENT = 0.5
MOVE_PERCENT = 5.0

# Table upkeep.
RETENTION_HOURS = 168
HISTORY_LIMIT = 10
ROWS_PER_FILE = 1_000_000

# Message-log topics by message type; anything else goes to the trade topic.
TOPIC_BY_TYPE = {
    "trade": "raw-trades",
    "orderbook": "raw-orderbook",
    "ticker": "raw-ticker",
    "spread": "raw-ticker",
}
DEFAULT_TOPIC = "raw-trades"
