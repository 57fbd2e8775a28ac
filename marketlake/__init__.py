"""marketlake: Spark jobs for multi-exchange crypto market data.

Raw exchange frames and message-log records are decoded into Bronze tables,
cleaned into Silver tables and summarised into Gold analytics (VWAP, volume
and market share, order-book liquidity, fee-adjusted arbitrage).  Every job
is a DataFrame transformation, so the same code runs as a batch job or as a
Structured Streaming query.
"""

__version__ = "0.1.0"
