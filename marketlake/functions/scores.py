"""Per-trade data-quality score."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quality_score(price: Column, volume: Column, symbol: Column, exchange: Column, timestamp: Column) -> Column:
    """Score from 0 to 1 in exact tenths; NULL when the price is NULL.

    4 tenths for a symbol and an exchange, 3 for a price in (0, 1,000,000),
    2 for a positive volume and 1 for an event time.  Points are summed as
    integers and divided once, so a perfect row scores exactly 1.0.
    """
    points = (
        F.when(symbol.isNotNull() & exchange.isNotNull(), 4).otherwise(0)
        + F.when((price > 0) & (price < 1_000_000), 3).otherwise(0)
        + F.when(volume > 0, 2).otherwise(0)
        + F.when(timestamp.isNotNull(), 1).otherwise(0)
    )
    return F.when(price.isNull(), F.lit(None).cast("double")).otherwise(points.cast("double") / F.lit(10.0))
