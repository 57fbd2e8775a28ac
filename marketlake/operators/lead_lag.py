"""Which exchange's price moves first: correlated minute returns at several delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_LAG_MINUTES = 5
_MARKET = ["standard_symbol", "exchange"]


def minute_returns(bars: DataFrame) -> DataFrame:
    """Log return of every minute between a market's first and last bar: ``standard_symbol, exchange, minute, change``.

    ``bars`` are one-minute bars with ``window_start`` and ``close``; minutes without a bar keep the price before, so their
    return is 0.  Each bar needs the close before it and the minute of the bar after it.  They are
    looked up within a day; what lies beyond comes from a table of one row per market and day.
    """
    minute = F.floor(F.unix_seconds("window_start") / 60)
    timed = bars.select(*_MARKET, minute.alias("minute"), F.floor(minute / 1440).alias("day"), "close")
    days = timed.groupBy(*_MARKET, "day").agg(F.max_by("close", "minute").alias("last_close"),
                                              F.min("minute").alias("first_minute"))
    over_days = Window.partitionBy(*_MARKET).orderBy("day")
    edges = days.select(*_MARKET, "day", F.lag("last_close").over(over_days).alias("close_before"),
                        F.lead("first_minute").over(over_days).alias("minute_after"))
    in_day = Window.partitionBy(*_MARKET, "day").orderBy("minute")
    placed = timed.withColumns({"before": F.lag("close").over(in_day), "after": F.lead("minute").over(in_day)})
    joined = placed.join(edges, [*_MARKET, "day"])
    before = F.coalesce("before", "close_before")
    until = F.coalesce("after", "minute_after", F.col("minute") + 1) - 1
    steps = joined.select(*_MARKET, F.ln(F.col("close") / before).alias("change"), F.posexplode(
        F.sequence("minute", until)).alias("place", "minute"))
    return (steps.withColumn("change", F.when(F.col("place") > 0, 0.0).otherwise(F.col("change")))
            .where(F.col("change").isNotNull()).select(*_MARKET, "minute", "change"))


def price_lead_lag(returns: DataFrame, max_lag_minutes: int = MAX_LAG_MINUTES) -> DataFrame:
    """Correlation of each exchange's returns with every other exchange's returns 0 to ``max_lag_minutes`` later.

    Followers are listed once per delay under the leader's minute, so both sides meet on equal keys and a
    key holds one row per exchange.  The correlation is NULL for a single pair or a side that never changes.
    """
    leaders = returns.select("standard_symbol", F.col("exchange").alias("leader"), "minute", F.col("change").alias("x"))
    delays = F.explode(F.sequence(F.lit(0), F.lit(max_lag_minutes))).alias("lag_minutes")
    followers = returns.select("standard_symbol", F.col("exchange").alias("follower"), "minute",
                               F.col("change").alias("y"), delays)
    followers = followers.withColumn("minute", F.col("minute") - F.col("lag_minutes"))
    pairs = leaders.join(followers, ["standard_symbol", "minute"]).where("leader != follower")
    sums = pairs.groupBy("standard_symbol", "leader", "follower", "lag_minutes").agg(
        F.count("*").alias("num_pairs"), F.covar_pop("x", "y").alias("together"), F.stddev_pop("x").alias("sx"),
        F.stddev_pop("y").alias("sy"), ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("both_vary"))
    return sums.select("standard_symbol", "leader", "follower", "lag_minutes", "num_pairs", F.when(
        F.col("both_vary"), F.try_divide("together", F.col("sx") * F.col("sy"))).alias("correlation"))
