"""Price outliers against stored hourly price distributions.

One mergeable sketch per market and hour is written once.  Any period is then judged from the sketches it
covers, without reading its trades again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.joins import join_on
from marketlake.functions.times import utc_floor
from marketlake.session import new_work_dir

#: Accuracy of the sketches: at this size quantiles are within about 0.3 % of their rank.
SKETCH_SIZE = 2000
BASELINE_HOURS = 24
SPREAD_FACTOR = 3.0
MIN_BASELINE_TRADES = 10
_MARKET = ["standard_symbol", "exchange"]


def hourly_distributions(trades: DataFrame, path: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Write the price distribution of every market and UTC hour to the new folder ``path``, and read it back."""
    hours = trades.groupBy(*_MARKET, utc_floor("event_time", 3600).alias("hour")).agg(
        F.kll_sketch_agg_double("price", size).alias("prices"), F.count("*").alias("trades"))
    hours.write.mode("errorifexists").parquet(path)
    return trades.sparkSession.read.parquet(path)


def baselines(distributions: DataFrame, hours: int = BASELINE_HOURS) -> DataFrame:
    """Quartiles and number of trades of the ``hours`` before each stored hour.

    Every stored hour is sent on to the hours that look back at it, which merge what they get.
    """
    ahead = F.explode(F.sequence(F.lit(1), F.lit(hours)))
    sent = distributions.select(*_MARKET, "hour", "prices", "trades", ahead.alias("ahead")).withColumn(
        "hour", F.timestamp_seconds(F.unix_seconds("hour") + 3600 * F.col("ahead")))
    judged = join_on(sent, distributions.select(*_MARKET, "hour"), [*_MARKET, "hour"], "left_semi")
    merged = judged.groupBy(*_MARKET, "hour").agg(F.kll_merge_agg_double("prices").alias("prices"),
                                                  F.sum("trades").alias("baseline_trades"))
    return merged.select(*_MARKET, "hour", "baseline_trades",
                         F.kll_sketch_get_quantile_double("prices", F.lit(0.25)).alias("p25_price"),
                         F.kll_sketch_get_quantile_double("prices", F.lit(0.75)).alias("p75_price"))


def rolling_price_outliers(trades: DataFrame, factor: float = SPREAD_FACTOR,
                           min_trades: int = MIN_BASELINE_TRADES) -> DataFrame:
    """Trades priced more than ``factor`` quartile ranges outside the quartiles of the 24 hours before their hour.

    ``is_outlier`` is NULL for a baseline of fewer than ``min_trades`` trades.  Both the distributions and
    the baselines are written, so that Spark knows how small the table is that the trades are joined with.
    """
    work = new_work_dir(trades.sparkSession, "price_history")
    timed = trades.where(F.col("event_time").isNotNull())
    baselines(hourly_distributions(timed, f"{work}/hours")).write.parquet(f"{work}/baselines")
    known = trades.sparkSession.read.parquet(f"{work}/baselines")
    joined = join_on(timed.withColumn("hour", utc_floor("event_time", 3600)), known, [*_MARKET, "hour"], "left")
    margin = factor * (F.col("p75_price") - F.col("p25_price"))
    outside = (F.col("price") < F.col("p25_price") - margin) | (F.col("price") > F.col("p75_price") + margin)
    return joined.withColumn("baseline_trades", F.coalesce("baseline_trades", F.lit(0))).select(
        "exchange", "standard_symbol", "trade_id", "event_time", "price", "baseline_trades", "p25_price", "p75_price",
        F.when(F.col("baseline_trades") >= min_trades, outside).alias("is_outlier"))
