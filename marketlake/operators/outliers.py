"""Price outliers: global, per feed, and robust iterative clipping per feed and hour."""

from __future__ import annotations

from itertools import count

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.config import OUTLIER_STD_THRESHOLD
from marketlake.session import new_work_dir


def price_outliers(trades: DataFrame, k: float = OUTLIER_STD_THRESHOLD, column: str = "price") -> DataFrame:
    """Flag rows whose value lies more than ``k`` sample standard deviations from the table mean.

    Mean and deviation come from one aggregate job (one scan) whose two
    numbers are inlined as literals, so the flagging pass needs no join.  If the
    deviation is 0 or NULL, a row is flagged exactly when its value is NULL.
    """
    mean_value, sd_value = trades.agg(F.avg(column), F.stddev_samp(column)).first()
    mean, sd = F.lit(mean_value).cast("double"), F.lit(sd_value).cast("double")
    x = F.col(column)
    flag = (F.when(sd.isNull() | (sd == 0), x.isNull())
            .otherwise(F.abs(x - mean) > F.lit(k) * sd))
    return trades.withColumn("is_outlier", flag)


def price_outliers_by(trades: DataFrame, by: Sequence[str], k: float = OUTLIER_STD_THRESHOLD,
                      column: str = "price") -> DataFrame:
    """Flag rows more than ``k`` standard deviations from the mean of their own group.

    Group statistics come from one partial aggregate and are written first, so
    that Spark knows how small they are and leaves the rows where they are when
    it joins them back on the (NULL-safe) group key; a group of one row, or with no spread, flags nothing.
    """
    keys = list(by)
    stats = trades.groupBy(*keys).agg(F.avg(column).alias("_mean"), F.stddev_samp(column).alias("_sd"))
    stats = stats.select(*[F.col(c).alias(f"_k_{c}") for c in keys], "_mean", "_sd")
    cond = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        cond = term if cond is None else cond & term
    path = new_work_dir(trades.sparkSession, "group_statistics")
    stats.write.parquet(path)
    joined = trades.join(trades.sparkSession.read.schema(stats.schema).parquet(path), cond, "left")
    x = F.col(column)
    flag = F.coalesce((F.col("_sd") > 0) & (F.abs(x - F.col("_mean")) > F.lit(k) * F.col("_sd")), F.lit(False))
    return joined.withColumn("is_outlier", flag).drop("_mean", "_sd", *[f"_k_{c}" for c in keys])


def robust_price_outliers(trades: DataFrame, by: Sequence[str], k: float = OUTLIER_STD_THRESHOLD,
                          column: str = "price") -> DataFrame:
    """Iterative ``k``-sigma clipping per group until a round flags nothing.

    Round ``r`` takes the mean and sample deviation of the group's rows not
    yet flagged and flags those beyond ``k`` deviations.  A row is therefore
    unflagged exactly when it lies within ``k`` deviations of every round's
    mean, so the state is one small row per group holding the highest lower and the
    lowest upper limit so far; the trade rows are scanned each round
    but never rewritten.  Each round is one aggregate over the rows joined
    with that group table:

    * ``n`` rows still unflagged, and their mean and deviation;
    * if ``n`` fell since the previous round, that round flagged something:
      count it, and narrow the limits if the new deviation is positive;
    * otherwise (or with a NULL or zero deviation) the group is settled.

    The input is written once to a work folder under the shared checkpoint
    folder, and the group table is written there every round, so each round
    scans only the key and value columns and plans stay short however many
    rounds run.  Every group that goes on has lost at least one row, so the
    loop ends by itself.  Output: the input rows with ``is_outlier`` and ``rounds`` (the
    number of rounds that flagged at least one row of the group).
    """
    keys = list(by)
    spark = trades.sparkSession
    work = new_work_dir(spark, "outlier_rounds")
    trades.write.parquet(f"{work}/input")
    trades = spark.read.parquet(f"{work}/input")
    x = F.col(column)
    groups = (trades.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_prev"))
              .withColumns({"_n_prev": F.lit(None).cast("bigint"),
                            "_low": F.lit(float("-inf")), "_high": F.lit(float("inf")),
                            "rounds": F.lit(0), "_active": F.lit(True)}))
    groups.write.parquet(f"{work}/groups-0")
    groups = spark.read.parquet(f"{work}/groups-0")

    def matches(g: DataFrame):
        cond = None
        for c in keys:
            term = F.col(c).eqNullSafe(F.col(f"_g_{c}"))
            cond = term if cond is None else cond & term
        return g.select(*[F.col(c).alias(f"_g_{c}") for c in keys], *[c for c in g.columns if c not in keys]), cond

    clipped = (x < F.col("_low")) | (x > F.col("_high"))

    for i in count(1):
        active, cond = matches(groups.where("_active"))
        joined = trades.join(active, cond).withColumn("_kept", F.when(~clipped, x))
        stats = joined.groupBy(*[f"_g_{c}" for c in keys]).agg(
            F.count("_kept").alias("_n"), F.avg("_kept").alias("_mean"), F.stddev_samp("_kept").alias("_sd"))
        stats = stats.select(*[F.col(f"_g_{c}").alias(f"_s_{c}") for c in keys], "_n", "_mean", "_sd")
        scond = None
        for c in keys:
            term = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
            scond = term if scond is None else scond & term
        step = groups.join(stats, scond, "left")
        flagged_before = F.col("_n_prev").isNotNull() & (F.col("_n") < F.col("_n_prev"))
        first = F.col("_n_prev").isNull()
        goes_on = F.col("_active") & (first | flagged_before) & (F.col("_sd") > 0)
        margin = F.when(goes_on, F.lit(k) * F.col("_sd"))
        groups = step.select(
            *keys,
            F.when(F.col("_active"), F.col("_n")).otherwise(F.col("_n_prev")).alias("_n_prev"),
            F.greatest("_low", F.col("_mean") - margin).alias("_low"), F.least("_high", F.col("_mean") + margin).alias("_high"),
            (F.col("rounds") + F.when(F.col("_active") & flagged_before, 1).otherwise(0)).alias("rounds"),
            F.coalesce(goes_on, F.lit(False)).alias("_active"))
        groups.write.parquet(f"{work}/groups-{i}")
        groups = spark.read.parquet(f"{work}/groups-{i}")
        if groups.where("_active").limit(1).count() == 0:
            break
    final, cond = matches(groups.select(*keys, "_low", "_high", "rounds"))
    out = trades.join(final, cond, "left")
    return (out.withColumn("is_outlier", F.coalesce(clipped, F.lit(False)))
            .drop("_low", "_high", *[f"_g_{c}" for c in keys]))
