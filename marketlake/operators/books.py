"""Order-book analytics: per-book liquidity, summaries, quantiles and book rebuilds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.config import BOOK_DEPTH_LEVELS
from marketlake.functions.times import flatten_window, millis_to_timestamp, utc_day
from marketlake.session import new_work_dir


def _depth(side: Column, levels: int) -> Column:
    """Volume summed over the first ``levels`` levels; 0 if empty, NULL if the side is NULL."""
    return F.aggregate(F.slice(side, 1, levels), F.lit(0.0), lambda acc, lvl: acc + lvl["volume"])


def _level_count(side: Column) -> Column:
    return F.when(side.isNull(), F.lit(0)).otherwise(F.size(side))


LIQUIDITY_COLUMNS = ["standard_symbol", "exchange", "bid_price", "ask_price", "spread_absolute", "spread_percent",
                     "bid_depth", "ask_depth", "total_depth", "depth_imbalance", "liquidity_score",
                     "orderbook_levels", "timestamp", "window_start", "window_end"]


def book_liquidity(books: DataFrame, depth_levels: int = BOOK_DEPTH_LEVELS) -> DataFrame:
    """Best prices, spread, depth, imbalance, liquidity score and level count of each book.

    Takes Silver books (``standard_symbol, exchange, bids, asks, timestamp``
    in epoch ms).  Levels are used as given, never sorted; a crossed book has
    a negative spread.  Stateless, so batch and stream give the same rows.
    """
    bids, asks = F.col("bids"), F.col("asks")
    event = millis_to_timestamp("timestamp")
    sides = books.select(
        "standard_symbol", "exchange", F.get(bids, 0)["price"].alias("bid_price"), F.get(asks, 0)["price"].alias("ask_price"),
        _depth(bids, depth_levels).alias("bid_depth"), _depth(asks, depth_levels).alias("ask_depth"),
        (_level_count(bids) + _level_count(asks)).alias("orderbook_levels"), event.alias("timestamp"))
    return (with_spread_and_depth(sides).withColumns({"window_start": F.col("timestamp"), "window_end": F.col("timestamp")})
            .select(*LIQUIDITY_COLUMNS))


def with_spread_and_depth(books: DataFrame) -> DataFrame:
    """Add spread, total depth, imbalance and liquidity score to the best prices and depths of both sides."""
    spread = F.col("ask_price") - F.col("bid_price")
    spread_pct = F.when(F.col("bid_price") > 0, spread / F.col("bid_price") * F.lit(100.0)).otherwise(F.lit(0.0))
    return (books
            .withColumns({"spread_absolute": spread, "spread_percent": spread_pct,
                          "total_depth": F.col("bid_depth") + F.col("ask_depth")})
            .withColumns({
                "depth_imbalance": F.when(F.col("total_depth") > 0,
                                          (F.col("bid_depth") - F.col("ask_depth")) / F.col("total_depth"))
                .otherwise(F.lit(0.0)),
                "liquidity_score": F.when(F.col("spread_percent") > 0,
                                          F.col("total_depth") / F.col("spread_percent")).otherwise(F.lit(0.0)),
            }))


def full_books(books: DataFrame) -> DataFrame:
    """Books that are full snapshots: ``snapshot`` true or NULL (incremental updates dropped)."""
    return books.where(F.col("snapshot").isNull() | F.col("snapshot"))


def hourly_liquidity_summary(metrics: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Per hour, symbol and exchange: book count, mean spread, depth and imbalance, best score, crossed books."""
    timed = metrics.where(F.col("timestamp").isNotNull())
    return (timed.groupBy(F.window("timestamp", duration).alias("window"), "standard_symbol", "exchange")
            .agg(F.count(F.lit(1)).alias("books"),
                 F.avg("spread_percent").alias("avg_spread_percent"),
                 F.avg("total_depth").alias("avg_total_depth"),
                 F.avg("depth_imbalance").alias("avg_depth_imbalance"),
                 F.max("liquidity_score").alias("max_liquidity_score"),
                 F.count(F.when(F.col("spread_absolute") < 0, F.lit(1))).alias("crossed_books"))
            .select("standard_symbol", "exchange", *flatten_window(), "books", "avg_spread_percent",
                    "avg_total_depth", "avg_depth_imbalance", "max_liquidity_score", "crossed_books"))


def spread_quantiles(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile of the spread per symbol and exchange.

    ``percentile_approx`` keeps a mergeable sketch per group, so a busy market
    is summarised by partial aggregates instead of one sorted task; its rank
    error is ``1 / accuracy``.
    """
    rows = metrics.where(F.col("timestamp").isNotNull() & F.col("bid_price").isNotNull()
                         & F.col("ask_price").isNotNull())
    q = F.percentile_approx("spread_percent", [0.5, 0.95], accuracy)
    return (rows.groupBy(utc_day("timestamp").alias("day"), "standard_symbol", "exchange")
            .agg(F.count(F.lit(1)).alias("books"), q.alias("_q"))
            .select("day", "standard_symbol", "exchange", "books",
                    F.col("_q")[0].alias("p50_spread_percent"), F.col("_q")[1].alias("p95_spread_percent")))


def quote_spread_summary(quotes: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Per exchange, symbol and minute: quote count, crossed quotes, mean spread and mean spread in bps."""
    timed = quotes.where(F.col("timestamp").isNotNull()).withColumn("_t", millis_to_timestamp("timestamp"))
    both = F.col("bid").isNotNull() & F.col("ask").isNotNull()
    spread = F.when(both, F.col("ask") - F.col("bid"))
    mid = (F.col("ask") + F.col("bid")) / F.lit(2.0)
    bps = F.when(both & ((F.col("ask") + F.col("bid")) > 0), (F.col("ask") - F.col("bid")) / mid * F.lit(10_000.0))
    return (timed.groupBy(F.window("_t", duration).alias("window"), "exchange", "symbol")
            .agg(F.count(F.lit(1)).alias("quotes"),
                 F.count(F.when(F.col("bid") > F.col("ask"), F.lit(1))).alias("crossed"),
                 F.avg(spread).alias("avg_spread"), F.avg(bps).alias("avg_spread_bps"))
            .select("exchange", "symbol", *flatten_window(), "quotes", "crossed", "avg_spread", "avg_spread_bps"))


def rebuild_order_books(books: DataFrame) -> DataFrame:
    """The book of every market (exchange, symbol) as it stands after all messages.

    Messages apply in order of (timestamp, last_update_id with NULLs first,
    kafka_timestamp).  A snapshot (``snapshot`` true or NULL) replaces the
    book; an update sets the volume at each listed price, 0 removing it.
    So the final book is: the last snapshot's levels, overridden price by
    price by the latest later message listing that price.  That is computed
    with aggregates and one join, never by replaying a market in one task:

    1. the order key of each market's last snapshot (partial aggregate);
    2. every level of that snapshot and of later messages, exploded;
    3. per (market, side, price), the volume of the latest listing
       (``max_by`` over order key and position in the message);
    4. positive volumes, numbered from the best price.
    """
    msgs = (books.where(F.col("timestamp").isNotNull() & F.col("symbol").isNotNull())
            .withColumn("_order", F.struct("timestamp", "last_update_id", "kafka_timestamp")))
    snap = F.col("snapshot").isNull() | F.col("snapshot")
    last_snapshot = (msgs.where(snap).groupBy("exchange", "symbol")
                     .agg(F.max("_order").alias("_snap_order"))
                     .withColumnsRenamed({"exchange": "_m_ex", "symbol": "_m_sym"}))
    # Written first, so that Spark knows how small it is and leaves the messages where they are.
    path = new_work_dir(books.sparkSession, "last_snapshots")
    last_snapshot.write.parquet(path)
    last_snapshot = books.sparkSession.read.schema(last_snapshot.schema).parquet(path)
    current = (msgs.join(last_snapshot, (F.col("exchange") == F.col("_m_ex")) & (F.col("symbol") == F.col("_m_sym")))
               .where(F.col("_order") >= F.col("_snap_order")))
    sides = F.array(
        F.struct(F.lit("bid").alias("side"), F.col("bids").alias("levels")),
        F.struct(F.lit("ask").alias("side"), F.col("asks").alias("levels")))
    per_side = current.select("exchange", "symbol", "_order", F.explode(sides).alias("_s"))
    levels = per_side.select("exchange", "symbol", "_order", F.col("_s.side").alias("side"),
                             F.posexplode_outer("_s.levels").alias("_pos", "_lvl"))
    listed = levels.where(F.col("_lvl").isNotNull() & F.col("_lvl.price").isNotNull()).select(
        "exchange", "symbol", "side", F.col("_lvl.price").alias("price"), F.col("_lvl.volume").alias("volume"),
        F.struct("_order", "_pos").alias("_seq"))
    final = (listed.groupBy("exchange", "symbol", "side", "price")
             .agg(F.max_by("volume", "_seq").alias("volume"))
             .where(F.col("volume") > 0))
    best_first = Window.partitionBy("exchange", "symbol", "side").orderBy(
        F.when(F.col("side") == "bid", -F.col("price")).otherwise(F.col("price")))
    return final.select("exchange", "symbol", "side", F.row_number().over(best_first).alias("level"),
                        "price", "volume")
