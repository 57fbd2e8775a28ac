"""The layered streams: message log to Bronze, Bronze to Silver, Silver to Gold.

Every stream reads a table folder (or a Kafka topic), writes a Parquet table
with its own checkpoint, and can run continuously (``processingTime``) or as
a backfill (``availableNow``).  Restarting on the same checkpoint resumes
where the stream stopped: the file sink commits each micro-batch once, so no
row is lost or written twice.

Gold streams set one 30-second watermark on ``event_time`` and emit each
window once, when the watermark passes its end (append mode).

History is not streamed into Gold, since a watermark would drop rows of a
backlog that is read in parts.  ``backfill_layers`` computes every window that
is closed by then in batch and records the *cutoff*: the latest event time less
the watermark delay.  ``start_layers`` then emits only windows that end after
the cutoff, from the Silver rows that can lie in one.  ``read_gold`` reads both.

A folder that no stream will ever resume can close its last windows with an
*end-of-input marker*: one all-NULL Silver row whose event time lies past every
window, written to a marker folder that the Gold stream reads alongside Silver.
The operators count trades on a column the marker leaves NULL, so the marker
closes windows but never produces a row.
"""

from __future__ import annotations

from collections.abc import Callable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlake.config import ARBITRAGE_WINDOW, BAR_LABEL, BAR_SLIDE, BAR_WINDOW, MOVE_PERCENT, WATERMARK_DELAY
from marketlake.functions.times import interval_micros, millis_to_timestamp
from marketlake.operators import arbitrage as arb
from marketlake.operators import bars
from marketlake.operators.books import book_liquidity, full_books
from marketlake.operators.cleaning import price_moves, silver_books, silver_tickers, silver_trades
from marketlake.operators.dedupe import TRADE_IDENTITY
from marketlake.sources import schemas
from marketlake.sources.messages import parse_book_messages, parse_ticker_messages, parse_trade_messages
from marketlake.sources.tables import file_pattern, read_declared, read_stream, with_stored_keys, write_table

Trigger = dict


def backfill() -> Trigger:
    """Process everything available now, then stop."""
    return {"availableNow": True}


def live(interval: str = "10 seconds") -> Trigger:
    """Run a micro-batch every ``interval``."""
    return {"processingTime": interval}


def start_append(df: DataFrame, path: str, checkpoint: str, trigger: Trigger,
                 partition_by: list[str] | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table folder with its own checkpoint."""
    writer = (with_stored_keys(df, partition_by or []).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for backfill queries to finish; a failed query raises."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err


def _processing_time(df: DataFrame) -> DataFrame:
    return df.withColumn("processing_timestamp", F.current_timestamp())


def log_stream(spark: SparkSession, path: str | None = None, kafka_options: dict[str, str] | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream: a folder or file of records, or Kafka topics when options are given."""
    if kafka_options:
        return spark.readStream.format("kafka").options(**kafka_options).load()
    return read_stream(spark, file_pattern(path), schemas.LOG_RECORD, max_files_per_trigger=max_files_per_trigger)


BRONZE_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "trades": parse_trade_messages,
    "orderbook": parse_book_messages,
    "ticker": parse_ticker_messages,
}


def start_bronze(log: DataFrame, root: str, trigger: Trigger) -> list[StreamingQuery]:
    """Fan the log out into three Bronze tables, one stateless stream per topic.

    Corrupt and resent records are kept (``corrupt`` flags the former).
    Each table has its own checkpoint under ``<root>/_checkpoints``.
    """
    return [start_append(_processing_time(parse(log)), f"{root}/bronze/{table}",
                         f"{root}/_checkpoints/bronze_{table}", trigger)
            for table, parse in BRONZE_TABLES.items()]


def start_silver_trades(trades: DataFrame, aliases: DataFrame, root: str, trigger: Trigger) -> StreamingQuery:
    """Bronze trades to Silver ``normalized_prices``, partitioned by standard symbol."""
    return start_append(silver_trades(trades, aliases), f"{root}/silver/normalized_prices",
                        f"{root}/_checkpoints/silver_trades", trigger, ["standard_symbol"])


def start_silver_books(books: DataFrame, aliases: DataFrame, root: str, trigger: Trigger) -> StreamingQuery:
    """Bronze books to the Silver book table, partitioned by standard symbol."""
    return start_append(silver_books(books, aliases), f"{root}/silver/orderbook",
                        f"{root}/_checkpoints/silver_books", trigger, ["standard_symbol"])


def start_silver_tickers(tickers: DataFrame, aliases: DataFrame, root: str, trigger: Trigger) -> StreamingQuery:
    """Bronze tickers to the Silver ticker table, partitioned by standard symbol."""
    return start_append(silver_tickers(tickers, aliases), f"{root}/silver/ticker",
                        f"{root}/_checkpoints/silver_tickers", trigger, ["standard_symbol"])


def silver_trades_stream(spark: SparkSession, root: str, with_markers: bool = False) -> DataFrame:
    """Silver trades as a stream, plus the end-of-input marker folder when asked."""
    data = read_layer(spark, root, "silver", "normalized_prices")
    if not with_markers:
        return data
    markers = read_stream(spark, f"{root}/silver/_end_markers", schemas.SILVER_TRADES)
    return data.unionByName(markers)


def write_end_marker(spark: SparkSession, root: str, after: str = "2 hours") -> None:
    """Write an end-of-input marker past the latest Silver event time.

    ``after`` must exceed the longest window plus the watermark delay; the
    marker then closes every window holding data.  Only for folders that no
    stream resumes: later data older than the marker's watermark is late.
    """
    latest = read_table_of(spark, root, "silver", "normalized_prices").agg(F.max("timestamp")).first()[0]
    marker_ms = int(latest or 0) + interval_micros(after) // 1000
    row = {f.name: None for f in schemas.SILVER_TRADES.fields}
    row["timestamp"] = marker_ms
    marker = (spark.createDataFrame([row], schemas.SILVER_TRADES)
              .withColumn("event_time", millis_to_timestamp("timestamp")))
    marker.coalesce(1).write.mode("append").parquet(f"{root}/silver/_end_markers")


def prepare_end_markers(spark: SparkSession, root: str) -> None:
    """Create the marker folder, so that streams can tail it before there is a marker."""
    spark.createDataFrame([], schemas.SILVER_TRADES).write.mode("append").parquet(f"{root}/silver/_end_markers")


def finish(queries: list[StreamingQuery]) -> None:
    """Let live queries process all they have got, then stop them."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


def _open_trades(silver: DataFrame, duration: str, delay: str, cutoff: int | None) -> DataFrame:
    """Watermarked trades that can lie in a window ending after the cutoff (epoch microseconds)."""
    if cutoff is not None:
        silver = silver.where(F.col("event_time") > F.timestamp_micros(F.lit(cutoff - interval_micros(duration))))
    return silver.withWatermark("event_time", delay)


def _open_windows(windows: DataFrame, cutoff: int | None) -> DataFrame:
    if cutoff is None:
        return windows
    return windows.where(F.col("window_end") > F.timestamp_micros(F.lit(cutoff)))


def start_gold_vwap(silver: DataFrame, root: str, trigger: Trigger, duration: str = BAR_WINDOW,
                    slide: str | None = BAR_SLIDE, label: str = BAR_LABEL,
                    delay: str = WATERMARK_DELAY, cutoff: int | None = None) -> StreamingQuery:
    """VWAP bars into Gold ``vwap``, partitioned by symbol and window length."""
    out = bars.vwap_bars(_open_trades(silver, duration, delay, cutoff), duration, slide, label)
    return start_append(_open_windows(out, cutoff), f"{root}/gold/vwap", f"{root}/_checkpoints/gold_vwap", trigger,
                        GOLD_TABLES["vwap"][1])


def start_gold_volume(silver: DataFrame, root: str, trigger: Trigger, duration: str = BAR_WINDOW,
                      slide: str | None = BAR_SLIDE, label: str = BAR_LABEL,
                      delay: str = WATERMARK_DELAY, cutoff: int | None = None) -> StreamingQuery:
    """Volume bars with market share and rank into Gold ``volume``, partitioned by symbol.

    Two chained stateful aggregates: per exchange, then per symbol.
    """
    out = bars.volume_bars(_open_trades(silver, duration, delay, cutoff), duration, slide, label)
    return start_append(_open_windows(out, cutoff), f"{root}/gold/volume", f"{root}/_checkpoints/gold_volume",
                        trigger, GOLD_TABLES["volume"][1])


def start_gold_liquidity(books: DataFrame, root: str, trigger: Trigger) -> StreamingQuery:
    """Per-book liquidity of full books into Gold ``liquidity``; stateless, no watermark needed."""
    out = book_liquidity(full_books(books))
    return start_append(out, f"{root}/gold/liquidity", f"{root}/_checkpoints/gold_liquidity", trigger,
                        GOLD_TABLES["liquidity"][1])


def _arbitrage_rows(silver: DataFrame, fees: DataFrame, duration: str) -> DataFrame:
    opps = arb.arbitrage(silver, fees, duration)
    return arb.flat(opps.withColumn("detection_timestamp", F.current_timestamp()), schemas.GOLD_ARBITRAGE.names)


def start_gold_arbitrage(silver: DataFrame, fees: DataFrame, root: str, trigger: Trigger,
                         duration: str = ARBITRAGE_WINDOW, delay: str = WATERMARK_DELAY,
                         cutoff: int | None = None) -> StreamingQuery:
    """Fee-adjusted arbitrage into Gold ``arbitrage``; the fee table is a static lookup."""
    out = _arbitrage_rows(_open_trades(silver, duration, delay, cutoff), fees, duration)
    return start_append(_open_windows(out, cutoff), f"{root}/gold/arbitrage", f"{root}/_checkpoints/gold_arbitrage",
                        trigger)


def start_price_alerts(tickers: DataFrame, root: str, trigger: Trigger,
                       threshold_percent: float = MOVE_PERCENT) -> StreamingQuery:
    """Silver tickers far from their opening price into the ``alerts`` table; stateless."""
    return start_append(price_moves(tickers, threshold_percent), f"{root}/gold/alerts",
                        f"{root}/_checkpoints/price_alerts", trigger)


def start_dedupe_trades(trades: DataFrame, root: str, trigger: Trigger, delay: str = WATERMARK_DELAY) -> StreamingQuery:
    """Drop repeated deliveries of a trade from the Bronze stream, state bounded by the watermark.

    The event time is part of the key (it is a function of ``timestamp``),
    so Spark can expire a key's state once the watermark passes it.
    """
    timed = trades.withColumn("event_time", millis_to_timestamp("timestamp")).withWatermark("event_time", delay)
    out = timed.dropDuplicates([*TRADE_IDENTITY, "event_time"])
    return start_append(out, f"{root}/bronze/trades_deduplicated", f"{root}/_checkpoints/dedupe_trades", trigger)


def marker_margin(*durations: str, delay: str = WATERMARK_DELAY) -> str:
    """A marker distance covering the longest window plus the delay, with a minute to spare."""
    longest = max(interval_micros(d) for d in durations)
    total = longest + interval_micros(delay) + 60_000_000
    return f"{total // 1_000_000} seconds"


#: Schema and partition columns of every layered table.
LAYER_TABLES = {
    ("bronze", "trades"): (schemas.BRONZE_TRADES, []),
    ("bronze", "orderbook"): (schemas.BRONZE_BOOKS, []),
    ("bronze", "ticker"): (schemas.BRONZE_TICKERS, []),
    ("silver", "normalized_prices"): (schemas.SILVER_TRADES, ["standard_symbol"]),
    ("silver", "orderbook"): (schemas.SILVER_BOOKS, ["standard_symbol"]),
    ("silver", "ticker"): (schemas.SILVER_TICKERS, ["standard_symbol"]),
}

GOLD_TABLES = {
    "vwap": (schemas.GOLD_VWAP, ["standard_symbol", "window_duration"]),
    "volume": (schemas.GOLD_VOLUME, ["standard_symbol"]),
    "liquidity": (schemas.GOLD_LIQUIDITY, ["standard_symbol", "exchange"]),
    "arbitrage": (schemas.GOLD_ARBITRAGE, []),
}


def _declared(layer: str, table: str):
    if (layer, table) not in LAYER_TABLES:
        known = ", ".join(f"{a}/{b}" for a, b in LAYER_TABLES)
        raise ValueError(f"unknown table {layer}/{table}; known: {known}")
    return LAYER_TABLES[layer, table]


def read_layer(spark: SparkSession, root: str, layer: str, table: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Tail a named Bronze or Silver table as a stream; an unknown name raises ``ValueError``.

    Bronze tables written by ``start_bronze`` also carry ``corrupt`` and
    ``processing_timestamp``; the declared columns are what downstream reads.
    """
    schema, partition_by = _declared(layer, table)
    return read_stream(spark, f"{root}/{layer}/{table}", schema, max_files_per_trigger=max_files_per_trigger,
                       partition_by=partition_by)


def read_table_of(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """A named Bronze or Silver table in batch; empty while nothing is written."""
    schema, partition_by = _declared(layer, table)
    return read_declared(spark, f"{root}/{layer}/{table}", schema, partition_by)


def read_gold(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A Gold table in batch: the windows of the history and those that streams have closed since."""
    schema, partition_by = GOLD_TABLES[table]
    return (read_declared(spark, f"{root}/gold/{table}", schema, partition_by)
            .unionByName(read_declared(spark, f"{root}/gold_history/{table}", schema, partition_by)))


def start_metrics(df: DataFrame, path: str, checkpoint: str, trigger: Trigger, output_mode: str = "append",
                  partition_by: list[str] | None = None) -> StreamingQuery:
    """Write a Gold stream in any output mode.

    Append goes straight to a Parquet sink.  Parquet has no update or
    complete mode, so those run through ``foreachBatch``: each micro-batch
    overwrites its own ``load_id = batch_id`` partition, which makes a
    replayed batch idempotent.  Read the latest state with
    ``operators.upkeep.table_as_of`` (complete mode: the greatest load only).
    """
    if output_mode == "append":
        return start_append(df, path, checkpoint, trigger, partition_by)
    if output_mode not in ("update", "complete"):
        raise ValueError(f"unknown output mode {output_mode!r}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({"load_id": F.lit(batch_id).cast("bigint"), "load_ts": F.current_timestamp()})
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id", *(partition_by or [])).parquet(path))

    return (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
            .trigger(**trigger).foreachBatch(write_batch).start())


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the recent micro-batches' stateful operators dropped as later than the watermark."""
    return sum(int(op.get("numRowsDroppedByWatermark", 0))
               for progress in query.recentProgress for op in progress.get("stateOperators", []))


def history_cutoff(spark: SparkSession, root: str) -> int | None:
    """End of the windows closed by ``write_gold_history``, in epoch microseconds; None without history."""
    row = read_declared(spark, f"{root}/gold_history/_cutoff", _CUTOFF).first()
    return row and row["cutoff"]


_CUTOFF = T.StructType([T.StructField("cutoff", T.LongType())])


def write_gold_history(spark: SparkSession, root: str, fees: DataFrame, delay: str = WATERMARK_DELAY) -> None:
    """Compute all Gold windows that the Silver trades have closed, in batch, and record the cutoff.

    Streaming sinks only show files of their own, so the windows go to tables beside them.  The cutoff is
    written last: a run that broke off is repeated in full, and a finished one is left as it is.
    """
    if read_declared(spark, f"{root}/gold_history/_cutoff", _CUTOFF).first() is not None:
        return
    silver = read_table_of(spark, root, "silver", "normalized_prices")
    latest = silver.agg(F.max(F.unix_micros("event_time"))).first()[0]
    cutoff = None if latest is None else latest - interval_micros(delay)
    if cutoff is not None:
        closed = silver.where(F.col("event_time") < F.timestamp_micros(F.lit(cutoff)))
        tables = {"vwap": bars.vwap_bars(closed, BAR_WINDOW, BAR_SLIDE, BAR_LABEL),
                  "volume": bars.volume_bars(closed, BAR_WINDOW, BAR_SLIDE, BAR_LABEL),
                  "arbitrage": _arbitrage_rows(closed, fees, ARBITRAGE_WINDOW)}
        for name, rows in tables.items():
            done = rows.where(F.col("window_end") <= F.timestamp_micros(F.lit(cutoff)))
            write_table(done, f"{root}/gold_history/{name}", "overwrite", GOLD_TABLES[name][1])
    spark.createDataFrame([(cutoff,)], _CUTOFF).coalesce(1).write.mode("overwrite").parquet(
        f"{root}/gold_history/_cutoff")


def fill_gold(spark: SparkSession, root: str, fees: DataFrame) -> None:
    """Write all four Gold tables from the Silver history, ready for the live streams to go on.

    Liquidity has no windows to close, so its own stream works off the history and later resumes there.
    """
    write_gold_history(spark, root, fees)
    await_all([start_gold_liquidity(read_layer(spark, root, "silver", "orderbook"), root, backfill())])


def start_silver(spark: SparkSession, root: str, aliases: DataFrame, trigger: Trigger,
                 max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the three Bronze-to-Silver streams.  They keep no state, so their intake may be limited."""
    starts = {"trades": start_silver_trades, "orderbook": start_silver_books, "ticker": start_silver_tickers}
    return [start(read_layer(spark, root, "bronze", table, max_files_per_trigger), aliases, root, trigger)
            for table, start in starts.items()]


def start_gold(spark: SparkSession, root: str, fees: DataFrame, trigger: Trigger,
               with_markers: bool = False) -> list[StreamingQuery]:
    """Start the four Silver-to-Gold streams where the history ends."""
    cutoff = history_cutoff(spark, root)
    silver = silver_trades_stream(spark, root, with_markers)
    return [start_gold_vwap(silver, root, trigger, cutoff=cutoff),
            start_gold_volume(silver, root, trigger, cutoff=cutoff),
            start_gold_arbitrage(silver, fees, root, trigger, cutoff=cutoff),
            start_gold_liquidity(read_layer(spark, root, "silver", "orderbook"), root, trigger)]


def start_layers(spark: SparkSession, root: str, log: DataFrame, aliases: DataFrame, fees: DataFrame,
                 trigger: Trigger, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Run every layer at once: log to Bronze, Bronze to Silver, Silver to Gold (ten queries).

    Each query tails the table the previous layer writes, with its own
    checkpoint, so any one can be restarted alone.  The downstream tables
    must already exist: start with ``backfill_layers`` once, or create them.
    """
    return [*start_bronze(log, root, trigger),
            *start_silver(spark, root, aliases, trigger, max_files_per_trigger),
            *start_gold(spark, root, fees, trigger)]


def backfill_layers(spark: SparkSession, root: str, log: DataFrame, aliases: DataFrame, fees: DataFrame,
                    max_files_per_trigger: int | None = None) -> None:
    """Replay the log through all layers, one after the other, ready for ``start_layers`` to go on.

    Gold then holds every window that ends at least the watermark delay before the latest trade; later
    windows stay open for the live streams.
    """
    await_all(start_bronze(log, root, backfill()))
    await_all(start_silver(spark, root, aliases, backfill(), max_files_per_trigger))
    fill_gold(spark, root, fees)
