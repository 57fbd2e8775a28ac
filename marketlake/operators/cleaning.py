"""Bronze-to-Silver cleaning: validation, event time, symbols, prices and scores.

Every operator is a stateless projection or filter, so it runs unchanged on
a batch DataFrame or on a stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.config import MOVE_PERCENT, TRACKED_PAIRS
from marketlake.functions.scores import quality_score
from marketlake.functions.symbols import base_currency, quote_currency, with_alias_match, with_standard_symbol
from marketlake.functions.times import millis_to_timestamp


def valid_trades(trades: DataFrame) -> DataFrame:
    """Trades carrying a price, a volume and a symbol (``''`` and a NULL time pass)."""
    return trades.where(F.col("price").isNotNull() & F.col("volume").isNotNull() & F.col("symbol").isNotNull())


def valid_books(books: DataFrame) -> DataFrame:
    """Book messages with a symbol and at least one side (empty arrays count)."""
    return books.where(F.col("symbol").isNotNull() & (F.col("bids").isNotNull() | F.col("asks").isNotNull()))


def valid_tickers(tickers: DataFrame) -> DataFrame:
    """Ticker messages with a symbol and a last price."""
    return tickers.where(F.col("symbol").isNotNull() & F.col("last_price").isNotNull())


def clamped_volume(volume: str = "volume") -> Column:
    """Negative volume becomes 0.0; NULL stays NULL."""
    v = F.col(volume)
    return F.when(v < 0, F.lit(0.0)).otherwise(v)


def clean_prices(trades: DataFrame) -> DataFrame:
    """Price as a double (not rounded) and negative volume as 0."""
    return trades.withColumns({"price": F.col("price").try_cast("double"), "volume": clamped_volume()})


def with_event_time(df: DataFrame, millis_col: str = "timestamp", out_col: str = "event_time") -> DataFrame:
    """Add the epoch-millisecond event time as a timestamp, milliseconds kept."""
    return df.withColumn(out_col, millis_to_timestamp(millis_col))


def with_quality_score(trades: DataFrame, out_col: str = "data_quality_score") -> DataFrame:
    """Add the 0-1 data-quality score of each trade (see ``quality_score``)."""
    return trades.withColumn(out_col, quality_score(F.col("price"), F.col("volume"), F.col("symbol"),
                                                    F.col("exchange"), F.col("timestamp")))


def silver_trades(trades: DataFrame, aliases: DataFrame) -> DataFrame:
    """Bronze trades to the Silver price table.

    Valid trades only; standard symbol from the alias table; volume clamped at
    0; millisecond event time; quality score from the Bronze values; base and
    quote currency from the standard symbol.
    """
    scored = with_quality_score(valid_trades(trades))
    named = with_standard_symbol(scored, aliases)
    return named.select(
        "standard_symbol",
        F.col("symbol").alias("original_symbol"),
        "exchange",
        F.col("price").try_cast("double").alias("price"),
        clamped_volume().alias("volume"),
        "side",
        "trade_id",
        "timestamp",
        millis_to_timestamp("timestamp").alias("event_time"),
        "data_quality_score",
        base_currency(F.col("standard_symbol")).alias("base_currency"),
        quote_currency(F.col("standard_symbol")).alias("quote_currency"),
    )


def silver_books(books: DataFrame, aliases: DataFrame) -> DataFrame:
    """Bronze books to the Silver book table: valid books, standard symbol, event time."""
    named = with_standard_symbol(valid_books(books), aliases)
    return named.select(
        "standard_symbol",
        F.col("symbol").alias("original_symbol"),
        "exchange", "bids", "asks", "snapshot", "last_update_id", "timestamp",
        millis_to_timestamp("timestamp").alias("event_time"),
    )


TICKER_VALUE_COLUMNS = ("last_price", "open_price", "high_price", "low_price", "volume", "quote_volume",
                        "price_change", "price_change_percent", "num_trades", "best_bid", "best_ask", "vwap")


def silver_tickers(tickers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Bronze tickers to the Silver ticker table: valid tickers, standard symbol, event time."""
    named = with_standard_symbol(valid_tickers(tickers), aliases)
    return named.select(
        "standard_symbol",
        F.col("symbol").alias("original_symbol"),
        "exchange", *TICKER_VALUE_COLUMNS,
        millis_to_timestamp("timestamp").alias("event_time"),
    )


def price_moves(tickers: DataFrame, threshold_percent: float = MOVE_PERCENT) -> DataFrame:
    """Silver tickers whose last price is at least ``threshold_percent`` away from a positive opening price."""
    change = (F.col("last_price") - F.col("open_price")) / F.col("open_price") * F.lit(100.0)
    return (tickers.where(F.col("open_price") > 0).withColumn("change_percent", change)
            .where(F.abs("change_percent") >= threshold_percent)
            .select("standard_symbol", "exchange", "event_time", "last_price", "open_price", "change_percent",
                    F.when(F.col("change_percent") > 0, "up").otherwise("down").alias("direction")))


def currency_pairs(trades: DataFrame, aliases: DataFrame) -> DataFrame:
    """Base and quote currency of every distinct (exchange, symbol) in the feed.

    De-duplicates before the lookup, so the lookup touches one row per spelling.
    """
    spellings = trades.select("exchange", "symbol").distinct()
    named = with_standard_symbol(spellings, aliases)
    return named.select("exchange", "symbol", "standard_symbol",
                        base_currency(F.col("standard_symbol")).alias("base_currency"),
                        quote_currency(F.col("standard_symbol")).alias("quote_currency"))


def with_price_usd(df: DataFrame, rates: DataFrame, quote_col: str = "quote_currency",
                   out_col: str = "price_usd") -> DataFrame:
    """Price times the USD rate of the row's quote currency.

    ``USD`` uses 1 when the rate table has no USD row; a missing rate, a NULL
    rate or a NULL quote currency gives NULL.
    """
    lookup = (rates.select(F.col("quote_currency").alias("_rate_ccy"), F.col("usd_rate").alias("_rate"))
              .dropDuplicates(["_rate_ccy"]))
    joined = df.join(lookup, F.col(quote_col) == F.col("_rate_ccy"), "left")
    rate = (F.when(F.col("_rate_ccy").isNotNull(), F.col("_rate"))
            .when(F.col(quote_col) == "USD", F.lit(1.0)))
    return joined.withColumn(out_col, F.col("price") * rate).drop("_rate_ccy", "_rate")


def tracked_pairs(df: DataFrame, pairs: Iterable[str] = TRACKED_PAIRS, symbol_col: str = "standard_symbol") -> DataFrame:
    """Rows whose standard symbol is one of the tracked pairs (exact match)."""
    return df.where(F.col(symbol_col).isin(list(pairs)))


def symbol_alias_misses(trades: DataFrame, books: DataFrame, tickers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Exchange spellings without an alias, with the missing-row count per feed.

    Counts per (exchange, spelling, feed) first, so only the distinct
    spellings meet the alias table.
    """
    def counted(df: DataFrame, feed: str) -> DataFrame:
        return df.groupBy("exchange", "symbol").agg(F.count(F.lit(1)).alias("n")).withColumn("feed", F.lit(feed))

    spellings = counted(trades, "trade").unionByName(counted(books, "book")).unionByName(counted(tickers, "ticker"))
    misses = with_alias_match(spellings, aliases).where(~F.col("has_alias"))

    def rows(feed: str):
        return F.sum(F.when(F.col("feed") == feed, F.col("n")).otherwise(F.lit(0))).cast("bigint")

    return misses.groupBy("exchange", "symbol").agg(
        rows("trade").alias("trade_rows"), rows("book").alias("book_rows"), rows("ticker").alias("ticker_rows"))
