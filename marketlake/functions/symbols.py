"""Symbol normalisation: exchange spellings to ``BASE/QUOTE`` and currency pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_EX = "_alias_exchange"
_SYM = "_alias_symbol"
_STD = "_alias_standard"


def alias_lookup(aliases: DataFrame, blank_rule: bool = True) -> DataFrame:
    """Lookup rows ``(exchange, upper-case spelling, standard symbol)``.

    With ``blank_rule`` every exchange listed in the alias table also gets a
    row for the empty spelling with a NULL standard symbol, so that ``''``
    becomes NULL on known exchanges only.  Repeated alias rows are copies.
    """
    named = (aliases.where(F.col("symbol") != "")
             .select(F.col("exchange").alias(_EX), F.col("symbol").alias(_SYM),
                     F.col("standard_symbol").alias(_STD))
             .dropDuplicates([_EX, _SYM]))
    if not blank_rule:
        return named
    blanks = (aliases.select(F.col("exchange").alias(_EX)).distinct()
              .select(_EX, F.lit("").alias(_SYM), F.lit(None).cast("string").alias(_STD)))
    return named.unionByName(blanks)


def with_standard_symbol(df: DataFrame, aliases: DataFrame, symbol_col: str = "symbol",
                         out_col: str = "standard_symbol") -> DataFrame:
    """Add the standard symbol of each row's (exchange, symbol).

    Matches the exchange exactly and the upper-cased symbol; a miss keeps the
    symbol as written; ``''`` gives NULL on exchanges that have aliases.  The
    alias table is a lookup of a few rows per listed spelling; Spark
    broadcasts it while its size stays under the broadcast threshold, so the
    feed is not shuffled, and falls back to a shuffle join if it ever grows.
    """
    lookup = alias_lookup(aliases)
    sym = F.col(symbol_col)
    joined = df.join(lookup, (F.col("exchange") == F.col(_EX)) & (F.upper(sym) == F.col(_SYM)), "left")
    standard = (F.when(sym.isNull(), F.lit(None).cast("string"))
                .when(F.col(_SYM).isNotNull(), F.col(_STD))
                .otherwise(sym))
    return joined.withColumn(out_col, standard).drop(_EX, _SYM, _STD)


def with_alias_match(df: DataFrame, aliases: DataFrame, symbol_col: str = "symbol",
                     out_col: str = "has_alias") -> DataFrame:
    """Add a boolean telling whether the alias table knows the row's spelling."""
    lookup = alias_lookup(aliases, blank_rule=False).select(_EX, _SYM)
    joined = df.join(lookup, (F.col("exchange") == F.col(_EX)) & (F.upper(F.col(symbol_col)) == F.col(_SYM)), "left")
    return joined.withColumn(out_col, F.col(_SYM).isNotNull()).drop(_EX, _SYM)


def base_currency(standard_symbol: Column) -> Column:
    """First part of ``BASE/QUOTE`` (or ``BASE-QUOTE``); the whole symbol without a separator."""
    s = standard_symbol
    return (F.when(s.isNull() | (s == ""), F.lit(None).cast("string"))
            .when(s.contains("/"), F.split_part(s, F.lit("/"), F.lit(1)))
            .when(s.contains("-"), F.split_part(s, F.lit("-"), F.lit(1)))
            .otherwise(s))


def quote_currency(standard_symbol: Column) -> Column:
    """Second part of ``BASE/QUOTE`` (or ``BASE-QUOTE``); ``USD`` without a separator."""
    s = standard_symbol
    return (F.when(s.isNull() | (s == ""), F.lit(None).cast("string"))
            .when(s.contains("/"), F.split_part(s, F.lit("/"), F.lit(2)))
            .when(s.contains("-"), F.split_part(s, F.lit("-"), F.lit(2)))
            .otherwise(F.lit("USD")))
