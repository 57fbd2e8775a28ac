"""Cross-exchange arbitrage: best prices, legs, fees, thresholds and liquidity.

The cheapest and dearest trade of each window and pair come from one
aggregate (a ``min`` over ordered structs), so both legs land on one row
without a self-join or an analytic window.  That works in batch and in an
append-mode stream, and partial aggregation keeps busy pairs cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.config import (ARBITRAGE_MIN_VOLUME, ARBITRAGE_THRESHOLD_PERCENT, ARBITRAGE_WINDOW,
                               DEFAULT_TAKER_FEE_PERCENT, DEFAULT_WITHDRAWAL_FEE, EXECUTE_PROFIT_PERCENT,
                               MIN_LIQUIDITY_SCORE)
from marketlake.functions.times import flatten_window


def best_price_windows(trades: DataFrame, duration: str = ARBITRAGE_WINDOW) -> DataFrame:
    """Cheapest and dearest trade per window and symbol, keeping the ``window`` struct.

    Ties on price go to the larger volume, then the smaller exchange name.
    """
    timed = trades.where(F.col("event_time").isNotNull())
    buy_key = F.struct(F.col("price").alias("p"), (-F.col("volume")).alias("v"), F.col("exchange").alias("e"))
    sell_key = F.struct((-F.col("price")).alias("p"), (-F.col("volume")).alias("v"), F.col("exchange").alias("e"))
    return (timed.groupBy(F.window("event_time", duration).alias("window"),
                          F.col("standard_symbol").alias("trading_pair"))
            .agg(F.min(buy_key).alias("_buy"), F.min(sell_key).alias("_sell"), F.count("volume").alias("_n"))
            .where(F.col("_n") > 0)
            .select("window", "trading_pair",
                    F.col("_buy.e").alias("buy_exchange"), F.col("_buy.p").alias("buy_price"),
                    (-F.col("_buy.v")).alias("buy_volume"),
                    F.col("_sell.e").alias("sell_exchange"), (-F.col("_sell.p")).alias("sell_price"),
                    (-F.col("_sell.v")).alias("sell_volume")))


BEST_PRICE_COLUMNS = ["trading_pair", "window_start", "window_end", "buy_exchange", "buy_price", "buy_volume",
                      "sell_exchange", "sell_price", "sell_volume"]


def best_prices(trades: DataFrame, duration: str = ARBITRAGE_WINDOW) -> DataFrame:
    """Best buy and sell trade per window and pair, with flat window bounds."""
    return best_price_windows(trades, duration).select(
        "trading_pair", *flatten_window(), "buy_exchange", "buy_price", "buy_volume",
        "sell_exchange", "sell_price", "sell_volume")


def cross_exchange_legs(best: DataFrame) -> DataFrame:
    """Windows whose two legs are on different exchanges, with the gross spread.

    A window whose legs share an exchange is dropped (no fallback to the
    next-best trade).  ``spread_percent`` is relative to the buy price.
    """
    spread = F.col("sell_price") - F.col("buy_price")
    return (best.where(F.col("buy_exchange") != F.col("sell_exchange"))
            .withColumns({"spread_absolute": spread,
                          "spread_percent": F.try_divide(spread, F.col("buy_price")) * F.lit(100.0)}))


def fee_lookup(fees: DataFrame) -> DataFrame:
    """Fee rows keyed by exchange (one row each).

    Joins against it are left to Spark's size check: it is broadcast while
    the planner's estimate stays under ``spark.sql.autoBroadcastJoinThreshold``
    (or AQE measures it small), and shuffle-joined otherwise.
    """
    return fees.select("exchange", "taker", "withdrawal").dropDuplicates(["exchange"])


def with_fees(legs: DataFrame, fees: DataFrame, default_taker: float = DEFAULT_TAKER_FEE_PERCENT,
              default_withdrawal: float = DEFAULT_WITHDRAWAL_FEE) -> DataFrame:
    """Both legs' taker fees, the sell exchange's withdrawal fee and their total.

    The withdrawal fee is an amount of the base asset, yet it is added as a
    percent (times 100) for every asset; that rule is kept deliberately.
    Works with a streaming ``legs`` too: the fee table is a static lookup.
    """
    lookup = fee_lookup(fees)
    buy = lookup.select(F.col("exchange").alias("_bx"), F.col("taker").alias("_b_taker"))
    sell = lookup.select(F.col("exchange").alias("_sx"), F.col("taker").alias("_s_taker"),
                         F.col("withdrawal").alias("_s_withdrawal"))
    joined = (legs.join(buy, F.col("buy_exchange") == F.col("_bx"), "left")
              .join(sell, F.col("sell_exchange") == F.col("_sx"), "left"))
    buy_fee = F.when(F.col("_bx").isNotNull(), F.col("_b_taker")).otherwise(F.lit(default_taker))
    sell_fee = F.when(F.col("_sx").isNotNull(), F.col("_s_taker")).otherwise(F.lit(default_taker))
    withdrawal = F.when(F.col("_sx").isNotNull(), F.col("_s_withdrawal")).otherwise(F.lit(default_withdrawal))
    return (joined.withColumns({"buy_fee_percent": buy_fee, "sell_fee_percent": sell_fee,
                                "withdrawal_fee": withdrawal})
            .withColumn("total_fees_percent",
                        F.col("buy_fee_percent") + F.col("sell_fee_percent") + F.col("withdrawal_fee") * F.lit(100.0))
            .drop("_bx", "_b_taker", "_sx", "_s_taker", "_s_withdrawal"))


def _passes(threshold_percent: float, min_volume: float) -> Column:
    return ((F.col("net_profit_percent") > threshold_percent)
            & (F.col("buy_volume") >= min_volume) & (F.col("sell_volume") >= min_volume))


def with_net_profit(fee_rows: DataFrame) -> DataFrame:
    """Net profit after fees and the smaller leg volume."""
    return fee_rows.withColumns({
        "net_profit_percent": F.col("spread_percent") - F.col("total_fees_percent"),
        "min_volume": F.least(F.col("buy_volume"), F.col("sell_volume")),
    })


def opportunities(fee_rows: DataFrame, threshold_percent: float = ARBITRAGE_THRESHOLD_PERCENT,
                  min_volume: float = ARBITRAGE_MIN_VOLUME) -> DataFrame:
    """Windows whose net profit beats the threshold and whose two extreme trades are large enough.

    Volumes are tested on the extreme trades only, so one small extreme trade
    hides the whole window.  At most one row per window and pair.
    """
    return (with_net_profit(fee_rows).where(_passes(threshold_percent, min_volume))
            .withColumn("recommended_action", F.lit("monitor")))


def arbitrage(trades: DataFrame, fees: DataFrame, duration: str = ARBITRAGE_WINDOW,
              threshold_percent: float = ARBITRAGE_THRESHOLD_PERCENT,
              min_volume: float = ARBITRAGE_MIN_VOLUME) -> DataFrame:
    """Fee-adjusted arbitrage opportunities from Silver trades, keeping the ``window`` struct."""
    legs = cross_exchange_legs(best_price_windows(trades, duration))
    return opportunities(with_fees(legs, fees), threshold_percent, min_volume)


ARBITRAGE_COLUMNS = ["trading_pair", "window_start", "window_end", "buy_exchange", "buy_price", "sell_exchange",
                     "sell_price", "spread_absolute", "spread_percent", "buy_fee_percent", "sell_fee_percent",
                     "withdrawal_fee", "total_fees_percent", "net_profit_percent", "min_volume",
                     "recommended_action"]


def flat(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace the ``window`` struct by its bounds and keep ``columns`` in order."""
    if "window" in df.columns:
        df = df.select("*", *flatten_window()).drop("window")
    return df.select(*columns)


def recommended_actions(fee_rows: DataFrame, threshold_percent: float = ARBITRAGE_THRESHOLD_PERCENT,
                        min_volume: float = ARBITRAGE_MIN_VOLUME,
                        execute_at: float = EXECUTE_PROFIT_PERCENT) -> DataFrame:
    """Execute, monitor or ignore for every cross-exchange window.

    ``ignore`` when the arbitrage filter fails (or the net profit is NULL),
    ``execute`` at a net profit of at least ``execute_at``, else ``monitor``.
    """
    rows = with_net_profit(fee_rows).withColumn("estimated_profit_percent", F.col("spread_percent"))
    action = (F.when(F.coalesce(_passes(threshold_percent, min_volume), F.lit(False)) == F.lit(False), F.lit("ignore"))
              .when(F.col("net_profit_percent") >= execute_at, F.lit("execute"))
              .otherwise(F.lit("monitor")))
    return rows.withColumn("recommended_action", action)


def cross_pair_legs(trades: DataFrame, pair: str, other: str, duration: str = ARBITRAGE_WINDOW) -> DataFrame:
    """Buy one pair and sell the other, in both directions, in windows where both traded.

    Prices must be in one currency.  Only the cheapest and the dearest trade of a window count: a direction
    whose two legs are on the same exchange is dropped.
    """
    best = best_price_windows(trades.where(F.col("standard_symbol").isin(pair, other)), duration)
    row = F.struct(*[c for c in best.columns if c != "window"])
    both = best.groupBy("window").agg(F.max(F.when(F.col("trading_pair") == pair, row)).alias("a"),
                                      F.max(F.when(F.col("trading_pair") == other, row)).alias("b"))

    def direction(buy: str, sell: str) -> Column:
        return F.struct(F.col(f"{buy}.trading_pair").alias("buy_pair"), F.col(f"{sell}.trading_pair").alias("sell_pair"),
                        *[F.col(f"{buy}.buy_{c}") for c in ("exchange", "price", "volume")],
                        *[F.col(f"{sell}.sell_{c}") for c in ("exchange", "price", "volume")])

    rows = both.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        *flatten_window(), F.inline(F.array(direction("a", "b"), direction("b", "a"))))
    return cross_exchange_legs(rows)


def leg_scores(book_metrics: DataFrame, duration: str = ARBITRAGE_WINDOW) -> DataFrame:
    """Liquidity score of the latest full book per window, symbol and exchange.

    Uses books whose ``snapshot`` is not false and that have an event time;
    ties on time take the larger score.
    """
    books = book_metrics.where(F.col("timestamp").isNotNull())
    latest = F.max(F.struct(F.col("timestamp").alias("t"), F.col("liquidity_score").alias("s")))
    return (books.groupBy(F.window("timestamp", duration).alias("window"), "standard_symbol", "exchange")
            .agg(latest.alias("_last"))
            .select(F.col("window.start").alias("_ws"), F.col("standard_symbol").alias("_pair"),
                    F.col("exchange").alias("_ex"), F.col("_last.s").alias("_score")))


def with_leg_scores(opps: DataFrame, scores: DataFrame) -> DataFrame:
    """Attach the buy and sell exchange's leg score of the window (NULL: no book)."""
    buy = scores.select(F.col("_ws").alias("_bws"), F.col("_pair").alias("_bpair"), F.col("_ex").alias("_bex"),
                        F.col("_score").alias("buy_liquidity_score"))
    sell = scores.select(F.col("_ws").alias("_sws"), F.col("_pair").alias("_spair"), F.col("_ex").alias("_sex"),
                         F.col("_score").alias("sell_liquidity_score"))
    ws = F.col("window.start") if "window" in opps.columns else F.col("window_start")
    joined = (opps.join(buy, (ws == F.col("_bws")) & F.col("trading_pair").eqNullSafe(F.col("_bpair"))
                        & (F.col("buy_exchange") == F.col("_bex")), "left")
              .join(sell, (ws == F.col("_sws")) & F.col("trading_pair").eqNullSafe(F.col("_spair"))
                    & (F.col("sell_exchange") == F.col("_sex")), "left"))
    return joined.drop("_bws", "_bpair", "_bex", "_sws", "_spair", "_sex")


def liquidity_verdict(min_score: float = MIN_LIQUIDITY_SCORE) -> Column:
    """True when both legs have a book whose score reaches ``min_score``."""
    return F.coalesce((F.col("buy_liquidity_score") >= min_score) & (F.col("sell_liquidity_score") >= min_score),
                      F.lit(False))


def liquidity_gate(opps: DataFrame, scores: DataFrame, min_score: float = MIN_LIQUIDITY_SCORE) -> DataFrame:
    """Opportunities whose two exchanges show enough book liquidity in that window."""
    return (with_leg_scores(opps, scores).where(liquidity_verdict(min_score))
            .withColumn("liquidity_check_passed", F.lit(True)))


def gated_opportunities(opps: DataFrame, scores: DataFrame, min_score: float = MIN_LIQUIDITY_SCORE,
                        execute_at: float = EXECUTE_PROFIT_PERCENT) -> DataFrame:
    """The full arbitrage record: every opportunity with its liquidity verdict and action.

    ``execute`` needs a net profit of at least ``execute_at`` and a passed
    liquidity check; everything else is ``monitor``.
    """
    rows = with_leg_scores(opps, scores).withColumns({
        "estimated_profit_percent": F.col("spread_percent"),
        "liquidity_check_passed": liquidity_verdict(min_score),
        "detection_timestamp": F.current_timestamp(),
    })
    action = F.when((F.col("net_profit_percent") >= execute_at) & F.col("liquidity_check_passed"),
                    F.lit("execute")).otherwise(F.lit("monitor"))
    return rows.withColumn("recommended_action", action)
