"""Arbitrage jobs over Silver trades, fees and books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.config import ARBITRAGE_MIN_VOLUME, ARBITRAGE_THRESHOLD_PERCENT
from marketlake.functions.symbols import with_standard_symbol
from marketlake.operators import arbitrage as arb
from marketlake.operators import depth, routing
from marketlake.operators.books import book_liquidity, full_books
from marketlake.operators.cleaning import with_price_usd
from marketlake.plans.inputs import load, silver_book_rows, silver_trade_rows


def _fee_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    legs = arb.cross_exchange_legs(arb.best_price_windows(silver_trade_rows(spark, tables_dir)))
    return arb.with_fees(legs, load(spark, tables_dir, "exchange_fees"))


def _leg_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arb.leg_scores(book_liquidity(full_books(silver_book_rows(spark, tables_dir))))


def best_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest and dearest trade per 10-second window and pair."""
    return arb.best_prices(silver_trade_rows(spark, tables_dir))


def cross_exchange_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose best buy and sell are on different exchanges, with the gross spread."""
    legs = arb.cross_exchange_legs(arb.best_price_windows(silver_trade_rows(spark, tables_dir)))
    return arb.flat(legs, arb.BEST_PRICE_COLUMNS + ["spread_absolute", "spread_percent"])


def trade_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-exchange windows with both legs' fees and their total."""
    return arb.flat(_fee_rows(spark, tables_dir),
                    ["trading_pair", "window_start", "buy_exchange", "sell_exchange", "spread_percent",
                     "buy_fee_percent", "sell_fee_percent", "withdrawal_fee", "total_fees_percent"])


def arbitrage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee-adjusted opportunities above the profit threshold with enough volume."""
    return arb.flat(arb.opportunities(_fee_rows(spark, tables_dir)), arb.ARBITRAGE_COLUMNS)


def arbitrage_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Execute, monitor or ignore for every cross-exchange window."""
    return arb.flat(arb.recommended_actions(_fee_rows(spark, tables_dir)),
                    ["trading_pair", "window_start", "window_end", "buy_exchange", "sell_exchange",
                     "spread_percent", "estimated_profit_percent", "net_profit_percent", "min_volume",
                     "recommended_action"])


def liquidity_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opportunities whose two exchanges show enough book liquidity in the window."""
    gated = arb.liquidity_gate(arb.opportunities(_fee_rows(spark, tables_dir)), _leg_scores(spark, tables_dir))
    return arb.flat(gated, ["trading_pair", "window_start", "buy_exchange", "sell_exchange", "net_profit_percent",
                            "buy_liquidity_score", "sell_liquidity_score", "liquidity_check_passed"])


def gated_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every opportunity with fees, liquidity verdict and recommended action."""
    rows = arb.gated_opportunities(arb.opportunities(_fee_rows(spark, tables_dir)), _leg_scores(spark, tables_dir))
    return arb.flat(rows, ["trading_pair", "buy_exchange", "buy_price", "sell_exchange", "sell_price",
                           "spread_percent", "spread_absolute", "estimated_profit_percent", "buy_fee_percent",
                           "sell_fee_percent", "withdrawal_fee", "net_profit_percent", "min_volume",
                           "window_start", "window_end", "detection_timestamp", "liquidity_check_passed",
                           "recommended_action"])


def eur_usd_arbitrage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buying BTC for euros and selling it for dollars, or the reverse, with all prices in dollars."""
    priced = with_price_usd(silver_trade_rows(spark, tables_dir), load(spark, tables_dir, "usd_rates"))
    trades = priced.where(F.col("price_usd").isNotNull()).withColumn("price", F.col("price_usd"))
    legs = arb.cross_pair_legs(trades, "BTC/EUR", "BTC/USD")
    rows = arb.with_net_profit(arb.with_fees(legs, load(spark, tables_dir, "exchange_fees")))
    worthwhile = ((F.col("net_profit_percent") > ARBITRAGE_THRESHOLD_PERCENT)
                  & (F.col("min_volume") >= ARBITRAGE_MIN_VOLUME))
    return rows.select("window_start", "window_end", "buy_pair", "sell_pair", "buy_exchange", "buy_price",
                       "sell_exchange", "sell_price", "spread_percent", "net_profit_percent", "min_volume",
                       F.coalesce(worthwhile, F.lit(False)).alias("is_opportunity"))


def _full_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_standard_symbol(full_books(load(spark, tables_dir, "full_books")), load(spark, tables_dir, "symbol_aliases"))


def executable_arbitrage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of a pair could be bought on one exchange and sold on another at a profit, by both order books."""
    return depth.executable_arbitrage(_full_books(spark, tables_dir), load(spark, tables_dir, "exchange_fees"))


def arbitrage_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What all executable arbitrage would have earned with a limited stock on each exchange."""
    return routing.arbitrage_backtest(executable_arbitrage(spark, tables_dir))


def order_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large purchases split over all exchanges, compared with each exchange alone."""
    return routing.order_routing(_full_books(spark, tables_dir), load(spark, tables_dir, "exchange_fees"))
