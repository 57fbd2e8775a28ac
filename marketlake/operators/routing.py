"""What order books would have done for a buyer: large purchases split over exchanges, and arbitrage with limited stock."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.config import DEFAULT_TAKER_FEE_PERCENT
from marketlake.operators.arbitrage import fee_lookup
from marketlake.operators.depth import WINDOW_SECONDS, latest_books

ORDER_VALUES = (1_000.0, 10_000.0, 100_000.0)
STARTING_STOCK = 100.0


def order_routing(books: DataFrame, fees: DataFrame, order_values: Sequence[float] = ORDER_VALUES,
                  seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Spend each order value on the cheapest asks of all exchanges together, fees included.

    One row per window, symbol, order value and exchange with asks: the volume bought there and its cost.
    ``single_volume`` is what the whole value buys on that exchange alone (NULL if it does not suffice).  Orders that
    all asks together cannot fill give no rows.  Running costs over the sorted levels of one window tell how
    much of each level an order takes.
    """
    taker = F.when(F.col("fee_exchange").isNotNull(), F.col("taker")).otherwise(DEFAULT_TAKER_FEE_PERCENT)
    known = fee_lookup(fees).select(F.col("exchange").alias("fee_exchange"), "taker")
    levels = latest_books(books, seconds).select("window_start", "standard_symbol", "exchange", F.inline("asks"))
    priced = (levels.join(known, F.col("exchange") == F.col("fee_exchange"), "left")
              .withColumn("full_price", F.col("price") * (1 + taker / 100))
              .select("window_start", "standard_symbol", "exchange", "full_price",
                      (F.col("full_price") * F.col("volume")).alias("cost")))
    order, before = ["window_start", "standard_symbol"], (Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy(*order)
    alone = Window.partitionBy(*order, "exchange")
    running = priced.withColumns({
        "spent": F.coalesce(F.sum("cost").over(everywhere.orderBy("full_price", "exchange", "cost").rowsBetween(*before)), F.lit(0.0)),
        "spent_alone": F.coalesce(F.sum("cost").over(alone.orderBy("full_price", "cost").rowsBetween(*before)), F.lit(0.0)),
        "offered": F.sum("cost").over(everywhere), "offered_alone": F.sum("cost").over(alone)})
    value = F.col("order_value")
    orders = running.withColumn("order_value", F.explode(F.array(*map(F.lit, order_values)))).where(F.col("offered") >= value)

    def taken(spent: str):
        return F.greatest(F.least(value - F.col(spent), F.col("cost")), F.lit(0.0))

    split = orders.groupBy(*order, "order_value", "exchange").agg(
        F.sum(taken("spent") / F.col("full_price")).alias("volume"), F.sum(taken("spent")).alias("cost"),
        F.sum(F.when(F.col("offered_alone") >= value, taken("spent_alone") / F.col("full_price"))).alias("single_volume"))
    end = F.timestamp_micros(F.unix_micros("window_start") + seconds * 1_000_000)
    return split.select("standard_symbol", "window_start", end.alias("window_end"), "order_value", "exchange", "volume",
                        "cost", "single_volume")


_REPLAYED = ("standard_symbol string, window_start timestamp, buy_exchange string, sell_exchange string, traded double, "
             "buy_stock double, sell_stock double, profit double, total_profit double")


def _replay(starting_stock: float):
    """Trade the sorted opportunities one by one; only the stocks of the symbol at hand are held."""

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbol, stocks, total = None, {}, 0.0
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                if r.standard_symbol != symbol:
                    symbol, stocks, total = r.standard_symbol, {}, 0.0
                bought, sold = (stocks.get(ex, starting_stock) for ex in (r.buy_exchange, r.sell_exchange))
                traded = min(r.volume, sold)
                stocks[r.buy_exchange], stocks[r.sell_exchange] = bought + traded, sold - traded
                profit = r.buy_value * r.net_profit_percent / 100 * traded / r.volume
                total += profit
                rows.append((symbol, r.window_start, r.buy_exchange, r.sell_exchange, traded, bought + traded, sold - traded,
                             profit, total))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _REPLAYED.split(", ")])

    return replay


def arbitrage_backtest(opportunities: DataFrame, starting_stock: float = STARTING_STOCK) -> DataFrame:
    """What ``executable_arbitrage`` would have earned with ``starting_stock`` of the base asset on every exchange.

    Each trade takes from the selling exchange's stock and adds to the buying one's, so a symbol's opportunities
    depend on each other in order of time.  They are sorted by Spark and read as a stream, never held together.
    """
    order = ["standard_symbol", "window_start", "buy_exchange", "sell_exchange"]
    return (opportunities.select(*order, "volume", "buy_value", "net_profit_percent").repartition("standard_symbol")
            .sortWithinPartitions(*order).mapInPandas(_replay(starting_stock), _REPLAYED))
