"""Order books kept up to date by a stream of snapshots and incremental updates."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from marketlake.config import BOOK_DEPTH_LEVELS
from marketlake.functions.times import millis_to_timestamp
from marketlake.operators.books import with_spread_and_depth
from marketlake.sources.schemas import LIVE_LIQUIDITY
from marketlake.streaming.layers import Trigger, start_append

_ORDER = ["timestamp", "has_update_id", "last_update_id", "kafka_timestamp"]
_STATE = ("timestamp long, bid_prices array<double>, bid_volumes array<double>, ask_prices array<double>, "
          "ask_volumes array<double>")
_ROWS = ("exchange string, symbol string, timestamp long, bid_price double, ask_price double, bid_depth double, "
         "ask_depth double, orderbook_levels int")


class _Side:
    """One side of a book: its prices, best first (as numbers that rise), and the volume at each."""

    def __init__(self, sign: int, prices: Iterable[float] = (), volumes: Iterable[float] = ()) -> None:
        self.sign = sign
        self.volumes = dict(zip(prices, volumes))
        self.order = sorted(sign * p for p in self.volumes)

    def clear(self) -> None:
        self.volumes, self.order = {}, []

    def apply(self, prices: Iterable[float], volumes: Iterable[float]) -> None:
        """Set the volume at each price; a price without volume leaves the book."""
        for price, volume in zip(prices, volumes):
            if volume > 0:
                if price not in self.volumes:
                    insort(self.order, self.sign * price)
                self.volumes[price] = volume
            elif price in self.volumes:
                del self.volumes[price]
                del self.order[bisect_left(self.order, self.sign * price)]

    def best_and_depth(self, levels: int) -> tuple[float | None, float]:
        best = [self.sign * p for p in self.order[:levels]]
        return (best[0] if best else None), sum((self.volumes[p] for p in best), 0.0)

    def state(self) -> tuple[list[float], list[float]]:
        return list(self.volumes), list(self.volumes.values())


def _follow(levels: int):
    """Apply the messages of one market to its book; one row for every event time from the first snapshot on."""

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, bids, asks = None, _Side(-1), _Side(1)
        if state.exists:
            last, bid_prices, bid_volumes, ask_prices, ask_volumes = state.get
            bids, asks = _Side(-1, bid_prices, bid_volumes), _Side(1, ask_prices, ask_volumes)
        messages = pd.concat(list(batches)).sort_values(_ORDER, kind="stable")
        if last is not None:
            messages = messages[messages["timestamp"] > last]
        elif messages["is_snapshot"].any():
            messages = messages.iloc[int(np.argmax(messages["is_snapshot"])):]
        else:
            return
        rows = []
        for time, at_once in messages.groupby("timestamp", sort=False):
            for m in at_once.itertuples():
                if m.is_snapshot:
                    bids.clear()
                    asks.clear()
                bids.apply(m.bid_prices.tolist(), m.bid_volumes.tolist())
                asks.apply(m.ask_prices.tolist(), m.ask_volumes.tolist())
            (bid, bid_depth), (ask, ask_depth) = bids.best_and_depth(levels), asks.best_and_depth(levels)
            rows.append((*key, int(time), bid, ask, bid_depth, ask_depth, len(bids.order) + len(asks.order)))
        if rows:
            state.update((rows[-1][2], *bids.state(), *asks.state()))
            yield pd.DataFrame(rows, columns=["exchange", "symbol", "timestamp", "bid_price", "ask_price", "bid_depth",
                                              "ask_depth", "orderbook_levels"])

    return follow


def _levels(side: str) -> list[Column]:
    priced = F.filter(F.coalesce(side, F.array().cast("array<struct<price:double,volume:double>>")),
                      lambda level: level["price"].isNotNull())
    name = side[:-1]
    return [F.transform(priced, lambda level: level["price"]).alias(f"{name}_prices"),
            F.transform(priced, lambda level: F.coalesce(level["volume"], F.lit(0.0))).alias(f"{name}_volumes")]


def live_liquidity(books: DataFrame, depth_levels: int = BOOK_DEPTH_LEVELS) -> DataFrame:
    """Liquidity of every market's standing book at each event time, from a stream of Bronze book messages.

    A market's book is state: snapshots (``snapshot`` true or NULL) replace it, updates change single prices.
    Messages apply in order of event time, update id (NULL first) and broker time, and need a time and a symbol.
    Those that come after a later event time of their market was recorded are left out.  The messages of one
    micro-batch are sorted in memory, market by market; limit the intake of a large backlog.
    """
    messages = books.where(F.col("timestamp").isNotNull() & F.col("symbol").isNotNull()).select(
        "exchange", "symbol", "timestamp", F.col("last_update_id").isNotNull().alias("has_update_id"),
        F.coalesce("last_update_id", F.lit(0)).alias("last_update_id"), "kafka_timestamp",
        F.coalesce("snapshot", F.lit(True)).alias("is_snapshot"), *_levels("bids"), *_levels("asks"))
    rows = messages.groupBy("exchange", "symbol").applyInPandasWithState(
        _follow(depth_levels), _ROWS, _STATE, "append", "NoTimeout")
    return with_spread_and_depth(rows.withColumn("event_time", millis_to_timestamp("timestamp"))).select(
        *LIVE_LIQUIDITY.names)


def start_live_books(books: DataFrame, root: str, trigger: Trigger) -> StreamingQuery:
    """Append the liquidity of all standing books to the Gold table ``live_liquidity``."""
    return start_append(live_liquidity(books), f"{root}/gold/live_liquidity", f"{root}/_checkpoints/live_liquidity", trigger)
