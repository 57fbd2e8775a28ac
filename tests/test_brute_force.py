"""Jobs without an SQL statement, checked against plain-Python versions on small built inputs."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from marketlake.operators.books import rebuild_order_books
from marketlake.operators.outliers import robust_price_outliers
from marketlake.sources import schemas


def replay(messages):
    """Apply book messages one by one in the documented order."""
    ordered = sorted(messages, key=lambda m: (m["timestamp"], m["last_update_id"] is not None,
                                              m["last_update_id"] or 0, m["kafka_timestamp"]))
    books = {}
    for m in ordered:
        market = (m["exchange"], m["symbol"])
        if m["snapshot"] is None or m["snapshot"]:
            book = {"bid": {}, "ask": {}}
            for side, levels in (("bid", m["bids"]), ("ask", m["asks"])):
                for price, volume in levels or []:
                    book[side][price] = volume
            books[market] = book
        elif market in books:
            for side, levels in (("bid", m["bids"]), ("ask", m["asks"])):
                for price, volume in levels or []:
                    books[market][side][price] = volume
    out = set()
    for (ex, sym), book in books.items():
        for side, levels in book.items():
            live = sorted((p for p, v in levels.items() if v > 0), reverse=(side == "bid"))
            for i, p in enumerate(live):
                out.add((ex, sym, side, i + 1, p, levels[p]))
    return out


def book_messages(seed):
    rng = random.Random(seed)
    base = datetime(2024, 1, 1)
    msgs = []
    for i in range(120):
        market = rng.choice([("coinbase", "BTC-USD"), ("kraken", "XBT/USD"), ("binance", "BTCUSDT")])
        snap = rng.choice([True, False, False, False, None])

        def levels():
            return [(float(rng.randint(90, 110)), float(rng.choice([0, 0, 1, 2, 3]))) for _ in range(rng.randint(0, 4))]
        msgs.append({"exchange": market[0], "symbol": market[1], "bids": levels(), "asks": levels(),
                     "timestamp": 1704067200000 + i * 1000, "snapshot": snap,
                     "last_update_id": i if market[0] == "binance" else None,
                     "kafka_timestamp": base + timedelta(seconds=i)})
    msgs.append(dict(msgs[50]))  # an exact repeat changes nothing
    return msgs


def test_rebuild_matches_replay(spark):
    for seed in (1, 2, 3):
        msgs = book_messages(seed)
        rows = [{**{f.name: None for f in schemas.BRONZE_BOOKS.fields}, **m,
                 "bids": [{"price": p, "volume": v} for p, v in m["bids"]],
                 "asks": [{"price": p, "volume": v} for p, v in m["asks"]]} for m in msgs]
        df = spark.createDataFrame(rows, schemas.BRONZE_BOOKS)
        got = {tuple(r) for r in rebuild_order_books(df).collect()}
        assert got == replay(msgs)


def clip(prices):
    flag = np.zeros(len(prices), bool)
    rounds = 0
    while True:
        kept = prices[~flag]
        if len(kept) < 2:
            break
        mean, sd = kept.mean(), kept.std(ddof=1)
        if not sd > 0:
            break
        new = ~flag & (np.abs(prices - mean) > 3 * sd)
        if not new.any():
            break
        flag |= new
        rounds += 1
    return flag, rounds


def test_robust_outliers_match_loop(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, (sym, ex) in enumerate([("BTC/USD", "binance"), ("BTC/USD", "kraken"), (None, "binance"),
                                   ("ETH/USD", "coinbase")]):
        n = [60, 25, 1, 40][g]
        prices = rng.normal(100, 1, n).round(3)
        if n > 10:
            prices[:3] = [130.0, 112.0, 105.5]  # spikes of decreasing size, so several rounds are needed
        for i, p in enumerate(prices):
            rows.append((sym, ex, g * 1000 + i, float(p)))
    df = spark.createDataFrame(rows, "standard_symbol string, exchange string, trade_id long, price double")
    got = robust_price_outliers(df, ["standard_symbol", "exchange"]).toPandas()
    frame = pd.DataFrame(rows, columns=["standard_symbol", "exchange", "trade_id", "price"])
    expected = {}
    for _, grp in frame.groupby(["standard_symbol", "exchange"], dropna=False):
        flag, rounds = clip(grp["price"].to_numpy())
        for tid, f in zip(grp["trade_id"], flag):
            expected[tid] = (bool(f), rounds)
    assert {r.trade_id: (bool(r.is_outlier), int(r.rounds)) for r in got.itertuples()} == expected
    assert max(r for _, r in expected.values()) >= 2
