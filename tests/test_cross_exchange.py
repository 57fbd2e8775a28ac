"""Comparisons between exchanges, checked against plain-Python versions on random rows."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from marketlake.operators.depth import executable_arbitrage
from marketlake.operators.lead_lag import minute_returns, price_lead_lag
from marketlake.operators.routing import arbitrage_backtest, order_routing

EXCHANGES = ("binance", "coinbase", "kraken")
FEES = {"binance": (0.1, 0.0), "coinbase": (0.2, 0.001), "kraken": (0.05, 0.0)}
BOOK = ("exchange string, standard_symbol string, timestamp bigint, last_update_id bigint, "
        "bids array<struct<price double, volume double>>, asks array<struct<price double, volume double>>")


def _walk(asks, bids, fees):
    """Buy and sell unit by unit of the smaller remaining level."""
    asks = sorted([p, v] for p, v in asks or [] if p and v and p > 0 and v > 0)
    bids = sorted(([p, v] for p, v in bids or [] if p and v and p > 0 and v > 0), reverse=True)
    volume = cost = income = 0.0
    while asks and bids and (bids[0][0] - asks[0][0]) / asks[0][0] * 100 - fees > 0.5:
        amount = min(asks[0][1], bids[0][1])
        volume, cost, income = volume + amount, cost + amount * asks[0][0], income + amount * bids[0][0]
        for side in (asks, bids):
            side[0][1] -= amount
            if side[0][1] <= 0:
                side.pop(0)
    return volume, cost, income


def test_executable_arbitrage_equals_a_level_by_level_walk(spark):
    rng = random.Random(5)
    books = []
    for n in range(240):
        def side(center):
            levels = [(center + rng.choice([-3, -2, -1, 0, 1, 2]) + rng.random(), rng.choice([0.5, 1.0, 2.5, 0.0, None]))
                      for _ in range(rng.randint(0, 8))]
            return rng.choice([levels, levels, levels, levels, None])
        books.append((rng.choice(EXCHANGES), "BTC/USD", rng.choice([None, *range(0, 400_000, 2500)]), n,
                      side(100), side(99)))
    latest = {}
    for ex, sym, t, n, bids, asks in books:
        if t is not None and (t, n) > latest.get((t // 10_000, ex), ((-1, -1),))[0]:
            latest[t // 10_000, ex] = ((t, n), bids, asks)
    expected = {}
    for (window, buy), (_, _, asks) in latest.items():
        for sell in EXCHANGES:
            if sell != buy and (window, sell) in latest:
                total = FEES[buy][0] + FEES[sell][0] + 100 * FEES[sell][1]
                volume, cost, income = _walk(asks, latest[window, sell][1], total)
                if volume >= 1:
                    expected[window, buy, sell] = (volume, cost, income, (income - cost) / cost * 100 - total)
    fees = spark.createDataFrame([(e, *f) for e, f in FEES.items()], "exchange string, taker double, withdrawal double")
    found = {(int(r["window_start"].timestamp()) // 10, r["buy_exchange"], r["sell_exchange"]):
             (r["volume"], r["buy_value"], r["sell_value"], r["net_profit_percent"])
             for r in executable_arbitrage(spark.createDataFrame(books, BOOK), fees).collect()}
    assert len(expected) > 20 and found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)


def test_backtest_trades_only_what_is_in_stock(spark):
    rng = random.Random(9)
    start, rows = datetime(2024, 1, 1), []
    for k in range(300):
        buy, sell = rng.sample(EXCHANGES, 2)
        volume = rng.uniform(1, 60)
        rows.append((rng.choice(["BTC/USD", "ETH/USD"]), start + timedelta(seconds=10 * k), buy, sell, volume, volume * 50, 1.5))
    table = spark.createDataFrame(rows, "standard_symbol string, window_start timestamp, buy_exchange string, "
                                        "sell_exchange string, volume double, buy_value double, net_profit_percent double")
    found = {(r.standard_symbol, r.window_start): r for r in arbitrage_backtest(table.repartition(5)).collect()}
    stock, total = defaultdict(lambda: 100.0), defaultdict(float)
    for symbol, when, buy, sell, volume, value, percent in rows:
        traded = min(volume, stock[symbol, sell])
        stock[symbol, sell] -= traded
        stock[symbol, buy] += traded
        total[symbol] += value * percent / 100 * traded / volume
        r = found[symbol, when]
        assert (r.traded, r.sell_stock, r.buy_stock, r.total_profit) == pytest.approx(
            (traded, stock[symbol, sell], stock[symbol, buy], total[symbol]))
    assert len(found) == 300 and any(r.traded == 0 for r in found.values())


def test_an_order_takes_the_cheapest_asks_fees_included(spark):
    rows = [("a", "X", 0, 1, [], [(101.0, 1.0), (100.0, 1.0)]), ("b", "X", 0, 2, [], [(100.0, 1.0), (None, 5.0)]), ("c", "X", 0, 3, [], None)]
    fees = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.5, 0.0)], "exchange string, taker double, withdrawal double")
    found = {(r.order_value, r.exchange): (r.volume, r.cost, r.single_volume)
             for r in order_routing(spark.createDataFrame(rows, BOOK), fees, [150.25, 201.0, 400.0]).collect()}
    assert found == {(150.25, "a"): pytest.approx((1.0, 100.0, 1 + 50.25 / 101)), (150.25, "b"): (pytest.approx(0.5), pytest.approx(50.25), None),
                     (201.0, "a"): pytest.approx((1 + 0.5 / 101, 100.5, 2.0)), (201.0, "b"): (pytest.approx(1.0), pytest.approx(100.5), None)}


def test_lead_lag_equals_a_direct_calculation(spark):
    rng = random.Random(7)
    start = datetime(2024, 1, 1, 22)
    bars, closes = [], defaultdict(dict)
    for ex in EXCHANGES:
        for minute in sorted(rng.sample(range(3000), 120)):
            closes[ex][minute] = rng.uniform(90, 110)
            bars.append(("BTC/USD", ex, start + timedelta(minutes=minute), closes[ex][minute]))
    bars += [("ETH/USD", ex, start + timedelta(minutes=m), 5.0) for ex in EXCHANGES[:2] for m in (0, 3)]
    returns = {}
    for ex, prices in closes.items():
        price = None
        for minute in range(min(prices), max(prices) + 1):
            now = prices.get(minute, price)
            if price is not None:
                returns[ex, minute] = math.log(now / price)
            price = now
    bars = spark.createDataFrame(bars, "standard_symbol string, exchange string, window_start timestamp, close double")
    rows = price_lead_lag(minute_returns(bars)).collect()
    found = {(r["leader"], r["follower"], r["lag_minutes"]): r for r in rows if r["standard_symbol"] == "BTC/USD"}
    assert len(found) == 36
    for (leader, follower, lag), row in found.items():
        pairs = [(x, returns[follower, m + lag]) for (ex, m), x in returns.items()
                 if ex == leader and (follower, m + lag) in returns]
        assert row["num_pairs"] == len(pairs)
        assert row["correlation"] == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1])
    assert found["binance", "kraken", 0]["correlation"] == pytest.approx(found["kraken", "binance", 0]["correlation"])
    still = {(r["leader"], r["lag_minutes"]): (r["num_pairs"], r["correlation"]) for r in rows if r["standard_symbol"] == "ETH/USD"}
    assert still == {(ex, lag): (3 - lag, None) for ex in EXCHANGES[:2] for lag in range(3)}
