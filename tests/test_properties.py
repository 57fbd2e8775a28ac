"""Properties that hold for any input: price bounds, shares, imbalance, partition independence."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.operators import bars, books
from tests.test_hand_cases import SILVER

EXCHANGES = ["binance", "coinbase", "kraken"]

trade = st.tuples(st.integers(0, 300), st.sampled_from(EXCHANGES), st.integers(1, 2000).map(lambda x: x / 8),
                  st.integers(0, 40).map(lambda x: x / 4), st.sampled_from(["buy", "sell", None]))
run = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, trades):
    base = datetime(2024, 1, 1)
    return spark.createDataFrame([("BTC/USD", ex, p, v, s, base + timedelta(seconds=sec))
                                  for sec, ex, p, v, s in trades], SILVER)


@run
@given(st.lists(trade, min_size=1, max_size=40))
def test_vwap_within_price_range(spark, trades):
    for r in bars.vwap_bars(frame(spark, trades)).collect():
        if r["vwap"] is not None:
            assert r["min_price"] - 1e-9 <= r["vwap"] <= r["max_price"] + 1e-9


@run
@given(st.lists(trade, min_size=1, max_size=40))
def test_shares_sum_to_100_and_sides_within_total(spark, trades):
    rows = bars.volume_bars(frame(spark, trades), "1 minute", None).collect()
    totals = {}
    for r in rows:
        assert r["buy_volume"] + r["sell_volume"] <= r["total_volume"] + 1e-9
        totals.setdefault(r["window_start"], []).append(r)
    for group in totals.values():
        if sum(r["total_volume"] for r in group) > 0:
            assert abs(sum(r["exchange_market_share"] for r in group) - 100.0) < 1e-6
        ranks = sorted({r["volume_rank"] for r in group})
        assert ranks == list(range(1, len(ranks) + 1))


@run
@given(st.lists(trade, min_size=1, max_size=40), st.integers(1, 7))
def test_results_do_not_depend_on_partitioning(spark, trades, parts):
    df = frame(spark, trades)
    a = sorted(map(tuple, bars.vwap_bars(df).drop("std_dev_price", "avg_price").collect()))
    b = sorted(map(tuple, bars.vwap_bars(df.repartition(parts)).drop("std_dev_price", "avg_price").collect()))
    assert a == b


level = st.tuples(st.integers(1, 200).map(float), st.integers(0, 50).map(lambda x: x / 2))
side = st.one_of(st.none(), st.lists(level, max_size=15))


@run
@given(st.lists(st.tuples(side, side), min_size=1, max_size=20))
def test_imbalance_is_bounded(spark, sides):
    schema = "standard_symbol string, exchange string, bids array<struct<price:double,volume:double>>, " \
             "asks array<struct<price:double,volume:double>>, timestamp bigint"
    df = spark.createDataFrame([("X", "binance", b, a, 1) for b, a in sides], schema)
    for r in books.book_liquidity(df).select("depth_imbalance", "orderbook_levels").collect():
        assert -1.0 <= r["depth_imbalance"] <= 1.0
        assert r["orderbook_levels"] >= 0
    assert df.where(F.col("bids").isNull()).count() <= len(sides)
