"""Approximate quantiles: every value occurs in its group at a rank within 1% of the exact rank."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from marketlake.functions.times import utc_day
from marketlake.operators.books import book_liquidity, full_books
from marketlake.plans.inputs import silver_book_rows, silver_trade_rows
from tests.helpers import job


def within_rank(values, v, q):
    """True when ``v`` occurs in ``values`` at a rank within 1% of ``q`` times the count."""
    n = len(values)
    lo, hi = bisect_left(values, v), bisect_right(values, v)
    if lo == hi:
        return False
    target = q * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= 0.01 * n + 1


def groups(rows, keys, value):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[k] for k in keys)].append(r[value])
    return {k: sorted(v) for k, v in out.items()}


def test_trade_size_quantiles(spark, sf001):
    trades = silver_trade_rows(spark, sf001).where(F.col("event_time").isNotNull()).select(
        utc_day("event_time").alias("day"), "standard_symbol", "exchange", "volume").collect()
    exact = groups(trades, ["day", "standard_symbol", "exchange"], "volume")
    result = job("trade_size_quantiles")(spark, sf001).collect()
    assert len(result) == len(exact)
    for r in result:
        values = exact[(r["day"], r["standard_symbol"], r["exchange"])]
        assert r["trades"] == len(values)
        for q, col in ((0.5, "p50_volume"), (0.9, "p90_volume"), (0.99, "p99_volume")):
            assert within_rank(values, r[col], q), (r, col)


def test_spread_quantiles(spark, sf001):
    metrics = book_liquidity(full_books(silver_book_rows(spark, sf001)))
    rows = metrics.where(F.col("timestamp").isNotNull() & F.col("bid_price").isNotNull()
                         & F.col("ask_price").isNotNull()).select(
        utc_day("timestamp").alias("day"), "standard_symbol", "exchange", "spread_percent").collect()
    exact = groups(rows, ["day", "standard_symbol", "exchange"], "spread_percent")
    result = job("spread_quantiles")(spark, sf001).collect()
    assert len(result) == len(exact)
    for r in result:
        values = exact[(r["day"], r["standard_symbol"], r["exchange"])]
        assert r["books"] == len(values)
        assert within_rank(values, r["p50_spread_percent"], 0.5)
        assert within_rank(values, r["p95_spread_percent"], 0.95)
