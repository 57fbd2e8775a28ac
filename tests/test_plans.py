"""Plan shape: no Python evaluation anywhere, lookups broadcast, filters and columns pushed to the scan."""

import pytest

from tests.helpers import job

BATCH_JOBS = ["vwap_tumbling", "vwap_sliding", "volume_by_side", "market_share", "volume_rank", "price_spread",
              "best_prices", "arbitrage", "gated_opportunities", "book_liquidity", "rebuild_order_books",
              "price_outliers", "price_outliers_by_feed", "standard_symbols", "classify_frames",
              "decode_trade_frames", "decode_book_frames", "parse_book_messages", "data_quality_report",
              "batch_size_check", "null_rate_check", "stream_late_data", "table_as_of", "expire_versions"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_text(job(name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_vwap_plan(spark, sf001):
    df = job("vwap_tumbling")(spark, sf001)
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    scan = [line for line in plan.split("\n") if "trades.parquet" in line][0]
    for column in ("price", "volume", "symbol", "timestamp"):
        assert f"IsNotNull({column})" in scan.split("PushedFilters")[1]
    read_schema = scan.split("ReadSchema:")[1]
    assert "raw_message" not in read_schema and "kafka_timestamp" not in read_schema
