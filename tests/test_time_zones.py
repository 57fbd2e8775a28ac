"""Results do not depend on the session's time zone: days, hours and ISO text are UTC."""

import pytest

from tests.helpers import job

ZONE_SENSITIVE = ["spread_quantiles", "trade_size_quantiles", "data_quality_report", "batch_size_check",
                  "arrival_lag_stats", "late_data_per_batch", "publish_messages", "robust_price_outliers"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_rows_in_any_session_zone(spark, sf001, name):
    def rows():
        df = job(name)(spark, sf001)
        # collect as text so that Python's own zone handling cannot mask a difference
        return sorted(tuple(str(v) for v in r) for r in df.selectExpr(
            *[f"CAST(unix_micros(`{c}`) AS STRING)" if t == "timestamp" else f"CAST(`{c}` AS STRING)"
              for c, t in df.dtypes]).collect())

    utc = rows()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
