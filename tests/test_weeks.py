"""Tests that filtering frames by week avoids a full scan. All frames are synthetic."""

from idlewatch.models import versions
from tests.costs import measured


def test_week_filter_avoids_full_scan(spark):
    expr = "timestampadd(WEEK, int(id % 10), TIMESTAMP_NTZ '2026-01-05 00:00:00') received_at"
    frames = spark.range(10_000).selectExpr("id % 10 log_id", "id frame_idx", expr)
    frames_with_week = versions.with_weeks(frames.drop("received_at"), frames)
    with measured(spark) as metrics:
        second_week_rows = frames_with_week.where("week = DATE '2026-01-12'").collect()
    assert sorted(row.frame_idx for row in second_week_rows) == list(
        range(1, 10_000, 10)
    )
    assert metrics.read_rows < 6000
