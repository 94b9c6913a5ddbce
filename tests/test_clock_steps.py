"""Tests for block-wise computation of a log's sampling intervals. All frames are synthetic."""

from idlewatch.operators import temporal
from tests.test_plans import get_final_plan


def test_sampling_intervals_span_blocks_without_sorting_frames(spark):
    # Log 1 has one frame per block and log 2 fits in a single block.
    # The third frame of each log has a null timestamp.
    seconds = [0, 1, None, 10, 13, 21]
    rows = [
        (log_id, i * stride, second)
        for log_id, stride in ((1, 5000), (2, 1))
        for i, second in enumerate(seconds)
    ]
    frames = spark.createDataFrame(
        rows * 2, "log_id bigint, frame_idx bigint, second int"
    )
    frames_with_ts = frames.selectExpr(
        "*", "make_timestamp_ntz(2026, 1, 1, 0, 0, second) AS ts"
    )
    rates = temporal.sampling_rates(frames_with_ts).select(
        "log_id", "frames", "median_step_sec"
    )
    assert sorted(rates.collect()) == [(1, 6, 3), (2, 6, 3)]
    assert "Sort [" not in get_final_plan(rates)
