"""Test per-log mean imputation with too many logs to broadcast, using synthetic frames."""

from pyspark.sql.functions import col

from idlewatch.models import matrix
from idlewatch.operators import joins
from tests.costs import measured


def test_imputation_shuffles_only_frames_with_nulls(
    spark, monkeypatch, no_automatic_broadcasts
):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", 150)
    frames_df = spark.range(10_000).selectExpr(
        "id DIV 100 log_id",
        "id % 100 frame_idx",
        "nullif(double(id % 100), 0) a",
        "double(id) b",
    )
    means_df = matrix.log_means(frames_df, ["a", "b"]).where(col("log_id") != 7)
    with measured(spark) as metrics:
        imputed = matrix.impute_with_means(frames_df, means_df, ["a", "b"]).collect()
    expected_ids = (n for n in range(10_000) if n // 100 != 7)
    assert sorted(imputed) == [
        (n // 100, n % 100, n % 100 or 50, n) for n in expected_ids
    ]
    assert metrics.shuffled_rows < 1000
