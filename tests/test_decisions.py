"""Tests for the detection rule's boundary conditions and decision messages."""

import pytest

from idlewatch.cli import discover_jobs
from idlewatch.operators import quality
from idlewatch.operators.rules import decided_logs
from idlewatch.plans import deployed, health, profiles, rules, temporal
from idlewatch.sources.logs import read_fleet
from tests import samples
from tests.compare import read_json_records, read_parquet_dataset

BORDERLINE, JUST_SHORT, TRANSIENT, SUSTAINED, SLOW = range(1, 6)


@pytest.fixture(scope="module")
def cases(tmp_path_factory) -> str:
    def make_idle_frames(
        log_id: int, count: int, rich_count: int, voltage: float, **columns
    ) -> list[dict]:
        return samples.frames(
            log_id,
            count,
            rpm_raw=1000.0,
            lambda_b1s1=0.79,
            stft_b1=lambda n: -8.0 if n < rich_count else -7.9,
            voltage=lambda n: voltage if n < rich_count else 14.0,
            **columns,
        )

    frames = [
        *make_idle_frames(BORDERLINE, 100, 5, 12.0),
        *make_idle_frames(JUST_SHORT, 101, 5, 12.01),
        *make_idle_frames(TRANSIENT, 100, 16, 11.0),
        *make_idle_frames(SUSTAINED, 100, 17, 11.0),
        *make_idle_frames(SLOW, 10, 0, 14.0, seconds=16, dtc_count=1.0, tps_rel=None),
    ]
    logs = [samples.log(log_id) for log_id in range(1, 6)]
    output_dir = tmp_path_factory.mktemp("cases")
    return samples.write_tables(output_dir, scan_logs=logs, sensor_frames=frames)


def test_rule_thresholds_are_inclusive(spark, cases):
    reasons = {
        row.log_id: row.reasons
        for row in rules.detection_reasons(spark, cases).collect()
    }
    assert reasons[BORDERLINE] == [
        "Fault: rich air-fuel mixture at idle plus low battery voltage",
        "Rich mixture at idle detected: >=2 signals present in 5.0% of frames",
        "Low battery voltage observed: minimum 12.00 V, 5.0% of frames below threshold",
    ]
    assert reasons[JUST_SHORT] == ["No combined rich-idle + low-voltage fault detected"]


def test_single_flagged_window_is_not_a_sustained_fault(spark, cases, tmp_path):
    decisions = temporal.detect_sustained_faults(spark, cases, str(tmp_path))
    reasons = dict(decisions.select("log_id", "reason").collect())
    assert (
        reasons[TRANSIENT] == "No sustained fault: only 1/6 windows flagged (need ≥2)"
    )
    assert (
        reasons[SUSTAINED] == "Temporal fault detected: 2/6 windows show fault pattern"
    )
    assert list(read_parquet_dataset(tmp_path / "too_slow").log_id) == [SLOW]
    assert len(read_parquet_dataset(tmp_path / "windows")) == 4 * 6


@pytest.fixture(scope="module")
def opinions(spark, cases):
    """Return per-log rule decisions and model anomaly ratios.

    The model flags two logs, and one log is exactly at its threshold.
    """
    ratios = [(SUSTAINED, 0.5), (BORDERLINE, 0.1), (JUST_SHORT, 0.25), (SLOW, 0.0)]
    anomalies = spark.createDataFrame(ratios, "log_id bigint, anomaly_ratio double")
    rule_decisions = decided_logs(quality.assess_quality(read_fleet(spark, cases)))
    return rule_decisions, anomalies.selectExpr("*", "0D AS mean_decision")


def collect_confidence_and_last_reason(df) -> dict[int, tuple[str, str]]:
    return {row.log_id: (row.confidence, row.reasons[-1]) for row in df.collect()}


def test_logs_with_trouble_codes_can_be_excluded_from_training(spark, cases):
    training_logs = profiles.select_training_logs(
        spark, cases, trouble_free_only=True
    ).collect()
    assert {row.log_id for row in training_logs} == {
        BORDERLINE,
        JUST_SHORT,
        TRANSIENT,
        SUSTAINED,
    }


def test_deployed_forest_reports_unscorable_logs(spark, cases, odd_tables, tmp_path):
    scores = deployed.deployed_forest_scores(
        spark, cases, str(tmp_path), models=odd_tables
    )
    assert scores.count() == 401
    (unscorable,) = read_json_records(tmp_path / "unscorable")
    assert unscorable == {"log_id": SLOW, "missing_sensors": ["tps_rel"]}


def test_health_export_overwrites_previous_export(spark, odd_tables, tmp_path):
    export_times = []
    for _ in range(2):
        health.export_detector_health(spark, odd_tables, str(tmp_path))
        records = read_json_records(tmp_path / "health")
        assert sorted(record["instance_id"] for record in records) == [1, 2, 3, 4]
        export_times.append(records[0]["exported_at"])
    assert export_times[0] < export_times[1]


@pytest.mark.parametrize(
    "name, rows",
    [
        ("threshold_study", 21),
        ("tune_rich_threshold", 6),
        ("window_setting_sweep", 12),
        ("forest_pr_curve", 1),
        ("stream_window_detection", 0),
    ],
)
def test_empty_fleet_returns_only_fixed_rows(spark, tmp_path, name, rows):
    source = samples.write_tables(tmp_path, scan_logs=[], sensor_frames=[])
    assert len(discover_jobs()[name](spark, source).collect()) == rows
