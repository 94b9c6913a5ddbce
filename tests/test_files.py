"""Test the raw CSV log jobs against a character-by-character reference parser."""

import json
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest

from idlewatch.plans import files, replays, temporal, thresholds
from idlewatch.sensors import HEADERS, MANDATORY_SENSORS, NUMERIC_SENSORS
from idlewatch.sources import paths
from idlewatch.sources.sinks import dataset_path, list_superseded_versions
from tests import brute_force, samples
from tests.compare import (
    to_pandas,
    assert_same_rows,
    read_json_records,
    read_parquet_dataset,
)


@pytest.fixture(scope="module", params=["medium_tables", "odd_tables"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def current(source) -> list[brute_force.LogFile]:
    return brute_force.read_current_files(source)


@pytest.fixture(scope="module")
def accepted(current) -> list[brute_force.LogFile]:
    return [file for file in current if file.status == "ok"]


def frames_of(file: brute_force.LogFile) -> pd.DataFrame:
    return file.frames.assign(path=file.path, frame_idx=file.frames.index)


def test_records_are_numbered_and_unquoted(spark, source, current):
    expected = [
        {
            "path": file.path,
            "record_no": record_no,
            "encoding": file.encoding,
            "fields": fields,
        }
        for file in current
        for record_no, fields in enumerate(file.records)
    ]
    assert_same_rows(files.read_log_files(spark, source), expected)


def test_header_report_counts_files_per_field(spark, source, current):
    headers = [Counter(file.header) for file in current if file.records]
    sensor_by_header = {header: sensor for sensor, header in HEADERS.items()}
    expected = [
        {
            "header": field,
            "sensor": sensor_by_header.get(field),
            "is_mandatory": sensor_by_header.get(field) in MANDATORY_SENSORS,
            "files_with": sum(header[field] > 0 for header in headers),
            "files_without": sum(header[field] == 0 for header in headers),
            "files_repeating": sum(header[field] > 1 for header in headers),
        }
        for field in set(sensor_by_header).union(*headers)
    ]
    assert_same_rows(files.header_schema_report(spark, source), expected)


def test_defect_report_locates_first_malformed_record(spark, source, current):
    defects = (
        (file, brute_force.find_first_malformed_record(file))
        for file in current
        if not file.records
    )
    expected = {
        (file.path, file.status, *(location or (None, None)))
        for file, location in defects
    }
    assert (
        set(map(tuple, files.locate_file_defects(spark, source).collect())) == expected
    )


def test_validation_reports_and_quarantines_rejected_files(
    spark, source, current, tmp_path
):
    expected = [
        {
            "path": file.path,
            "status": file.status,
            "bad_sensors": file.bad_sensors,
            "frames": len(file.frames) if file.records else None,
            "trouble_fraction": file.trouble_fraction,
        }
        for file in current
    ]
    assert_same_rows(files.validate_log_files(spark, source, str(tmp_path)), expected)
    quarantined = read_parquet_dataset(tmp_path / "quarantine")
    assert set(zip(quarantined.path, quarantined.reason, quarantined.content)) == {
        (file.path, file.status, file.content)
        for file in current
        if file.status != "ok"
    }


def test_load_returns_frames_of_accepted_files(spark, source, accepted, tmp_path):
    loaded_df = files.load_log_files(spark, source, str(tmp_path))
    assert_same_rows(loaded_df, pd.concat(map(frames_of, accepted)))
    logs = read_parquet_dataset(tmp_path / "logs")
    assert dict(zip(logs.path, map(list, logs.sensors))) == {
        f.path: f.sensors for f in accepted
    }


def test_incremental_load_matches_full_load(spark, source, accepted):
    expected = pd.concat(
        frames_of(file).assign(file_id=file.file_id) for file in accepted
    )
    assert_same_rows(replays.incremental_file_load(spark, source), expected)


def test_features_are_derived_per_file(spark, source, accepted, tmp_path):
    expected = pd.concat(
        frames_of(file).join(brute_force.features(file.frames, file.sensors))
        for file in accepted
    )
    assert_same_rows(
        files.export_log_features(spark, source, str(tmp_path), write=False), expected
    )
    assert not any(tmp_path.iterdir())


def test_detection_writes_decision_record_per_file(
    spark, source, current, accepted, tmp_path
):
    expected = [{"path": file.path, **file.decision()} for file in current]
    assert_same_rows(files.detect_log_files(spark, source, str(tmp_path)), expected)
    records = read_json_records(tmp_path / "decisions")
    assert {record["source"] for record in records} == {file.path for file in current}
    fault = next(record for record in records if record["fault_detected"])
    assert len(fault["reasons"]) == 3 and fault["metrics"]["low_voltage_min"] <= 12
    assert len(read_json_records(tmp_path / "rejected")) == len(current) - len(accepted)
    assert len(list((tmp_path / "features").rglob("*_features.csv"))) == len(accepted)


def test_streaming_detection_returns_one_response_per_upload(spark, source):
    expected = []
    for file in brute_force.read_all_files(source):
        response = (
            file.decision() if file.path.endswith(".csv") else {"status": "not_csv"}
        )
        response["response_code"] = {"ok": 200, "not_csv": 400}.get(
            response["status"], 500
        )
        expected.append({"file_id": file.file_id, "path": file.path} | response)
    assert_same_rows(replays.stream_detect_uploads(spark, source), expected)


def test_profiles_have_exact_percentiles(spark, source, accepted):
    expected = [
        {
            "path": file.path,
            "sensor": sensor,
            "frames": len(values),
            "missing_count": values.isna().sum(),
            "coverage_pct": 100 * values.count() / len(values),
            "mean": values.mean(),
            "std": values.var(ddof=0) ** 0.5,
            "trouble_fraction": file.trouble_fraction,
        }
        | dict(
            zip(
                ("min_value", "p05", "p50", "p95", "max_value"),
                values.quantile([0, 0.05, 0.5, 0.95, 1]),
            )
        )
        for file in accepted
        for sensor, values in file.frames[list(NUMERIC_SENSORS)].items()
        if values.count()
    ]
    assert_same_rows(files.profile_log_files(spark, source), expected)


def test_reference_report_lists_verdicts_sorted_by_path(spark, source, current):
    def get_verdict(file: brute_force.LogFile) -> dict:
        if file.status == "no_frames":
            return {"verdict": "FAIL", "problem": file.status, "frames": 0}
        if file.status != "ok":
            return {"verdict": "ERROR", "problem": file.status, "min_coverage_pct": 0}
        min_non_null_count = min(
            file.frames[sensor].count() for sensor in MANDATORY_SENSORS
        )
        return {
            "verdict": "PASS",
            "frames": len(file.frames),
            "min_coverage_pct": 100 * min_non_null_count / len(file.frames),
            "trouble_code_pct": 100 * (file.trouble_fraction or 0),
            "is_clean": not file.trouble_fraction,
        }

    report = to_pandas(files.verify_reference_files(spark, source))
    references = (file for file in current if file.path.startswith("references/"))
    assert_same_rows(
        report,
        [{"path": f.path, "is_clean": False} | get_verdict(f) for f in references],
    )
    assert report.path.is_monotonic_increasing


def test_outcomes_count_overlap_frames_in_fault_files(spark, source, current):
    expected = []
    for file in (f for f in current if f.path.startswith(("references/", "faults/"))):
        decision, row = file.decision(), {"path": file.path}
        if decision["status"] != "ok":
            expected.append(row | {"outcome": "ERROR", "problem": decision["status"]})
            continue
        row["outcome"] = "YES" if decision["fault_detected"] else "NO"
        row |= {
            k: decision[k]
            for k in ("rich_idle_ratio", "low_voltage_ratio", "low_voltage_min")
        }
        if file.path.startswith("faults/"):
            scores = brute_force.features(file.frames, file.sensors)
            rich = scores.rich_idle_score >= 2
            low_battery = scores.low_battery_score >= 1
            row.update(
                rich_frames=sum(rich),
                battery_frames=sum(low_battery),
                overlap_frames=sum(rich & low_battery),
            )
        expected.append(row)
    assert_same_rows(files.verify_detection_outcomes(spark, source), expected)


def test_load_is_idempotent_and_preserves_unknown_columns(spark, odd_tables, tmp_path):
    counts = {
        files.load_log_files(spark, odd_tables, str(tmp_path)).count() for _ in range(2)
    }
    (tmp_path / "frames" / "99999999 left by a run that failed").mkdir()
    stored = to_pandas(spark.read.parquet(dataset_path(spark, str(tmp_path), "frames")))
    assert counts == {len(stored)}
    extras = stored[stored.path == "uploads/remarks.csv"].extras.iloc[0]
    assert [extra["header"] for extra in extras] == ["remark", HEADERS["voltage"], ""]
    assert extras[0]["text"] == 'said "odd",\r\nthen left'


def test_feature_files_read_back_in_frame_order(spark, odd_tables, tmp_path):
    output = tmp_path / "out"
    files.export_log_features(spark, odd_tables, str(output))
    result = to_pandas(
        files.export_log_features(spark, odd_tables, str(output), window=3, span=4)
    )
    for stem in ("faults/long", "uploads/remarks", "references/manutenção 1"):
        written = pd.read_csv(output / "features" / f"{stem}_features.csv")
        assert written.frame_idx.is_monotonic_increasing
        assert_same_rows(
            written, result[result.path == f"{stem}.csv"].drop(columns="path")
        )
    assert sorted(path.name for path in output.iterdir()) == ["features", "rejected"]
    assert (
        sum(p.is_file() for p in (output / "features").rglob("*"))
        == result.path.nunique()
    )


@pytest.fixture
def csv_folder(tmp_path) -> Path:
    healthy = samples.frames(1, 30)
    faulty = samples.frames(2, 20, stft_b1=-9.0, voltage=11.0)
    contents = {
        "references/um dia é 50%+.csv": samples.to_csv_bytes(
            healthy, encoding="latin-1"
        ),
        "references/vazio é 1+1.csv": b"",
        "faults/induced.csv": samples.to_csv_bytes(faulty),
        "notes.txt": b"not a log",
    }
    for name, content in contents.items():
        path = tmp_path / "scanner logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return tmp_path / "scanner logs"


def test_jobs_accept_csv_folder(spark, csv_folder, tmp_path):
    statuses_df = files.validate_log_files(spark, str(csv_folder)).select(
        "path", "status"
    )
    assert dict(statuses_df.collect()) == {
        "references/um dia é 50%+.csv": "ok",
        "references/vazio é 1+1.csv": "empty",
        "faults/induced.csv": "ok",
    }
    outcomes = files.run_verification(
        spark, str(csv_folder), str(tmp_path / "out")
    ).collect()
    assert sorted(outcomes) == [
        ("faults", "YES", 1),
        ("references", "ERROR", 1),
        ("references", "NO", 1),
    ]
    assert len(read_parquet_dataset(tmp_path / "out/reference_report")) == 2


def test_validation_reports_status_for_every_file_in_folder(
    spark, tmp_path, monkeypatch
):
    valid_csv, large_csv = (
        samples.to_csv_bytes(samples.frames(1, count)) for count in (12, 30)
    )
    names = (
        "_b.csv",
        ".d.csv",
        "_old/c.csv",
        "a/b/c/d.csv",
        "03-09 18:48.csv",
        "x=1/[*].csv",
    )
    # Hadoop rejects a file whose content no longer matches its stored checksum.
    paths.write_text(spark, str(tmp_path / "damaged.csv"), "something else")
    contents = dict.fromkeys(names, valid_csv) | {
        "huge.csv": large_csv,
        "damaged.csv": valid_csv,
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    monkeypatch.setattr(
        "idlewatch.operators.log_pieces.WHOLE_FILE_BYTES", len(valid_csv)
    )
    statuses = (
        files.validate_log_files(spark, str(tmp_path))
        .select("path", "status")
        .collect()
    )
    expected = dict.fromkeys(contents, "ok") | {"damaged.csv": "unreadable"}
    assert sorted(statuses) == sorted(expected.items())


def test_writer_handles_path_conflicts_and_clears_stale_features(spark, tmp_path):
    valid_csv = samples.to_csv_bytes(samples.frames(1, 12))
    output = tmp_path / "out"
    paths = ("u/a.csv", "u/a_features.csv/b.csv", "u/blocked.csv", "u/spoilt.csv")
    rows = [
        samples.make_delivery(file_id, path, valid_csv)
        for file_id, path in enumerate(paths)
    ]
    (output / "features/u/blocked_features.csv").mkdir(parents=True)
    for run, new_rows in enumerate(
        ([], [samples.make_delivery(9, "u/spoilt.csv", b"", day=1)])
    ):
        source = samples.write_tables(
            tmp_path / f"tables {run}", scan_files=rows + new_rows
        )
        assert files.detect_log_files(spark, source, str(output)).count() == 4

    row_counts = {
        f.name: len(pd.read_csv(f))
        for f in output.rglob("*_features.csv")
        if f.is_file()
    }
    assert row_counts == {
        "a_features.csv": 12,
        "b_features.csv": 12,
        "spoilt_features.csv": 0,
    }
    reasons = {
        record["path"]: record["reason"]
        for record in read_json_records(output / "rejected")
    }
    assert reasons == {"u/blocked.csv": "output_blocked", "u/spoilt.csv": "empty"}
    first_version = min(output.glob("decisions/*"))
    assert list_superseded_versions(spark, str(output), "decisions") == [
        str(first_version)
    ]


def test_typed_log_jobs_accept_csv_folder(spark, csv_folder, tmp_path):
    thresholds.threshold_study(spark, str(csv_folder), str(tmp_path / "out"))
    (study,) = read_json_records(tmp_path / "out/study")
    assert study["logs"] == {"count": 1} and 13 < study["voltage_min"]["min"] < 14
    assert [log["reason"] for log in read_json_records(tmp_path / "out/skipped")] == [
        "empty"
    ]


def test_sampling_rate_is_inferred_from_timestamp_column(spark, tmp_path):
    rows = [row | {"timestamp": row["ts"]} for row in samples.frames(1, 10, seconds=2)]
    (tmp_path / "timed.csv").write_bytes(
        samples.to_csv_bytes(rows, ["timestamp", *HEADERS])
    )
    rate = temporal.sampling_rates(spark, str(tmp_path)).first()
    assert (rate.rate_hz, rate.rate_source) == (0.5, "timestamps")


def test_profiling_single_file_writes_new_profile_per_run(spark, csv_folder, tmp_path):
    for _ in range(2):
        files.profile_log_files(
            spark, str(csv_folder / "faults/induced.csv"), str(tmp_path)
        )
    first, second = sorted((tmp_path / "profiles").iterdir())
    profile = json.loads(second.read_text(encoding="utf-8"))
    assert second.name == f"{profile['stem']}_{profile['run_at']}.json" != first.name
    assert profile["coverage"]["coverage_pct"] == dict.fromkeys(
        MANDATORY_SENSORS, 100.0
    )
    assert profile["numeric_summary"]["voltage"]["p50"] == 11.0
    assert profile["metadata"] == {
        "trouble_code_fraction": 0.0,
        "source_path": "induced.csv",
    }
