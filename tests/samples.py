"""Builders for small test tables and files. All readings and corrupt text are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from idlewatch.sensors import HEADERS, NUMERIC_SENSORS, SENSORS

# Just before a DST transition: New York clocks skipped from 02:00 to 03:00 on this day.
START_TIME = datetime(2026, 3, 8, 1, 59, 30)

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_REAL = pa.float64()
_NODE_FIELDS = {"sensor": _TEXT, "threshold": _REAL} | dict.fromkeys(
    ("left_pos", "right_pos", "sample_count"), pa.int32()
)
_TABLE_COLUMNS = {
    "scan_files": {
        "file_id": _ID,
        "path": _TEXT,
        "received_at": _TIME,
        "content": pa.binary(),
    },
    "raw_frames": dict.fromkeys(("message_id", "session_id", "frame_idx"), _ID)
    | {"ts_text": _TEXT, "received_at": _TIME}
    | dict.fromkeys(SENSORS, _TEXT),
    "scan_logs": {
        "log_id": _ID,
        "file_name": _TEXT,
        "collection": _TEXT,
        "sensors": pa.list_(_TEXT),
    },
    "sensor_frames": {
        "log_id": _ID,
        "frame_idx": _ID,
        "ts": _TIME,
        "received_at": _TIME,
    }
    | {sensor: _REAL if sensor in NUMERIC_SENSORS else _TEXT for sensor in SENSORS},
    "detector_calls": dict.fromkeys(("call_id", "instance_id", "log_id"), _ID)
    | {"called_at": _TIME, "received_at": _TIME}
    | {"outcome": _TEXT, "latency_ms": _REAL, "message": _TEXT},
    "forest_trees": {"tree_id": _ID, "nodes": pa.list_(pa.struct(_NODE_FIELDS))},
    "forest_cutoffs": {"model": _TEXT, "contamination": _REAL, "cutoff": _REAL},
}

# Synthetic cell values and timestamps covering valid, missing and deliberately malformed input.
EDGE_CASE_CELLS = (
    *(
        "13,7 V",
        "860 rpm",
        "-8,0 %",
        "90 °C",
        "1013 mbar",
        "412 m",
        "\t12.5\xa0",
        " 12　",
    ),
    *(".5", "14.", "+13", "1.3e1", "1null2", "12  V", "12 V  ", "-0", "7 m m"),
    *(
        None,
        "",
        "  ",
        "NULL",
        "Null",
        "nunullll",
        "N/A",
        "n/a",
        "nan",
        "NaN",
        " V",
        "N/A V",
    ),
    *(
        "90°C",
        "1.234,5",
        "450 mV",
        "1d",
        "2f",
        "0x1F",
        "inf",
        "-Infinity",
        "1e999",
        "1e",
        ".",
    ),
    *("١٢", "１２", "1_000", "12\n V", "1 2", "annulled", "x" + " " * 500 + "y"),
)
EDGE_CASE_TIMESTAMPS = (
    *("2026-03-08 02:30:00", "2026-03-08T03:00:00.5", " 2026-03-08 01:59:59.999999 "),
    *(
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "2024-02-29 00:00:00",
        None,
        "",
        "now",
    ),
    *(
        "2026-02-30 00:00:00",
        "2026-03-08 24:00:00",
        "2026-03-08 23:59:60",
        "0000-01-01 00:00:00",
    ),
    *(
        "2026-03-08",
        "2026-3-8 1:2:3",
        "2026-03-08 01:02:03Z",
        "2026-03-08 01:02:03.1234567",
    ),
    *("2026-03-08 01:02:03.", "\t2026-03-08 01:02:03", "2026-03-08 01:02:03\n"),
)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write each named table to Parquet, filling missing columns with nulls."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, pa.schema(_TABLE_COLUMNS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def log(log_id: int, collection: str | None = "reference", without: tuple = ()) -> dict:
    sensors = [sensor for sensor in SENSORS if sensor not in without]
    file_name = f"log {log_id}.csv"
    return {
        "log_id": log_id,
        "file_name": file_name,
        "collection": collection,
        "sensors": sensors,
    }


def frames(
    log_id: int, count: int, seconds: float | None = 1.0, **columns
) -> list[dict]:
    """Generate sensor frames for a healthy engine.

    Extra keyword arguments override a column with a constant or a function of the frame index.
    """
    rng = random.Random(log_id)
    rows = []
    for frame_idx in range(count):
        event_time = START_TIME + timedelta(seconds=frame_idx * (seconds or 1))
        row = {sensor: round(rng.gauss(50, 5), 1) for sensor in NUMERIC_SENSORS}
        row.update(
            log_id=log_id,
            frame_idx=frame_idx,
            ts=None if seconds is None else event_time,
            received_at=event_time + timedelta(seconds=2),
            fuel_status="Circuito fechado",
            rpm_raw=float(rng.randrange(700, 3000)),
            stft_b1=round(rng.gauss(0, 3), 1),
            lambda_b1s1=round(rng.uniform(0.1, 0.82), 2),
            voltage=round(rng.gauss(14, 0.2), 2),
            dtc_count=0.0,
        )
        for name, value in columns.items():
            row[name] = value(frame_idx) if callable(value) else value
        rows.append(row)
    return rows


def to_csv_bytes(
    rows: list[dict], sensors=SENSORS, encoding="utf-8", newline="\n"
) -> bytes:
    """Serialize frames in the scanner's CSV export format, with decimal commas."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=newline)
    writer.writerow(HEADERS.get(sensor, sensor) for sensor in sensors)
    for row in rows:
        cells = (row.get(sensor) for sensor in sensors)
        writer.writerow(
            "NULL" if cell is None else str(cell).replace(".", ",") for cell in cells
        )
    return buffer.getvalue().encode(encoding)


def make_delivery(file_id: int, path: str, content: bytes | None, day: int = 0) -> dict:
    received_at = START_TIME + timedelta(days=day)
    return {
        "file_id": file_id,
        "path": path,
        "received_at": received_at,
        "content": content,
    }


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    logs, typed_frames = _make_edge_case_fleet(rng)
    return write_tables(
        output_dir,
        scan_logs=logs,
        sensor_frames=_add_duplicates(typed_frames, rng),
        raw_frames=_add_duplicates(_make_edge_case_messages(rng), rng),
        detector_calls=_add_duplicates(_make_edge_case_calls(rng), rng),
        scan_files=_make_edge_case_deliveries(rng),
        forest_trees=[
            {"tree_id": n, "nodes": make_random_tree(rng)} for n in range(12)
        ],
        forest_cutoffs=[
            {"model": "forest_01", "contamination": 0.01, "cutoff": 0.60},
            {"model": "forest_05", "contamination": 0.05, "cutoff": 0.593},
        ],
    )


def make_random_tree(rng: random.Random, sensors=NUMERIC_SENSORS) -> list[dict]:
    """Generate a random tree in the deployed model's format, with nodes in breadth-first order."""
    nodes, depths = [{"sample_count": 256}], [0]
    for node, depth in zip(nodes, depths):
        if depth < 8 and node["sample_count"] > 1 and rng.random() < 0.85:
            left_count = rng.randrange(1, node["sample_count"])
            node.update(sensor=rng.choice(sensors), threshold=rng.gauss(50, 5))
            node.update(left_pos=len(nodes), right_pos=len(nodes) + 1)
            nodes += [
                {"sample_count": left_count},
                {"sample_count": node["sample_count"] - left_count},
            ]
            depths += [depth + 1, depth + 1]
    return nodes


def _add_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    with_duplicates = rows + rng.sample(rows, len(rows) // 10) + [rows[5]] * 300
    return rng.sample(with_duplicates, len(with_duplicates))


def _make_edge_case_fleet(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def make_dirty_sampler(low: float, high: float):
        invalid_values = (None, math.nan, math.inf, -math.inf)
        return lambda _: (
            rng.choice(invalid_values) if rng.random() < 0.2 else rng.uniform(low, high)
        )

    sample_fuel_trim = make_dirty_sampler(-14, 4)
    rich_mixture = {"stft_b1": -8.0, "lambda_b1s1": 0.8}
    cases = [
        # Contiguous runs across block boundaries, isolated frames, and an index gap of millions.
        (
            log(1),
            400,
            {
                "frame_idx": lambda n: (n - 20, 1024 * n, 40_959_700 + n)[
                    (n >= 150) + (n >= 200)
                ],
                "stft_b1": lambda n: None if 100 < n < 180 else sample_fuel_trim(n),
                "voltage": make_dirty_sampler(11.2, 14.5),
                "map_raw": make_dirty_sampler(300, 900),
            },
        ),
        (
            log(2, "fault"),
            120,
            {**rich_mixture, "seconds": 0.3, "voltage": lambda n: 11.0 + n / 100},
        ),
        (
            log(3, "fault"),
            20,
            {
                "stft_b1": lambda n: -9.0 * (n == 3),
                "rpm_raw": 1000.0,
                "lambda_b1s1": 0.1,
                "voltage": 12.0,
            },
        ),
        (log(4), 0, {}),
        (
            log(5, without=("altitude", "calc_load")),
            30,
            {"altitude": None, "calc_load": None},
        ),
        (
            log(6),
            100,
            {"seconds": None, "altitude": lambda n: 400.0 if n else math.nan},
        ),
        (log(7), 99, {"rpm_raw": lambda n: 900.0 if n else None, "dtc_count": 2.0}),
        (log(8, without=("voltage",)), 40, {"voltage": None, "seconds": 45}),
        (
            log(9, without=("stft_b1",)),
            40,
            {"stft_b1": None, "stft_b1s1": make_dirty_sampler(-12, 0)},
        ),
        (log(10, None), 1, {**rich_mixture, "voltage": 10.125}),
        (log(11, "field"), 8, dict.fromkeys(SENSORS)),
        (log(12, "field"), 8, dict.fromkeys(NUMERIC_SENSORS)),
        (
            log(13, "Reference"),
            310,
            {"ts": START_TIME, "stft_b1": None, "voltage": None},
        ),
        (log(14), 9, {"ts": lambda n: START_TIME - timedelta(seconds=n)}),
        (
            log(-15, "unknown"),
            50,
            {**dict.fromkeys(NUMERIC_SENSORS, 1.0), "seconds": 0.1},
        ),
        (
            {**log(16), "file_name": None, "sensors": [*SENSORS, "voltage", "horn"]},
            60,
            {},
        ),
        ({**log(17), "file_name": "Última.csv", "sensors": []}, 0, {}),
    ]
    rows = [
        row
        for scan_log, count, columns in cases
        for row in frames(scan_log["log_id"], count, **columns)
    ]
    rows += frames(99, 12, **rich_mixture, voltage=11.0)
    for row in rng.sample(rows, 150):
        row["received_at"] += timedelta(seconds=rng.choice((-3, -2, 5, 58, 59, 1500)))
    return [scan_log for scan_log, _, _ in cases], rows


def _make_edge_case_messages(rng: random.Random) -> list[dict]:
    return [
        {
            "message_id": message_id,
            "session_id": rng.choice((1, 1, 2, -3)),
            "frame_idx": rng.randrange(60) * 700,
            "ts_text": rng.choice(EDGE_CASE_TIMESTAMPS),
            "received_at": START_TIME + timedelta(days=rng.randrange(6)),
            **{
                sensor: rng.choice(EDGE_CASE_CELLS)
                for sensor in SENSORS
                if sensor != "altitude"
            },
        }
        for message_id in range(400)
    ]


def _make_edge_case_calls(rng: random.Random) -> list[dict]:
    outcome_weights = {
        "ok": 40,
        "fallback": 25,
        "error": 25,
        "invalid": 6,
        "reset": 1,
        "OK": 3,
    }
    calls = []
    for call_id in rng.sample(range(5000), 1200):
        called_at = START_TIME + timedelta(seconds=30 * rng.randrange(400))
        calls.append(
            {
                "call_id": call_id,
                "instance_id": rng.choice((1, 1, 1, 2, 3)),
                "called_at": called_at,
                "received_at": called_at + timedelta(hours=rng.choice((0, 0, 0, 9))),
                "outcome": rng.choices(list(outcome_weights), outcome_weights.values())[
                    0
                ],
                "latency_ms": rng.choice([None, math.nan, *[rng.uniform(5, 900)] * 8]),
            }
        )
    return [*calls, {**calls[0], "call_id": -1, "instance_id": 4, "outcome": "reset"}]


def _make_edge_case_deliveries(rng: random.Random) -> list[dict]:
    healthy = frames(1, 30)
    faulty = frames(2, 1100, stft_b1=-9.0, voltage=lambda n: 11.5 + n % 20 / 10)
    with_remarks = frames(
        3, 12, remark='said "odd",\r\nthen left', fuel_status='so-called "open", cold'
    )
    required_sensors = ("altitude", "calc_load", "coolant_temp", "rpm_raw")
    files = {
        "references/plain.csv": to_csv_bytes(healthy),
        "references/manutenção 1.csv": to_csv_bytes(
            healthy, SENSORS[::-1], "latin-1", "\r\n"
        ),
        "references/marked.csv": to_csv_bytes(
            frames(4, 12, dtc_count=3.0), encoding="utf-8-sig"
        ),
        "references/bare.csv": to_csv_bytes(healthy, required_sensors)
        + b'\n\r\n1,2,3,4,,"",',
        "references/header only.csv": to_csv_bytes([]),
        "references/short.csv": to_csv_bytes(healthy) + b"1,2\n",
        "references/99 percent.csv": to_csv_bytes(frames(5, 99)) + b" \n",
        "faults/long.csv": to_csv_bytes(faulty),
        "faults/no voltage.csv": to_csv_bytes(
            faulty[:9], [s for s in SENSORS if s != "voltage"]
        ),
        "faults/unclosed.csv": to_csv_bytes(healthy) + b'1,"2\n',
        "uploads/remarks.csv": to_csv_bytes(
            with_remarks, ("remark", *SENSORS, "voltage", "")
        ),
        "uploads/overlong.csv": to_csv_bytes(healthy, required_sensors)
        + b"1,2,3,4,,5\n",
        "uploads/semicolons.csv": to_csv_bytes(frames(6, 3), required_sensors).replace(
            b",", b";"
        ),
        "uploads/null.csv": None,
        "uploads/nothing.csv": b"",
        "uploads/blank.csv": b"\xef\xbb\xbf\r\n\n",
        "uploads/upper.CSV": to_csv_bytes(healthy),
        "../escape%2F.csv": to_csv_bytes(healthy),
        f"uploads/{'long' * 80}.csv": to_csv_bytes(healthy),
    }
    # Synthetic fuzz input built from bytes that are significant to a CSV parser.
    fragments = (
        b",",
        b",",
        b'"',
        b'""',
        b"\n",
        b"\r\n",
        b"\r",
        b"a",
        b" ",
        b"\xc3\xa9",
        b"\xe9",
    )
    for i in range(400):
        body = b"".join(rng.choices(fragments, k=rng.randrange(14)))
        files[f"uploads/scrambled {i}.csv"] = rng.choice((b"", b"a,b,c\n")) + body
    rows = [
        make_delivery(n, path, body, n % 5)
        for n, (path, body) in enumerate(files.items())
    ]
    return [
        *rows,
        make_delivery(1001, "faults/resent.csv", to_csv_bytes(faulty[:40]), day=0),
        make_delivery(1000, "faults/resent.csv", to_csv_bytes(faulty[:15]), day=4),
        make_delivery(1002, "references/tied.csv", to_csv_bytes(healthy), day=2),
        make_delivery(1003, "references/tied.csv", to_csv_bytes(healthy[:11]), day=2),
        make_delivery(1004, "references/spoilt.csv", to_csv_bytes(healthy), day=0),
        make_delivery(1005, "references/spoilt.csv", b"", day=3),
    ]
