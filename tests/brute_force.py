"""Brute-force reference implementations of the jobs, for inputs that fit in memory."""

import itertools
import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from idlewatch.sensors import (
    FEATURES,
    HEADERS,
    MANDATORY_SENSORS,
    NUMERIC_SENSORS,
    SENSORS,
)


def clean_cell(cell: str | None, numeric: bool = True) -> float | str | None:
    text = re.sub("null", "", cell or "", flags=re.IGNORECASE).replace(",", ".").strip()
    for unit in (" °C", " %", " V", " mbar", " rpm", " m"):
        text = text.replace(unit, "")
    if text in ("", "N/A", "nan"):
        return None
    if not numeric:
        return text
    try:
        number = float(text) if set(text) <= set("0123456789+-.eE ") else math.nan
    except ValueError:
        return None
    return number if math.isfinite(number) else None


def split_csv(text: str) -> list[list[str]] | None:
    """Parse CSV records character by character; return None on an unterminated quote."""
    records, fields, state = [], [""], "line start"
    for token in re.findall(r"\r\n|.", text, flags=re.DOTALL):
        if state == "quoted":
            state = "quote seen" if token == '"' else state
            fields[-1] += "" if token == '"' else token
        elif token == '"' and state != "plain":
            fields[-1] += '"' if state == "quote seen" else ""
            state = "quoted"
        elif token == ",":
            fields, state = [*fields, ""], "field start"
        elif token in ("\n", "\r\n"):
            records += [] if state == "line start" else [fields]
            fields, state = [""], "line start"
        else:
            fields[-1], state = fields[-1] + token, "plain"
    if state == "quoted":
        return None
    return records if state == "line start" else [*records, fields]


@dataclass
class LogFile:
    file_id: int
    path: str
    received_at: object
    content: bytes | None

    def __post_init__(self):
        try:
            self.encoding, text = "utf-8", (self.content or b"").decode("utf-8-sig")
        except UnicodeDecodeError:
            self.encoding, text = "latin-1", self.content.decode("latin-1")
        records = split_csv(text)
        self.header = records[0] if records else []
        width = len(self.header)
        malformed = records is None or any(any(record[width:]) for record in records)
        self.records = (
            [] if malformed else [(r + [None] * width)[:width] for r in records]
        )
        self.sensors = [sensor for sensor in SENSORS if HEADERS[sensor] in self.header]
        self.frames = pd.DataFrame(
            [self._typed(r) for r in self.records[1:]], columns=SENSORS
        )
        self.frames = self.frames.astype(dict.fromkeys(NUMERIC_SENSORS, float))
        missing_sensors = [
            sensor for sensor in MANDATORY_SENSORS if sensor not in self.sensors
        ]
        has_low_coverage = 100 * self.frames.count() < 99 * len(self.frames)
        low_coverage_sensors = [
            sensor for sensor in MANDATORY_SENSORS if has_low_coverage[sensor]
        ]
        status_rules = [
            (malformed, "malformed", []),
            (not self.records, "empty", []),
            (missing_sensors, "missing_columns", missing_sensors),
            (self.frames.empty, "no_frames", []),
            (low_coverage_sensors, "low_coverage", low_coverage_sensors),
            (True, "ok", []),
        ]
        self.status, self.bad_sensors = next(
            result for applies, *result in status_rules if applies
        )
        has_dtc_count = self.status == "ok" and "dtc_count" in self.sensors
        self.trouble_fraction = (
            self.frames.dtc_count.abs().gt(0).mean() if has_dtc_count else None
        )

    def _typed(self, record: list) -> dict:
        cells = {
            sensor: record[self.header.index(HEADERS[sensor])]
            for sensor in self.sensors
        }
        return {
            name: clean_cell(cell, name in NUMERIC_SENSORS)
            for name, cell in cells.items()
        }

    def decision(self) -> dict:
        if self.status != "ok":
            return {"status": self.status}
        if not {"stft_b1", "lambda_b1s1"} <= set(self.sensors):
            return {"status": "not_scorable"}
        is_rich_idle = features(self.frames, self.sensors).rich_idle_score >= 2
        voltage = self.frames.voltage
        return {
            "status": "ok",
            "frames": len(is_rich_idle),
            "rich_idle_count": is_rich_idle.sum(),
            "rich_idle_ratio": is_rich_idle.mean(),
            "low_voltage_ratio": voltage.le(12).mean(),
            "low_voltage_min": voltage.min(),
            "fault_detected": bool(is_rich_idle.mean() >= 0.05 and voltage.min() <= 12),
        }


def find_first_malformed_record(file: LogFile) -> tuple[int, str] | None:
    """Return the index and leading text of the first malformed record, if any."""
    if file.status != "malformed":
        return None
    text = file.content.decode(file.encoding.replace("utf-8", "utf-8-sig"))
    records, buffer = [], ""
    for line in re.findall(r".*\n|.+", text):
        buffer += line
        if (parsed := split_csv(buffer)) is not None:
            if records and parsed and any(parsed[0][len(records[0]) :]):
                break
            records, buffer = records + parsed, ""
    return len(records), re.match(r"[^\r\n]{0,80}", buffer)[0]


def read_all_files(source: str) -> list[LogFile]:
    return [
        LogFile(**row)
        for row in pq.read_table(f"{source}/scan_files.parquet").to_pylist()
    ]


def read_current_files(source: str) -> list[LogFile]:
    oldest_first = sorted(
        read_all_files(source), key=lambda file: (file.received_at, file.file_id)
    )
    return list(
        {
            file.path: file for file in oldest_first if file.path.endswith(".csv")
        }.values()
    )


def features(
    frames: pd.DataFrame, sensors, window: int = 5, span: float = 15
) -> pd.DataFrame:
    """Compute the features for each frame of a single log."""
    readings = {name: frames[name].astype(float).tolist() for name in NUMERIC_SENSORS}
    alpha = 2 / (span + 1)
    ema = math.nan
    ema_age = 0
    delta = 0.0
    rows = []
    for i in range(len(frames)):
        current = {name: values[i] for name, values in readings.items()}
        window_values = {
            name: [x for x in values[max(0, i - window + 1) : i + 1] if x == x]
            or [math.nan]
            for name, values in readings.items()
        }
        ema_age += 1
        if not math.isnan(current["stft_b1"]):
            decay = (1 - alpha) ** ema_age
            updated_ema = (decay * ema + alpha * current["stft_b1"]) / (decay + alpha)
            ema = current["stft_b1"] if math.isnan(ema) else updated_ema
            ema_age = 0
        prev_delta = delta
        delta = np.nan_to_num(current["rpm_raw"] - readings["rpm_raw"][max(i - 1, 0)])
        by_sensor = {
            "stft_b1": {
                "stft_pct": current["stft_b1"],
                "stft_rolling_mean": np.mean(window_values["stft_b1"]),
                "stft_rolling_std": np.std(window_values["stft_b1"]),
                "stft_ema": ema,
                "stft_low_flag": current["stft_b1"] <= -8,
            },
            "lambda_b1s1": {
                "lambda_v": current["lambda_b1s1"],
                "lambda_rolling_mean": np.mean(window_values["lambda_b1s1"]),
                "lambda_rich_flag": current["lambda_b1s1"] >= 0.8,
            },
            "map_raw": {
                "map_mbar": current["map_raw"],
                "map_rolling_mean": np.mean(window_values["map_raw"]),
                "map_rolling_std": np.std(window_values["map_raw"]),
            },
            "rpm_raw": {
                "rpm": current["rpm_raw"],
                "is_idle": current["rpm_raw"] <= 1000,
                "rpm_delta": delta,
                "rpm_jerk": delta - prev_delta,
            },
            "voltage": {
                "module_voltage": current["voltage"],
                "voltage_low_flag": current["voltage"] < 12.2,
                "voltage_rolling_min": min(window_values["voltage"]),
                "low_battery_score": (current["voltage"] < 12.2)
                + (min(window_values["voltage"]) < 12.2),
            },
            "calc_load": {
                "calc_load_pct": current["calc_load"],
                "calc_load_rolling_mean": np.mean(window_values["calc_load"]),
            },
        }
        row = {
            k: value for name in sensors for k, value in by_sensor.get(name, {}).items()
        }
        if "stft_b1s1" in sensors and "stft_b1" not in sensors:
            fuel_trim = current["stft_b1s1"]
            row.update(stft_sensor_pct=fuel_trim, stft_sensor_low_flag=fuel_trim <= -8)
        flags = ("stft_low_flag", "lambda_rich_flag", "is_idle")
        rows.append(
            {**row, "rich_idle_score": sum(row.get(flag, math.nan) for flag in flags)}
        )
    return pd.DataFrame(rows, index=frames.index, columns=FEATURES).astype(float)


def read_typed_frames(source: str) -> pd.DataFrame:
    """Read, deduplicate and sort sensor frames, replacing infinite readings with NaN."""
    frames = pd.read_parquet(f"{source}/sensor_frames.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    return frames.drop_duplicates(["log_id", "frame_idx"]).sort_values(
        ["log_id", "frame_idx"]
    )


def compute_fleet_features(
    source: str, frames: pd.DataFrame, **settings
) -> pd.DataFrame:
    """Return the key columns and features for each frame whose log is in ``scan_logs``."""
    log_sensors = (
        pd.read_parquet(f"{source}/scan_logs.parquet").set_index("log_id").sensors
    )
    logs = frames[frames.log_id.isin(log_sensors.index)].groupby("log_id")
    features_df = pd.concat(
        features(df, list(log_sensors[log_id]), **settings) for log_id, df in logs
    )
    return frames[["log_id", "frame_idx"]].join(features_df, how="inner")


def expected_path_length(
    nodes: list[dict], frame: dict, coalition: set, node_idx: int = 0
) -> float:
    """Return the expected path length given the frame's values for the ``coalition`` sensors.

    Splits on other sensors average both children, weighted by sample count.
    """
    node = nodes[node_idx]
    size = node["sample_count"]
    if node.get("sensor") is None:
        return (
            size - 1
            if size < 3
            else 2 * (math.log(size - 1) + np.euler_gamma - 1 + 1 / size)
        )
    children = node["left_pos"], node["right_pos"]
    if node["sensor"] in coalition:
        next_idx = children[int(frame[node["sensor"]] > node["threshold"])]
        return 1 + expected_path_length(nodes, frame, coalition, next_idx)
    return 1 + sum(
        nodes[child]["sample_count"]
        / size
        * expected_path_length(nodes, frame, coalition, child)
        for child in children
    )


def shapley_values(trees: list[list[dict]], frame: dict, sensors) -> dict[str, float]:
    """Return each sensor's mean marginal contribution over all sensor permutations."""
    coalition_values = {
        frozenset(coalition): np.mean(
            [expected_path_length(tree, frame, set(coalition)) for tree in trees]
        )
        for size in range(len(sensors) + 1)
        for coalition in itertools.combinations(sensors, size)
    }
    return {
        sensor: sum(
            (coalition_values[coalition | {sensor}] - value)
            / math.comb(len(sensors) - 1, len(coalition))
            for coalition, value in coalition_values.items()
            if sensor not in coalition
        )
        / len(sensors)
        for sensor in sensors
    }


def nearest(queries: np.ndarray, points: np.ndarray, k: int, skip_self: bool = False):
    """Return the indices and distances of each query's ``k`` nearest neighbours."""
    distances = np.array([np.linalg.norm(points - query, axis=1) for query in queries])
    if skip_self:
        np.fill_diagonal(distances, np.inf)
    indices = distances.argsort(axis=1, kind="stable")[
        :, : min(k, len(points) - skip_self)
    ]
    return indices, np.take_along_axis(distances, indices, axis=1)


def local_outlier_factors(training: np.ndarray, queries: np.ndarray, k: int = 20):
    """Return the local outlier factors of the training points and the query points."""
    train_knn = nearest(training, training, k, skip_self=True)
    query_knn = nearest(queries, training, k)
    k_distance = train_knn[1][:, -1]

    def density(indices, distances):
        return 1 / (1e-10 + np.maximum(distances, k_distance[indices]).mean(axis=1))

    return [
        density(*train_knn)[knn[0]].mean(axis=1) / density(*knn)
        for knn in (train_knn, query_knn)
    ]


def svm_scores(points: np.ndarray, nu: float) -> np.ndarray:
    """Fit an exact one-class SVM with SMO and return its negated decision values."""
    squared_distances = np.array(
        [((points - point) ** 2).sum(axis=1) for point in points]
    )
    kernel = np.exp(-squared_distances / (points.shape[1] * points.var()))
    alphas = np.full(len(points), nu)
    gradient = kernel @ alphas
    while True:
        i = np.where(alphas < 1, gradient, np.inf).argmin()
        j = np.where(alphas > 0, gradient, -np.inf).argmax()
        gap = gradient[j] - gradient[i]
        if gap < 1e-5:
            return gradient[i] - 1e-5 - gradient
        step = min(gap / max(2 - 2 * kernel[i, j], 1e-12), 1 - alphas[i], alphas[j])
        alphas[i] += step
        alphas[j] -= step
        gradient += step * (kernel[i] - kernel[j])


def compute_roc_auc(scores, labels) -> float:
    """Return the probability that a positive outranks a negative, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels, bool)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2
