"""Test folder I/O across file systems, splitting of large files, and multipart writes.

The malformed CSV samples are synthetic.
"""

import os
import random
import re
from functools import partial
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from idlewatch.operators import log_files, log_pieces
from idlewatch.plans import files, replays
from idlewatch.session import materialize
from idlewatch.sources import folders, named_files, paths
from idlewatch.sources.listing import Listing, Offset
from tests import brute_force, samples
from tests.compare import (
    to_pandas,
    assert_same_rows,
    read_json_records,
    read_parquet_dataset,
)

UTF8_BOM = b"\xef\xbb\xbf"
EDGE_CASE_CONTENTS = [
    b'a,"b\r\n,""c"\r\n\r\n"\n\n",\xc3\xa9"\n"x"y"\r,\xf0\x9f\x98\x80,,""\n\r',
    UTF8_BOM + b'"a\nb",c\n' + UTF8_BOM + b'"1,2\n',
    UTF8_BOM + b'"a\nb"\n\xe9',
    UTF8_BOM + b"a\n1",
    b'a,b\n1,"never\ncloses\n3,4\n',
    b'a,b\n1,2\n3,4,"\n"\n',
    b"\n\r\n\n",
]


def store(folder: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def assert_split_matches_whole_files(files_df, contents: dict[str, bytes]) -> None:
    whole_files = [
        brute_force.LogFile(0, path, None, content)
        for path, content in contents.items()
    ]
    expected = [
        {
            "path": file.path,
            "record_no": record_no,
            "encoding": file.encoding,
            "fields": fields,
        }
        for file in whole_files
        for record_no, fields in enumerate(file.records)
    ]
    assert_same_rows(log_files.text_records(files_df), expected)
    first_chunks = (
        log_files.split_files(files_df).where("first_no = 0").orderBy("path").collect()
    )
    for row, file in zip(
        first_chunks, sorted(whole_files, key=lambda file: file.path), strict=True
    ):
        assert (row.path, row.defect) == (
            file.path,
            None if file.records else file.status,
        )
        assert (row.flaw and row.flaw[1:]) == brute_force.find_first_malformed_record(
            file
        )


@pytest.fixture
def byte_ranges(spark, monkeypatch):
    """Yield a function that forces every file to be read in byte ranges of a given size."""

    def set_split_size(num_bytes: int) -> None:
        monkeypatch.setattr(log_pieces, "WHOLE_FILE_BYTES", 0)
        spark.conf.set("spark.sql.files.maxPartitionBytes", num_bytes)

    yield set_split_size
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_one_byte_splits_match_whole_file_parsing(spark, tmp_path, byte_ranges):
    contents = {f"{i}.csv": content for i, content in enumerate(EDGE_CASE_CONTENTS)}
    byte_ranges(1)
    files_df = materialize(folders.read_folder(spark, store(tmp_path, contents)))
    chunks = to_pandas(files_df).sort_values("piece").groupby("path").content
    assert chunks.sum().to_dict() == contents and chunks.size().min() > 1
    assert_split_matches_whole_files(files_df, contents)


def test_large_files_from_table_are_chunked(spark, monkeypatch):
    monkeypatch.setattr(log_pieces, "WHOLE_FILE_BYTES", 6)
    monkeypatch.setattr(log_pieces, "PIECE_BYTES", 5)
    contents = {
        f"{i}.csv": content
        for i, content in enumerate([*EDGE_CASE_CONTENTS, None, b""])
    }
    rows = [(file_id, *file) for file_id, file in enumerate(contents.items())]
    files_df = spark.createDataFrame(
        rows, "file_id bigint, path string, content binary"
    )
    assert log_pieces.chunk_at_line_breaks(files_df).count() > 2 * len(
        EDGE_CASE_CONTENTS
    )
    assert_split_matches_whole_files(files_df, contents)


def test_fuzzed_csv_in_random_chunks_matches_whole_file_parsing(spark, monkeypatch):
    monkeypatch.setattr("idlewatch.operators.blocks.FAN_BITS", 2)
    rng, contents, rows = random.Random(1), {}, []
    alphabet = [b'"', b'"', b",", b"\n", b"\n", b"\r", b"a", "é".encode(), UTF8_BOM]
    for file_id in range(1500):
        prefix = rng.choice([b"", UTF8_BOM, b",,,,\n", b",,,\xe9\n"])
        content = prefix + b"".join(rng.choices(alphabet, k=rng.randint(1, 40)))
        offsets = [
            match.end()
            for match in re.finditer(b"\n", content[:-1])
            if rng.random() < 0.7
        ]
        contents[f"{file_id}.csv"] = content
        for chunk_idx, span in enumerate(map(slice, [0, *offsets], [*offsets, None])):
            rows.append((file_id, f"{file_id}.csv", chunk_idx, content[span]))
    schema = "file_id bigint, path string, piece bigint, content binary"
    assert_split_matches_whole_files(spark.createDataFrame(rows, schema), contents)


def test_large_log_is_loaded_by_multiple_tasks(spark, tmp_path, byte_ranges):
    rows = samples.frames(
        1, 3000, remark=lambda n: f'line {n}\nsaid "é"' if n % 7 else "x\n" * 500
    )
    content = samples.to_csv_bytes(
        rows, ["remark", *samples.SENSORS], "latin-1", "\r\n"
    )
    contents = {"bench.csv": content, "_cut 18:48.csv": b'a\n"' + b"open\n" * 20_000}
    source = store(tmp_path / "logs", contents)
    output = tmp_path / "out"
    byte_ranges(len(content) // 20)
    loaded_df = files.load_log_files(spark, source, str(output))
    frames = brute_force.LogFile(0, "bench.csv", None, content).frames
    assert_same_rows(loaded_df, frames.assign(path="bench.csv", frame_idx=frames.index))
    quarantined = read_parquet_dataset(output / "quarantine").sort_values("piece")
    assert (
        set(quarantined.reason) == {"malformed"}
        and quarantined.content.sum() == contents["_cut 18:48.csv"]
    )
    assert replays.incremental_file_load(spark, source, runs=1).count() == len(frames)
    max_chunk_size_df = folders.read_folder(spark, source).select(
        F.max(length("content"))
    )
    assert max_chunk_size_df.first()[0] < len(content) / 15


def test_oversized_record_invalidates_only_its_file(
    spark, tmp_path, byte_ranges, monkeypatch
):
    monkeypatch.setattr("idlewatch.functions.csv_text.MAX_RECORD_BYTES", 100)
    monkeypatch.setitem(
        folders._READ_OPTIONS, "mapreduce.input.linerecordreader.line.maxlength", "100"
    )
    contents = {"line.csv": b"a\n" + b"x" * 200, "quote.csv": b'"' + b"x\n" * 99 + b'"'}
    contents["ok.csv"] = b"a"
    byte_ranges(64)
    parsed_df = log_files.split_files(
        folders.read_folder(spark, store(tmp_path, contents))
    )
    defects = dict(parsed_df.select("path", "defect").collect())
    assert defects == {
        "line.csv": "unreadable",
        "quote.csv": "unreadable",
        "ok.csv": None,
    }


def test_jobs_read_and_write_through_a_mount_table(spark, tmp_path, mounted):
    valid_csv = samples.to_csv_bytes(samples.frames(1, 12))
    names = ("a.csv", "_b.csv", ".old/c é+%20.csv", "d/03-09 18:48.csv", "x=1/[*].csv")
    store(
        tmp_path / "lo[g]s é",
        dict.fromkeys(names, valid_csv) | {"empty.csv": b"", "a.txt": b"x"},
    )
    decisions_df = files.detect_log_files(
        spark, f"{mounted}/lo[g]s é", f"{mounted}/out"
    )
    statuses = sorted(decisions_df.select("path", "status").collect())
    assert statuses == sorted(
        (dict.fromkeys(names, "ok") | {"empty.csv": "empty"}).items()
    )
    feature_files = (tmp_path / "out/features").rglob("*_features.csv")
    assert [len(pd.read_csv(file)) for file in feature_files] == [12] * len(names)
    files.profile_log_files(spark, f"{mounted}/lo[g]s é/_b.csv", f"{mounted}/out")
    assert len(list(tmp_path.glob("out/profiles/_b_*.json"))) == 1
    assert not read_json_records(tmp_path / "out/rejected")


@pytest.mark.parametrize("tasks_can_write", [True, False])
def test_multipart_write_preserves_all_lines_in_order(
    spark, tmp_path, mounted, monkeypatch, tasks_can_write
):
    monkeypatch.setattr(named_files, "PART_BITS", 8)
    monkeypatch.setattr(paths, "tasks_can_write", lambda *_: tasks_can_write)
    store(
        tmp_path / "out",
        {"hot.csv": b"old", "gone.csv": b"old", "blocked.csv/x": b"", "f": b""},
    )
    large_file_df = spark.range(3000).selectExpr(
        "'hot.csv' AS name", "id AS line_no", "'é' || id AS line"
    )
    edge_cases = [
        ("a/../b c.csv", 0, "one\ntwo"),
        ("blocked.csv", 0, ""),
        ("f/under.csv", 0, ""),
    ]
    edge_cases += [("gone.csv", None, None), ("never.csv", None, None)]
    lines_df = large_file_df.union(
        spark.createDataFrame(edge_cases, "name string, line_no bigint, line string")
    )
    blocked_df = named_files.write_named_files(
        lines_df.repartition(5), f"{mounted}/out", "head"
    )
    assert sorted(row.name for row in blocked_df.collect()) == [
        "blocked.csv",
        "f/under.csv",
    ]
    output_files = (
        file for file in (tmp_path / "out").rglob("[!.]*") if file.is_file()
    )
    assert {
        str(file.relative_to(tmp_path / "out")): file.read_text("utf-8")
        for file in output_files
    } == {
        "hot.csv": "head\n" + "".join(f"é{line_no}\n" for line_no in range(3000)),
        "a/%../b c.csv": "head\none\ntwo\n",
        "gone.csv": "head\n",
        "blocked.csv/x": "",
        "f": "",
    }


def test_tasks_can_write_only_if_marker_is_visible_to_hadoop(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "elsewhere").mkdir()
    cases = {
        str(tmp_path): True,
        str(tmp_path / "elsewhere"): False,
        "unknown://host/x": False,
    }
    for location, expected in cases.items():
        monkeypatch.setattr(paths, "task_uri", lambda *_, location=location: location)
        assert paths.tasks_can_write(spark, str(tmp_path)) == expected


def test_only_the_listed_files_are_opened(spark, tmp_path):
    names = [f"{i}.csv" for i in range(40)]
    content = b"a\n" * 50_000
    hadoop_fs = spark._jvm.org.apache.hadoop.fs.FileSystem
    assert files.validate_log_files(spark, str(tmp_path)).isEmpty()
    listing = Listing.of(spark, store(tmp_path, dict.fromkeys(names, content)))
    assert sorted(listing.files["path"].to_pylist()) == sorted(names)
    get_bytes_read = partial(
        hadoop_fs.getGlobalStorageStatistics().get("file").getLong, "bytesRead"
    )
    bytes_before = get_bytes_read()
    selected_df = folders.read_files(
        spark, listing.where(pa.array([True] * 3 + [False] * 37))
    )
    assert [row.content for row in selected_df.collect()] == [content] * 3
    assert 3 * len(content) <= get_bytes_read() - bytes_before < 10 * len(content)
    os.utime(tmp_path / "0.csv", (0, 0))
    is_new, may_be_new = Offset.after(listing).compare(
        new_listing := Listing.of(spark, str(tmp_path))
    )
    assert not is_new.any() and new_listing.where(may_be_new).files[
        "path"
    ].to_pylist() == ["0.csv"]


def test_fixed_size_offset_detects_new_files_in_large_listing():
    rng = random.Random(2)
    file_ids = [rng.getrandbits(64) - 2**63 for _ in range(205_100)]
    # 200,000 existing files, 100 moved in with old modification times, and 5,000 new files.
    mtimes = [*range(200_000), *[5] * 100, *[10**6] * 5000]
    all_files = pa.table({"file_id": file_ids, "modified": mtimes})
    offset = Offset.after(Listing("", all_files[:200_000]))
    assert len(offset.sketch) == len(Offset.after(Listing("", all_files[:1])).sketch)
    is_new, may_be_new = offset.compare(Listing("", all_files[10:]))
    assert is_new[-5000:].all() and is_new.sum() == 5000
    assert may_be_new[-5100:-5000].all() and may_be_new.sum() < 150
