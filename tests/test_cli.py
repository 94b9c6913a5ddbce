"""Tests for CLI options and output, and for job coverage in the help text and README."""

from pathlib import Path

import pandas as pd
import pytest

from idlewatch.cli import discover_jobs, main


def test_options_are_passed_to_job(spark, odd_tables, tmp_path):
    main(
        [
            "tune_rich_threshold",
            odd_tables,
            "--percents",
            "5",
            "6",
            "--result",
            f"{tmp_path}/out",
        ]
    )
    result = pd.read_parquet(tmp_path / "out").set_index("threshold_pct")
    assert dict(result.tp) == {5: 2, 6: 1} and result.is_best[5]


def test_prints_result_when_no_result_path_is_given(spark, odd_tables, capsys):
    main(["log_quality_gate", odd_tables, "--min-coverage", "0"])
    stdout = capsys.readouterr().out
    assert "missing_columns" in stdout and "low_coverage" not in stdout


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in discover_jobs()
        if name not in stdout or f"`{name}`" not in readme
    ] == []
