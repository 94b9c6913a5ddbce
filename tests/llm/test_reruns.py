"""Tests for rerunning jobs against existing output, including paths only Hadoop can resolve."""

import itertools

import pytest

from idlewatch.llm import jobs
from idlewatch.sources import paths
from tests.compare import assert_same_rows
from tests.llm import corpus


@pytest.mark.parametrize("job", [jobs.deduplicated_archives, jobs.document_shards])
def test_rerun_writes_new_version(spark, small_tables, tmp_path, mounted, job):
    first_run, second_run = (job(spark, small_tables, mounted) for _ in range(2))
    assert_same_rows(first_run, second_run)
    assert first_run.count() > 0 and len(list(tmp_path.glob("*/*/_COMPLETE"))) == 2


def test_line_deduplication_resumes_after_crash(spark, tmp_path, monkeypatch):
    texts = [f"shared\nown {n}" for n in range(30)]
    source = corpus.write_tables(tmp_path, documents=corpus.table(texts))
    output = f"{tmp_path}/ix"
    original_publish = paths.publish
    call_counter = itertools.count()

    def fail_third_publish(*args) -> None:
        if next(call_counter) == 2:
            raise OSError("made to fail")
        original_publish(*args)

    monkeypatch.setattr(paths, "publish", fail_third_publish)
    with pytest.raises(OSError, match="made to fail"):
        jobs.line_deduplication(spark, source, output)
    assert (
        jobs.line_deduplication(spark, source, output).where("n_dropped = 1").count()
        == 30
    )
    assert next(call_counter) == 6
    corpus.write_tables(tmp_path, documents=corpus.table(texts[1:]))
    with pytest.raises(ValueError, match="other lines"):
        jobs.line_deduplication(spark, source, output)
