"""Tests for document quality metrics and rules."""

from idlewatch.llm.quality import (
    METRIC_COLUMNS,
    QualityThresholds,
    apply_quality_rules,
    with_quality_metrics,
)
from idlewatch.operators import joins
from tests.llm import corpus


def test_metrics_match_hand_computed_values(spark):
    texts = ["a b c x a b c", "a a a a", "#é <\n \n#é <\n \n#é < ", None]
    rows = corpus.collect_by_id(with_quality_metrics(corpus.documents(spark, texts)))
    assert [[rows[n][name] for name in METRIC_COLUMNS] for n in range(4)] == [
        [7, 7, 0, 0, 6],
        [4, 4, 0, 0, 4],
        [6, 9, 6, 1, 6],
        [0, 0, 0, 0, 0],
    ]


def test_detects_boilerplate_per_host_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    menu = corpus.make_random_text("menu", 60)
    bodies = [corpus.make_random_text(n, 10 if n == 0 else 60) for n in range(9)]
    texts = [f"{menu} page {n}\n\n{text}" for n, text in enumerate(bodies)]
    docs = corpus.documents(spark, texts, source=["five"] * 5 + ["four"] * 4)
    rows = corpus.collect_by_id(apply_quality_rules(docs))

    assert [rows[n]["text"] for n in range(9)] == [
        f"\n{text}" for text in bodies[:5]
    ] + texts[5:]
    assert rows[1]["removed_lines"] == [{"position": 0, "n_words": 62}]
    assert [n for n, row in rows.items() if not row["kept"]] == [0]
    assert rows[0]["depleted"] and not rows[0]["base_failed"]


def test_boilerplate_line_must_also_exceed_host_share_threshold(spark):
    texts = [
        f"{'rare' if n < 6 else 'common'}\n{corpus.make_random_text(n, 5)}"
        for n in range(20)
    ]
    result = apply_quality_rules(
        corpus.documents(spark, texts), QualityThresholds(max_line_share=0.3)
    )
    assert {row.doc_id for row in result.where("n_removed_words > 0").collect()} == {
        *range(6, 20)
    }


def test_handles_edge_case_rows_and_columns_without_python_udfs(spark):
    docs = corpus.add_conflicting_columns(
        corpus.make_edge_case_documents(spark), ["kept", "n_words"]
    )
    result = apply_quality_rules(docs, QualityThresholds(max_line_documents=1))
    rows = result.toArrow().to_pylist()

    assert sorted(row["kept"] for row in rows) == [False] * 2 + [True] * 5
    assert all(row[name] == name for row in rows for name in corpus.CONFLICTING_COLUMNS)
    assert len(set(result.columns)) == len(result.columns)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan
    assert apply_quality_rules(docs.limit(0)).count() == 0
