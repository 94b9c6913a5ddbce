"""Tests that most documents skip the shuffle when a lookup table is too large to broadcast."""

from idlewatch.llm.documents import screened_join
from tests.compare import assert_same_rows
from tests.llm import corpus


def test_shuffles_only_rows_with_matching_join_key(
    spark, monkeypatch, no_automatic_broadcasts
):
    monkeypatch.setattr("idlewatch.operators.joins.BROADCAST_VALUES", 0)
    ids_df = spark.range(20_000).selectExpr("nullif(id, 7) AS id")
    left_df = corpus.add_conflicting_columns(ids_df, ["word", "bits", "a.b"])
    lookup_df = spark.range(0, 30_000, 50).selectExpr("id", "-id AS finding")
    joined_df = screened_join(left_df, lookup_df, ["id"])
    assert_same_rows(joined_df, left_df.join(lookup_df, "id", "left"))

    def flatten_plan(plan) -> list:
        children = plan.children()
        return [
            plan,
            *(
                node
                for i in range(children.size())
                for node in flatten_plan(children.apply(i))
            ),
        ]

    plan_nodes = flatten_plan(
        joined_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    )
    shuffles = [node for node in plan_nodes if node.nodeName() == "ShuffleQueryStage"]
    records_written = (
        stage.plan().metrics().apply("shuffleRecordsWritten").value()
        for stage in shuffles
    )
    assert sorted(records_written) == [400, 600]
