"""End-to-end tests for the jobs that fit, apply, explain and evaluate models."""

import re
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from idlewatch.plans import deployed, explanations, matrices
from idlewatch.sensors import FRAME_KEY, NUMERIC_SENSORS
from tests import samples
from tests.compare import to_pandas, assert_same_rows, run_sql

KEY_COLUMNS = list(FRAME_KEY)


def sort_by_frame_key(df) -> pd.DataFrame:
    return to_pandas(df).sort_values(KEY_COLUMNS).reset_index(drop=True)


@pytest.fixture(scope="module")
def scaled(medium_tables) -> pd.DataFrame:
    return sort_by_frame_key(run_sql(medium_tables, "scaled_features"))


def test_shapley_jobs_return_no_rows_for_empty_forest(spark, odd_tables, tmp_path):
    models_path = samples.write_tables(tmp_path, forest_trees=[])
    jobs = [job for name, job in vars(explanations).items() if "shapley" in name]
    assert [job(spark, odd_tables, models_path).count() for job in jobs] == [0] * 4


def test_shapley_explains_all_or_selected_frames(spark, odd_tables, tmp_path):
    result = sort_by_frame_key(
        explanations.shapley_frame_explanations(spark, odd_tables)
    )
    contributions = result.filter(like="_contribution").set_axis(
        NUMERIC_SENSORS, axis=1
    )
    totals = result[KEY_COLUMNS].assign(
        mean_path_length=result.base_value + contributions.sum(axis=1)
    )
    assert_same_rows(
        totals, run_sql(odd_tables, "deployed_forest_scores").drop(columns="score")
    )
    for top_sensors, (_, magnitudes) in zip(
        result.top_sensors, contributions.abs().round(9).iterrows()
    ):
        assert (
            list(top_sensors)
            == sorted(NUMERIC_SENSORS, key=lambda name: (-magnitudes[name], name))[:10]
        )

    result[KEY_COLUMNS][::97].to_parquet(tmp_path / "chosen")
    selected_df = explanations.shapley_frame_explanations(
        spark, odd_tables, frames=f"{tmp_path}/chosen"
    )
    assert_same_rows(selected_df, result[::97])


def test_contributions_sum_to_path_length_of_most_anomalous_frames(spark, small_tables):
    by_frame = to_pandas(
        explanations.shapley_worst_frames(spark, small_tables)
    ).groupby(KEY_COLUMNS)
    scores = (
        run_sql(small_tables, "deployed_forest_scores")
        .round({"score": 9})
        .sort_values(KEY_COLUMNS)
    )
    most_anomalous = scores.loc[scores.groupby("log_id").score.idxmax()]
    totals = (by_frame.contribution.sum() + by_frame.base_value.max()).rename(
        "mean_path_length"
    )
    assert_same_rows(totals.reset_index(), most_anomalous.drop(columns="score"))
    assert by_frame.size().eq(len(NUMERIC_SENSORS)).all()


def test_new_cutoffs_match_target_contamination(spark, small_tables):
    training_log_ids = run_sql(small_tables, "select_training_logs").log_id
    scores = (
        run_sql(small_tables, "deployed_forest_scores").merge(training_log_ids).score
    )
    for row in deployed.approx_score_cutoffs(spark, small_tables).collect():
        assert row.frames == len(scores)
        assert row.old_flagged_share == pytest.approx((scores > row.old_cutoff).mean())
        assert (scores > row.new_cutoff).mean() == pytest.approx(
            row.contamination, abs=0.003
        )


def test_approximate_auc_is_close_to_exact_auc(spark, small_tables):
    estimate = deployed.approx_roc_auc(spark, small_tables).first()
    assert (
        abs(estimate.roc_auc - run_sql(small_tables, "forest_roc_curve").roc_auc[0])
        <= 0.002
    )
    assert (
        abs(estimate.pr_auc - run_sql(small_tables, "forest_pr_curve").pr_auc[0])
        <= 0.01
    )


def test_samples_and_folds_draw_from_the_evaluation_set(spark, odd_tables):
    labels = run_sql(odd_tables, "frame_labels")
    folds_df = matrices.stratified_folds(spark, odd_tables)
    assert_same_rows(folds_df.drop("fold"), labels.drop(columns="log_label"))
    sample = to_pandas(matrices.balanced_sample(spark, odd_tables, per_fault=2))
    assert len(sample) == 3 * sample.label.sum() == 3 * labels.log_label.sum()
    logs = to_pandas(matrices.log_folds(spark, odd_tables, folds=2))
    assert set(logs.log_id) == set(labels.log_id) and set(
        logs.fold[logs.label == 1]
    ) == {0, 1}
