"""Test the anomaly models against exact or brute-force references on small synthetic matrices."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from idlewatch.models import cells, detectors, neighbours, vectors
from idlewatch.models.detectors import DetectorSpec
from idlewatch.models.forest import Forest
from idlewatch.models.lof import LocalOutlierFactor
from idlewatch.models.mahalanobis import Mahalanobis
from idlewatch.models.neighbours import CellSizes, NeighbourIndex
from idlewatch.models.training_set import TrainingSet
from tests import brute_force
from tests.compare import to_pandas, run_sql

FEATURES = ["a", "b", "c", "d", "copy_of_a", "constant"]
ALL_ALGORITHMS = [DetectorSpec(algorithm) for algorithm in detectors.MODEL_TYPES]
TINY_CELLS = CellSizes(typical=60, largest=200, fan=4)


def make_clustered_points(size: int, seed: int) -> np.ndarray:
    """Generate three clusters with a duplicate and a constant feature; the last row is an outlier."""
    rng = np.random.default_rng(seed)
    points = (
        rng.normal(size=(size, 4)) + 4 * np.eye(4)[rng.integers(3, size=size)]
    ) * 10
    points[-1] = 500
    return np.column_stack([points, points[:, 0], np.full(size, 0.1)])


def make_points_df(spark, points: np.ndarray, log_id: int = 1):
    points_pdf = pd.DataFrame(points, columns=FEATURES)
    return spark.createDataFrame(
        points_pdf.assign(log_id=log_id, frame_idx=points_pdf.index)
    )


def in_order(df, column: str = "score") -> np.ndarray:
    return to_pandas(df).sort_values(["log_id", "frame_idx"])[column].to_numpy()


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    return make_clustered_points(1500, seed=1)


@pytest.fixture(scope="module")
def training(spark, points) -> TrainingSet:
    return TrainingSet.of(make_points_df(spark, points), FEATURES)


def test_partial_sums_are_merged_by_tree_aggregation(training, points, monkeypatch):
    monkeypatch.setattr(vectors, "SUM_FAN_IN", 3)
    total = vectors.sum_batches(
        training.vectors.repartition(11), lambda batch: batch.sum(axis=0)
    )
    np.testing.assert_allclose(total, points.sum(axis=0))


def test_mahalanobis_uses_the_pseudo_inverse(training, points):
    centred = points - points.mean(axis=0)
    precision = np.linalg.pinv(np.cov(points.T, ddof=0), rcond=1e-12, hermitian=True)
    scores = in_order(Mahalanobis.fit(training).score(training.rows))
    np.testing.assert_allclose(
        scores, np.einsum("ni,ij,nj->n", centred, precision, centred)
    )
    assert scores.mean() == pytest.approx(4)


def test_forest_is_well_formed_and_ignores_row_order(training, points):
    forest = Forest.fit(training)
    assert [tree[0].sample_count for tree in forest.trees] == [256] * 100
    assert all(
        node.sensor != "constant" and node.sample_count
        for t in forest.trees
        for node in t
    )
    assert Forest.fit(TrainingSet.of(training.rows.repartition(3), FEATURES)) == forest

    scored_df = forest.score(training.rows)
    trees = [[node._asdict() for node in tree] for tree in forest.trees]
    for point, length in zip(
        points[-20:], in_order(scored_df, "mean_path_length")[-20:]
    ):
        frame = dict(zip(FEATURES, point))
        lengths = [
            brute_force.expected_path_length(tree, frame, set(FEATURES))
            for tree in trees
        ]
        assert length == pytest.approx(np.mean(lengths))

    scores = pd.Series(in_order(scored_df))
    reseeded_scores = pd.Series(
        in_order(Forest.fit(training, seed=7).score(training.rows))
    )
    assert scores.idxmax() == len(points) - 1 and scores.between(0, 1).all()
    assert 0.85 < scores.rank().corr(reseeded_scores.rank()) < 1


def test_trees_sample_independently_from_full_training_set(spark):
    df = spark.range(400_000).selectExpr(
        "1L AS log_id", "id AS frame_idx", "double(id) AS a"
    )
    forest = Forest.fit(TrainingSet.of(df, ["a"]), trees=400, tree_rows=2)
    splits = np.array([tree[0].threshold for tree in forest.trees]) / 400_000
    assert len(splits) == 400 and splits.mean() == pytest.approx(0.5, abs=0.04)
    assert splits.std() == pytest.approx((1 / 18) ** 0.5, abs=0.03)
    assert abs(np.corrcoef(splits[1:], splits[:-1])[0, 1]) < 0.15


@pytest.mark.parametrize(
    "root",
    [
        ("horn", 1.0, 1, 2, 9),
        ("a", None, 1, 2, 9),
        ("a", 1.0, 0, 2, 9),
        ("a", 1.0, 1, 3, 9),
        None,
    ],
)
def test_malformed_tree_is_rejected(root):
    leaf = (None, None, None, None, 4)
    Forest.from_parameters(FEATURES, [[("a", 1.0, 1, 2, 8), leaf, leaf]])
    with pytest.raises(ValueError, match="tree 0"):
        Forest.from_parameters(FEATURES, [[root, leaf, leaf]])


def test_svm_agrees_with_the_exact_solution(training, points):
    specs = [DetectorSpec(detectors.SVM, percent) for percent in (1, 5, 10)]
    for detector in detectors.fit_algorithm(training, specs):
        nu = detector.recipe.contamination_pct / 100
        scores = in_order(detector.apply(training.rows))
        assert detector.threshold == 0 and (scores > 0).mean() == pytest.approx(
            nu, abs=0.002
        )
        exact_scores = brute_force.svm_scores(training.scaler.apply(points), nu)
        assert brute_force.compute_roc_auc(scores, exact_scores > 0) > 0.97


def test_svm_raises_on_non_convergence(training, monkeypatch):
    monkeypatch.setattr("idlewatch.models.svm.MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        detectors.fit_algorithm(training, [DetectorSpec(detectors.SVM)])


def test_outlier_queries_probe_few_cells_regardless_of_index_size(spark):
    for size in (4000, 40_000):
        points = make_clustered_points(size, seed=5)[:-1]
        training = TrainingSet.of(make_points_df(spark, points), FEATURES)
        index = NeighbourIndex.build(training, sizes=CellSizes(typical=200))
        outliers = index.scaler.apply(points[:200])
        outliers[:100, 1] -= 30
        outliers[100:, 5] = 50
        radii = (
            brute_force.nearest(outliers, index.scaler.apply(points), 20)[1][:, -1]
            * 1.02
        )
        keys = dict.fromkeys(
            ("log_id", "frame_idx", "home", "is_home"), np.ones(len(outliers))
        )
        queries = pa.table(keys | {"vector": vectors.to_vectors(outliers)})
        cell_geometry = np.array(index.centres), np.array(index.extents)
        probes = cells.assign_probe_cells(queries, radii, *cell_geometry, reach=0.4)
        assert len(index.centres) > size / 250
        assert np.mean([len(cell_ids) for cell_ids in probes["cells"].to_pylist()]) < 3


def test_candidates_per_query_stay_nearly_constant_as_index_grows(spark):
    rng = np.random.default_rng(1)
    feature_cols = list("abcdefghijkl")
    mean_candidates = []
    correlated = rng.normal(size=(30_300, 4)) @ rng.normal(size=(4, 12))
    points_pdf = pd.DataFrame(
        correlated + rng.normal(size=correlated.shape) / 3, columns=feature_cols
    )
    points_df = spark.createDataFrame(
        points_pdf.assign(log_id=1, frame_idx=points_pdf.index)
    )
    for size in (3000, 30_000):
        training = TrainingSet.of(
            points_df.where(col("frame_idx") < size), feature_cols
        )
        index = NeighbourIndex.build(training, sizes=CellSizes(typical=200))
        results = to_pandas(
            index.search(points_df.where("frame_idx >= 30000"))
        ).sort_values("frame_idx")
        scaled = index.scaler.apply(points_pdf.to_numpy())
        _, exact_distances = brute_force.nearest(scaled[-300:], scaled[:size], 20)
        distances = np.array(
            [[neighbour["distance"] for neighbour in row] for row in results.neighbours]
        )
        assert (distances > exact_distances - 1e-9).all()
        assert (distances < 1.1 * exact_distances).all(axis=1).mean() > 0.95
        mean_candidates.append(results.candidates.mean())
    assert mean_candidates[1] < 1.25 * mean_candidates[0] < 3000 / 2


def test_full_radius_search_is_exact_on_multilevel_index(spark, points, monkeypatch):
    monkeypatch.setattr(neighbours, "VISITORS_PER_SHIFT", 50)
    monkeypatch.setattr(neighbours, "ROWS_PER_TASK", 15_000)
    skewed_points = points.copy()
    skewed_points[::3] = points[0]
    training = TrainingSet.of(make_points_df(spark, skewed_points), FEATURES)
    index = NeighbourIndex.build(training, sizes=TINY_CELLS)
    cell_sizes = to_pandas(index.points.groupBy("cell").count())["count"]
    assert len(index.tiers) >= 1 and cell_sizes.max() <= TINY_CELLS.largest

    queries = np.vstack([make_clustered_points(200, seed=2), skewed_points[:4]])
    results = in_order(
        index.search(make_points_df(spark, queries, log_id=2), reach=1), "neighbours"
    )
    indices, distances = brute_force.nearest(
        *map(index.scaler.apply, (queries, skewed_points)), 20
    )
    assert [
        [neighbour["frame_idx"] for neighbour in row] for row in results
    ] == indices.tolist()
    np.testing.assert_allclose(
        [[neighbour["distance"] for neighbour in row] for row in results], distances
    )


def test_lof_scores_match_brute_force(spark, training, points):
    new_points = make_clustered_points(300, seed=3)
    model = LocalOutlierFactor.fit(training, reach=1, sizes=CellSizes(typical=200))
    input_df = training.rows.selectExpr("*", "true AS is_training").unionByName(
        make_points_df(spark, new_points, log_id=2).selectExpr(
            "*", "frame_idx < 10 AS is_training"
        )
    )
    expected = brute_force.local_outlier_factors(
        *map(training.scaler.apply, (points, new_points))
    )
    np.testing.assert_allclose(
        in_order(model.score(input_df)), np.concatenate(expected)
    )


def test_lof_rescores_changed_readings_with_existing_key(training):
    model = LocalOutlierFactor.fit(training)
    modified_df = training.rows.withColumn(
        "b", expr("if(frame_idx < 100, b + 5000, b)")
    )
    scores = in_order(model.score(modified_df.selectExpr("*", "true AS is_training")))
    assert scores[:100].min() > 10
    np.testing.assert_array_equal(scores[100:], in_order(model.profile)[100:])


@pytest.mark.parametrize(
    "sizes, tiers", [(CellSizes(100), 0), (CellSizes(100, 110, 8), 2)]
)
def test_default_approximate_lof_is_close_to_exact_on_real_features(
    spark, small_tables, sizes, tiers
):
    matrix = run_sql(small_tables, "training_matrix").sort_values(
        ["log_id", "frame_idx"]
    )
    training = TrainingSet.of(spark.createDataFrame(matrix))
    model = LocalOutlierFactor.fit(training, sizes=sizes)
    scaled = training.scaler.apply(matrix[training.features].to_numpy())
    exact_scores, _ = brute_force.local_outlier_factors(scaled, scaled[:1])
    assert len(model.index.centres) > 5 and len(model.index.tiers) >= tiers
    radii = brute_force.nearest(scaled, scaled, 21)[1][:, -1]
    assert np.mean(in_order(model.profile, "radius") <= 1.1 * radii + 1e-9) > 0.95
    assert np.mean(abs(in_order(model.profile) / exact_scores - 1) < 0.05) > 0.95


@pytest.mark.parametrize("size", [1, 40])
def test_identical_frames_have_finite_scores_and_are_not_flagged(spark, size):
    training = TrainingSet.of(
        make_points_df(spark, np.full((size, len(FEATURES)), 0.1)), FEATURES
    )
    fitted = {
        detector.recipe.name: detector
        for detector in detectors.fit_detectors(training, ALL_ALGORITHMS)
    }
    report = to_pandas(detectors.training_report(fitted, training))
    assert len(report) == 4 and np.isfinite(report.mean_score).all()
    assert not report.flagged_share.any()
