"""Held-out accuracy of the models, on synthetic games with a known pattern plus edge-case rows."""

import math
import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    make_catalog_row,
    get_metrics,
    make_achievement_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from trophylake.models.completion import fit_completion, predict_achievement_completion
from trophylake.models.popularity import (
    fit_player_counts,
    fit_silver_chance,
    impute_player_counts,
    predict_worthwhile_lookups,
)
from trophylake.models.profiles import SHARE_COLUMNS, cluster_difficulty_profiles
from trophylake.plans.current import current_lists
from trophylake.sources.inputs import read_input
from trophylake.statements import load_statement
from trophylake.tables import BRONZE_ACHIEVEMENTS, BRONZE_CATALOG, BRONZE_PLAYER_COUNTS

MODELS = [
    predict_achievement_completion,
    predict_worthwhile_lookups,
    impute_player_counts,
    cluster_difficulty_profiles,
]


@pytest.fixture(scope="module")
def made_up_dir(tmp_path_factory) -> str:
    """Write synthetic games whose reviews depend on popularity, and percentages on base rate and achievement number."""
    rng = Random(0)
    tables = generate_edge_case_tables(seed=4)
    for appid in range(1_000, 2_000):
        popularity, base_rate = rng.uniform(-2, 5), rng.uniform(10, 90)
        players, reviews = (
            int(math.exp(popularity + offset + rng.gauss(0, 0.4))) for offset in (0, 3)
        )
        percentages = {
            f"WIN_{i}": base_rate * rng.uniform(0.8, 1.1) / (1 + i * i / 9)
            for i in range(14)
        }
        tables[BRONZE_CATALOG].append(
            make_catalog_row(appid, "A", at(), positive=reviews, negative=reviews // 5)
        )
        tables[BRONZE_PLAYER_COUNTS].append((appid, "A", players, at()))
        tables[BRONZE_ACHIEVEMENTS] += make_achievement_rows(
            appid, percentages, players=players
        )
    return write_tables(tmp_path_factory.mktemp("patterned"), tables)


@pytest.fixture(params=["made_up", "sample"])
def data_dir(request, made_up_dir, sample_data) -> str:
    return made_up_dir if request.param == "made_up" else str(sample_data / "sf0.01")


def rmse(actual, predicted) -> float:
    return math.sqrt(np.mean((actual - predicted) ** 2))


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def k_means(points: np.ndarray, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 5, replace=False
    )
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


def test_completion_model_beats_mean_baseline(spark, data_dir, warehouse):
    current_rows = collect_sorted_rows(
        run_sql(load_statement("current_lists"), data_dir)
    )
    held_out = [
        row for row in current_rows if (zlib.crc32(row[1].encode()) + row[0]) % 7 == 0
    ]
    train_mean = np.mean(
        [percentage for _, _, percentage in set(current_rows) - set(held_out)]
    )

    result_df = predict_achievement_completion(spark, data_dir, warehouse)

    assert collect_sorted_rows(result_df.drop("predicted_percent")) == held_out
    predictions = result_df.toPandas()
    model_rmse = rmse(predictions.percentage, predictions.predicted_percent)
    baseline_rmse = rmse(predictions.percentage, train_mean)
    assert (
        predictions.predicted_percent.between(0, 100).all()
        and model_rmse <= 0.8 * baseline_rmse
    )
    metrics = get_metrics(warehouse, "completion_model")
    assert metrics == pytest.approx(
        {"held_out_rmse": model_rmse, "baseline_rmse": baseline_rmse}
    )


def test_games_in_silver_score_higher(spark, data_dir, warehouse):
    games = predict_worthwhile_lookups(spark, data_dir, warehouse).toPandas()
    silver_appids = set(
        run_sql(load_statement("silver"), data_dir)["appid"].to_pylist()
    )
    assert games.appid.is_unique and games.score.between(0, 1).all()
    assert (
        games.held_out.eq(games.appid % 7 == 0).all()
        and games.in_silver.eq(games.appid.isin(silver_appids)).all()
    )

    held_out = games[games.held_out]
    score_diffs = np.subtract.outer(
        held_out.score[held_out.in_silver].to_numpy(),
        held_out.score[~held_out.in_silver].to_numpy(),
    )
    roc_auc = (np.sign(score_diffs).mean() + 1) / 2
    assert roc_auc >= 0.7
    assert get_metrics(warehouse, "silver_chance_model")[
        "held_out_roc_auc"
    ] == pytest.approx(roc_auc)


def test_player_count_model_beats_mean_baseline(spark, data_dir, warehouse):
    games = impute_player_counts(spark, data_dir, warehouse).toPandas()
    assert (
        games.appid.is_unique
        and games.estimated_count.between(0, math.inf, inclusive="left").all()
    )

    labelled = games.dropna()
    actual = np.log1p(labelled.known_count)
    predicted = np.log1p(labelled.estimated_count)
    model_rmse = rmse(actual[labelled.held_out], predicted[labelled.held_out])
    baseline_rmse = rmse(actual[labelled.held_out], actual[~labelled.held_out].mean())
    assert model_rmse <= 0.7 * baseline_rmse
    metrics = get_metrics(warehouse, "player_count_model")
    assert metrics == pytest.approx(
        {"held_out_log_rmse": model_rmse, "baseline_log_rmse": baseline_rmse}
    )


def test_cluster_inertia_is_close_to_best_of_ten_reference_runs(
    spark, data_dir, warehouse
):
    games = cluster_difficulty_profiles(spark, data_dir, warehouse).toPandas()
    points = games[SHARE_COLUMNS].to_numpy()
    assert points.sum(axis=1) == pytest.approx(1)
    assert (
        set(games.cluster_id) == set(range(5))
        and games.groupby(SHARE_COLUMNS).cluster_id.nunique().eq(1).all()
    )
    best_inertia = min(
        compute_inertia(points, k_means(points, seed)) for seed in range(10)
    )
    assert compute_inertia(points, games.cluster_id.to_numpy()) <= 1.25 * best_inertia
    assert len(get_metrics(warehouse, "difficulty_centres")) == 5 * len(SHARE_COLUMNS)


@pytest.mark.parametrize("kinds", [5, 6])
def test_similar_profiles_still_produce_five_clusters(spark, tmp_path, kinds):
    percentages_by_game = {
        appid: {str(i): 60 if i > appid % kinds else 3 for i in range(200)}
        for appid in range(60)
    }
    achievements = [
        row
        for appid, percentages in percentages_by_game.items()
        for row in make_achievement_rows(appid, percentages)
    ]
    games_df = cluster_difficulty_profiles(
        spark, write_tables(tmp_path, {BRONZE_ACHIEVEMENTS: achievements})
    )
    assert games_df.select("cluster_id").distinct().count() == 5


def test_player_count_model_handles_very_large_values(spark, tmp_path):
    counts_by_game = {appid: 2**appid for appid in range(1, 61)}
    catalog_rows = [
        make_catalog_row(appid, "A", at(), positive=count)
        for appid, count in counts_by_game.items()
    ]
    count_rows = [(appid, "A", count, at()) for appid, count in counts_by_game.items()]
    games_df = impute_player_counts(
        spark,
        write_tables(
            tmp_path, {BRONZE_CATALOG: catalog_rows, BRONZE_PLAYER_COUNTS: count_rows}
        ),
    )
    assert games_df.where("appid = 56").first().estimated_count == pytest.approx(
        2**56, rel=0.2
    )


def test_held_out_percentages_do_not_leak_into_predictions(spark, made_up_dir):
    original_df = current_lists(read_input(spark, made_up_dir, BRONZE_ACHIEVEMENTS))
    is_held_out = (
        crc32(col("achievement_name").cast("binary")) + col("appid") % 7
    ) % 7 == 0
    modified_df = original_df.withColumn(
        "percentage", when(is_held_out, 100.0).otherwise(col("percentage"))
    )
    assert_same_rows(
        *(
            fit_completion(df).predictions.drop("percentage")
            for df in (modified_df, original_df)
        )
    )


@pytest.mark.parametrize(
    ("fit", "labels", "estimate"),
    [
        (fit_silver_chance, BRONZE_ACHIEVEMENTS, "score"),
        (fit_player_counts, BRONZE_PLAYER_COUNTS, "estimated_count"),
    ],
)
def test_held_out_games_do_not_leak_into_predictions(
    spark, made_up_dir, fit, labels, estimate
):
    catalog_df, labels_df = (
        read_input(spark, made_up_dir, table) for table in (BRONZE_CATALOG, labels)
    )
    predictions = [
        fit(catalog_df, df).predictions.select("appid", estimate)
        for df in (labels_df.where("appid % 7 != 0"), labels_df)
    ]
    assert_same_rows(*predictions)


@pytest.mark.parametrize("model", MODELS)
def test_model_handles_empty_training_set(spark, empty_dir, tmp_path, model):
    held_out_names = [
        name for name in map(str, range(200)) if zlib.crc32(name.encode()) % 7 == 0
    ]
    tables = {
        BRONZE_CATALOG: [make_catalog_row(7, None, at())],
        BRONZE_ACHIEVEMENTS: make_achievement_rows(
            7, dict.fromkeys(held_out_names, 50.0)
        ),
    }
    predictions = [
        row[-1] for row in model(spark, write_tables(tmp_path, tables)).collect()
    ]
    assert predictions and all(0 <= prediction <= 100 for prediction in predictions)
    assert model(spark, empty_dir).collect() == []
