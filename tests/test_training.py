import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from castellan.plans.features import measurements as mf
from castellan.plans.training import database, forest, jobs

from conftest import data_dir


def _planted(spark, n=150, seed=7):
    """Three classes told apart by petal_length alone; the other measurements are noise."""
    rng = random.Random(seed)
    classes = ["setosa", "versicolor", "virginica"]
    rows = []
    for i in range(n):
        c = i % 3
        rows.append((1000 + i, round(rng.uniform(4, 8), 1), round(rng.uniform(2, 4.5), 1),
                     round(1 + 2.5 * c + rng.uniform(0, 1.0), 1), round(rng.uniform(0.1, 2.5), 1), classes[c]))
    return {"measurements": spark.createDataFrame(
        rows, "measurement_id long, sepal_length double, sepal_width double, petal_length double, "
              "petal_width double, species string")}


@pytest.fixture(scope="module")
def planted_run(spark):
    table = mf.build_feature_table(_planted(spark)["measurements"])
    return forest.train(table, run_timestamp=datetime(2024, 1, 1, 1, 0))


def test_split_is_exact_and_stable(spark):
    frame = spark.range(0, 1001).select(F.col("id").alias("measurement_id"))
    a = forest.split(frame, 0.3, 42)
    b = forest.split(frame.repartition(13), 0.3, 42)
    test_a = {r[0] for r in a.where("is_test").collect()}
    test_b = {r[0] for r in b.where("is_test").collect()}
    assert len(test_a) == 301 and test_a == test_b
    assert a.count() == 1001
    assert {r[0] for r in forest.split(frame, 0.3, 7).where("is_test").collect()} != test_a


def test_assemble_leaves_out_label_columns_and_null_rows(spark):
    world = _planted(spark, n=30)
    broken = world["measurements"].withColumn(
        "sepal_width", F.when(F.col("measurement_id") == 1000, F.lit(None)).otherwise(F.col("sepal_width")))
    table = mf.build_feature_table(broken)
    assembled, dropped = forest.assemble(table)
    assert dropped == 1 and assembled.count() == 29
    assert len(assembled.first()["features"]) == 48
    with pytest.raises(ValueError):
        forest.assemble(table, mf.feature_columns() + ["species_setosa"])


def test_complete_rows_are_found_by_plain_conditions(spark):
    """A function run over an array of all features isn't compiled and took most of the time of reading them."""
    assembled, _ = forest.assemble(mf.build_feature_table(_planted(spark, n=30)["measurements"]))
    assert "lambda" not in assembled._jdf.queryExecution().optimizedPlan().toString()


def test_planted_signal(planted_run):
    run = planted_run
    assert (run.n_rows, run.n_test) == (150, 45)
    assert len(run.full.features) == 48
    assert not any(f.startswith("species") for f in run.full.features)
    assert abs(sum(run.full.importances) - 1.0) < 1e-6 and min(run.full.importances) >= 0
    assert "petal_length" in run.top[0]
    assert run.full.test_accuracy > 0.6 and run.top5.test_accuracy > 0.6
    assert len(run.top) == 5 and len(run.top5.features) == 5


def test_history_appends_once_with_growing_ids(spark, planted_run, scratch):
    first_m, first_i = forest.record_run(spark, planted_run, scratch)
    second_m, second_i = forest.record_run(spark, planted_run, scratch)
    assert first_m.count() == 2 and first_i.count() == 48
    metrics = spark.read.parquet(f"{scratch}/model_metrics")
    importances = spark.read.parquet(f"{scratch}/feature_importance")
    assert metrics.count() == 4 and importances.count() == 96
    assert metrics.select("id").distinct().count() == 4
    assert min(r.id for r in second_m.collect()) > max(r.id for r in first_m.collect())
    assert {r.model_type for r in first_m.collect()} == {"full_model", "top5_features_model"}
    assert all(r.feature == r.feature.lower() for r in first_i.collect())


def test_job_steps_share_one_run(spark):
    world = _planted(spark, n=60)
    summary = jobs.training_summary(spark, world).first()
    top = [r.feature for r in jobs.select_top_features(spark, world).orderBy("rnk").collect()]
    assert summary.top_features == top
    full = jobs.forest_full_model(spark, world).first()
    assert full.model_type == "full_model" and full.features_count == 48
    assert summary.full_model_accuracy == full.test_accuracy


def _plain_bins(values, given, k=5):
    """Bins of ``given`` (value, id) by a search among the sorted training rows."""
    order = sorted(values, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    size, more = divmod(len(order), k)
    bins = [b + 1 for b in range(k) for _ in range(size + (b < more))]
    before = [b for (v, i), b in zip(order, bins)
              if (v is None, v or 0, i) <= (given[0] is None, given[0] or 0, given[1])]
    return before[-1] if before else 1


def test_features_fitted_on_training_rows(spark):
    world = _planted(spark, n=150)
    frame = world["measurements"].withColumn(
        "sepal_width", F.when(F.col("measurement_id") % 11 != 0, F.round("sepal_width")))
    world = {"measurements": frame}
    table = jobs.feature_table_fit_on_train(spark, world)
    whole = mf.build_feature_table(frame)
    assert table.columns == ["measurement_id", "is_test", *whole.columns[1:]]
    rows = table.collect()
    split = dict(jobs.train_test_split(spark, world).collect())
    assert {r.measurement_id: r.is_test for r in rows} == {r[0]: split.get(r[0]) for r in frame.collect()}
    assert len(split) < len(rows)
    training = [r for r in rows if r.is_test is False]
    for c in mf.MEASUREMENTS:
        own = [(r[c], r.measurement_id) for r in training]
        low, high = min(v for v, _ in own), max(v for v, _ in own)
        for r in rows:
            assert r[f"{c}_quantile_bin"] == _plain_bins(own, (r[c], r.measurement_id))
            expected = None if r[c] is None else 6 if r[c] >= high else 0 if r[c] < low else int(5 * (r[c] - low) / (high - low)) + 1
            assert r[f"{c}_uniform_bin"] == expected
            if r[c] is not None:
                assert abs(r[f"{c}_max_min_max_scaled"] - (r[c] - low) / (high - low)) < 1e-12
    same = [c for c in whole.columns if c.endswith(("_logged", "_interaction")) or c.startswith("species")]
    assert sorted(table.select("measurement_id", *same).collect(), key=str) == sorted(
        whole.select("measurement_id", *same).collect(), key=str)


def test_folds_cover_every_row_once(spark):
    frame = spark.range(0, 1003).select(F.col("id").alias("measurement_id"))
    folds = [dict(map(tuple, f.select("measurement_id", forest.fold_of(f)).collect())) for f in (frame, frame.repartition(7))]
    assert folds[0] == folds[1] and len(folds[0]) == 1003
    sizes = [list(folds[0].values()).count(fold) for fold in range(1, 6)]
    assert sizes == [201, 201, 201, 200, 200]


def test_every_fold_is_tested_with_both_models(spark):
    assembled, _ = forest.assemble(mf.build_feature_table(_planted(spark, n=91)["measurements"]))
    found = forest.cross_validate(assembled, forest.ForestSettings(num_trees=10), k=3)
    assert [(fold, trained, tested, report.model_type) for fold, trained, tested, report in found] == [
        (fold, 91 - size, size, model) for fold, size in ((1, 31), (2, 30), (3, 30))
        for model in ("full_model", "top5_features_model")]
    assert all(report.test_accuracy >= 0.8 for *_, report in found)
    with pytest.raises(ValueError):
        forest.cross_validate(assembled.limit(2), k=3)


def test_saved_model_scores_labelled_and_other_rows(spark, scratch):
    frame = _planted(spark, n=150)["measurements"]
    named = frame.withColumn("species", F.when(F.col("measurement_id") % 10 == 0, None)
                             .when(F.col("species") == "setosa", "Setosa ").otherwise(F.col("species")))
    named = named.withColumn("petal_width", F.when(F.col("measurement_id") != 1003, F.col("petal_width")))
    scored = jobs.score_measurements(spark, {"measurements": named}, f"{scratch}/model").collect()
    assert len(scored) == 149
    assert {r.predicted_species for r in scored} == {"Setosa ", "versicolor", "virginica"}
    known = [r for r in scored if r.species is not None]
    assert sum(r.species == r.predicted_species for r in known) >= 0.9 * len(known)
    assert len(scored) - len(known) == 15
    # Loaded once more, the model says the same.
    assembled, _ = forest.assemble(mf.build_feature_table(named), keep=("species",))
    again = forest.predict_species(assembled, f"{scratch}/model").collect()
    assert sorted(again, key=str) == sorted(scored, key=str)


def test_results_by_name(spark, scratch):
    path = f"{scratch}/measurements.parquet"
    _planted(spark, n=60)["measurements"].write.parquet(path)
    spark.sql("CREATE SCHEMA lab_results")
    spark.range(3).write.saveAsTable("lab_results.other")
    first = [tuple(r) for r in database.model_results_to_database(spark, scratch, "lab_results").collect()]
    assert first == [("measurement_staging", "view", 60), ("measurement_features", "table", 60),
                     ("model_metrics", "table", 2), ("feature_importance", "table", 48)]
    history = spark.table("lab_results.model_metrics").collect()
    second = database.model_results_to_database(spark, scratch, "lab_results").collect()
    assert [r.row_count for r in second] == [60, 60, 4, 96]
    ids = [r.id for r in spark.table("lab_results.feature_importance").collect()]
    assert sorted(ids) == list(range(1, 97))
    assert set(history) < set(spark.table("lab_results.model_metrics").collect())
    assert spark.table("lab_results.other").count() == 3


def test_job_writes_features_and_histories(spark, scratch):
    world = _planted(spark, n=60)
    summary = jobs.features_to_model(spark, world, scratch).first()
    assert len(summary.top_features) == 5
    counts = {name: spark.read.parquet(f"{scratch}/{name}").count()
              for name in ("feature_table", "model_metrics", "feature_importance")}
    assert counts == {"feature_table": 60, "model_metrics": 2, "feature_importance": 48}


def test_given_measurements_are_told_apart(spark):
    """Both models reach their least accuracy on the given table, and beat the most common class."""
    run = jobs.training_run(spark, data_dir("sf0.01"))
    assert run.full.test_accuracy >= 0.85 and run.top5.test_accuracy >= 0.8
