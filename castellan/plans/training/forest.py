"""Random-forest training on the measurement feature table, with importance-based
feature selection and an append-only history of every run.

Steps: assemble the 48 features (label-derived columns never enter), split with an
exact test size that does not depend on partitioning, fit a 100-tree forest on all
features, rank impurity importances, refit on the top five, and append the metrics
and importances of the run to two history tables.

Trees are grown by :mod:`castellan.plans.training.trees` on all training rows. Only split statistics and
the trees reach the driver. The rows are cut into bins and stored once for both fits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from multiprocessing.pool import ThreadPool

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.functions.features import label_code
from castellan.operators import selection
from castellan.session import written
from castellan.plans.features import measurements as mf
from castellan.plans.training import trees

ROW_ID = mf.ROW_ID
LABEL_CODE = "species_label_encoded"
TOP_N = 5
FOLDS_AT_ONCE = 5


@dataclass
class ForestSettings:
    """Forest settings: 100 trees of at most 30 levels. Splits are chosen by Gini impurity among √p features
    each, and every tree has its own bootstrap sample of all training rows."""
    num_trees: int = 100
    max_depth: int = 30
    seed: int = 42
    max_bins: int = 32


# ---------------------------------------------------------------- assembling and splitting

def complete(features: list[str]) -> Column:
    """Whether a row has all of these features. A condition on an array of them would run many times slower."""
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in features])


def assemble(feature_table: DataFrame, features: list[str] | None = None,
             keep: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """row id, label (the class code as DOUBLE), ``features`` (ARRAY<DOUBLE>, table
    order) and the columns named in ``keep``. Rows with a NULL feature are left out; their number is returned."""
    features = features or mf.feature_columns()
    leaked = [f for f in features if f == mf.LABEL or f.startswith(f"{mf.LABEL}_")]
    if leaked:
        raise ValueError(f"label-derived columns cannot be features: {leaked}")
    values = F.array(*[F.col(f).cast("double") for f in features])
    has_all = complete(features)
    dropped = feature_table.where(~has_all).count()
    return feature_table.where(has_all).select(
        ROW_ID, F.col(LABEL_CODE).cast("double").alias("label"), values.alias("features"), *keep), dropped


def in_test_set(rows: DataFrame, test_size: float = 0.3, seed: int = 42) -> Column:
    """Whether a row of ``rows`` belongs to the test set of exactly ceil(test_size * n) rows.

    Rows are ordered by a seeded hash of their id (ties by id) and the first rows of
    that order form the test set; the order is global and exact, so the split is the
    same for any partitioning or cluster size. Only the first training row is looked for.
    """
    if not 0.0 <= test_size <= 1.0:
        raise ValueError("test_size must lie in [0, 1]")
    key = [F.xxhash64(F.lit(seed), F.col(ROW_ID)), F.col(ROW_ID)]

    def first_training_row(n: int) -> list[int]:
        n_test = math.ceil(test_size * n - 1e-9)
        return [n_test] if n_test < n else []

    # The ids are read several times, and finding out which rows have all features takes longer than storing them.
    ids = written(rows.select(ROW_ID), "row-ids")
    found = selection.keys_at(ids, {"split": key}, first_training_row)["split"]
    return ~selection.at_or_after(key, found[0]) if found else F.lit(True)


def split(assembled: DataFrame, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """row id and is_test, with exactly ceil(test_size * n) test rows."""
    return assembled.select(ROW_ID, in_test_set(assembled, test_size, seed).alias("is_test"))


def fold_of(rows: DataFrame, k: int = 5, seed: int = 42) -> Column:
    """The fold 1..k of a row of ``rows``; sizes differ by one at most and follow from the row ids and the seed."""
    key = [F.xxhash64(F.lit(seed), F.lit("fold"), F.col(ROW_ID)), F.col(ROW_ID)]
    return selection.tiles(rows, {"fold": key}, k)["fold"]


# ---------------------------------------------------------------- fitting and scoring

@dataclass
class ModelReport:
    model_type: str
    train_accuracy: float
    test_accuracy: float
    features: list[str]
    importances: list[float]


def fit_classifier(labelled: DataFrame, settings: ForestSettings | None = None) -> trees.Forest:
    """A forest over ``features`` that predicts ``species``, together with the names that it predicts.

    ``labelled`` comes from :func:`assemble` with the species kept, which must not be NULL.
    """
    settings = settings or ForestSettings()
    names = mf.class_levels(labelled)
    rows = labelled.select("features", label_code(mf.LABEL, names).alias("label"), F.lit(False).alias("is_test"))
    forest = trees.fit(binned(rows, settings), settings)
    forest.names = tuple(names)
    return forest


def predict_species(assembled: DataFrame, model_dir: str) -> DataFrame:
    """row id, species and predicted_species of every row, by the model saved in ``model_dir``."""
    model = trees.Forest.load(assembled.sparkSession, model_dir)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.names[label] for label in model.predict(trees.binned(batch.column(2), model.cuts))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())],
                                             [ROW_ID, mf.LABEL, "predicted_species"])

    return assembled.select(ROW_ID, mf.LABEL, "features").mapInArrow(
        predicted, f"{ROW_ID} bigint, {mf.LABEL} string, predicted_species string")


def binned(rows: DataFrame, settings: ForestSettings) -> trees.BinnedRows:
    """Assembled rows with ``is_test``, ready for any number of fits."""
    return trees.binned_rows(rows, len(mf.feature_columns()), settings.max_bins)


def fit_and_score(rows: trees.BinnedRows, names: list[str], positions: list[int] | None,
                  settings: ForestSettings, model_type: str) -> ModelReport:
    """Fit a forest on the training rows, by the features ``names`` at ``positions`` (default: all), and score both sets."""
    model = trees.fit(rows, settings, positions)
    by_set = trees.accuracies(rows, model)
    importances = model.importances if positions is None else model.importances[positions]
    return ModelReport(model_type, by_set.get(False, float("nan")), by_set.get(True, float("nan")),
                       names, [float(v) for v in importances])


def top_features(report: ModelReport, n: int = TOP_N) -> list[str]:
    """The n most important features; ties by feature name."""
    ranked = sorted(zip(report.features, report.importances), key=lambda fi: (-fi[1], fi[0]))
    return [name for name, _ in ranked[:n]]


def fit_full_and_top(rows: DataFrame, settings: ForestSettings) -> tuple[ModelReport, ModelReport]:
    """Fit the forest on all features, and again on its most important ones."""
    names, rows = mf.feature_columns(), binned(rows, settings)
    full = fit_and_score(rows, names, None, settings, "full_model")
    chosen = top_features(full)
    return full, fit_and_score(rows, chosen, [names.index(c) for c in chosen], settings, "top5_features_model")


def cross_validate(assembled: DataFrame, settings: ForestSettings | None = None, k: int = 5,
                   seed: int = 42) -> list[tuple[int, int, int, ModelReport]]:
    """(fold, training rows, test rows, report) of both models for each fold, tested on it and trained on the others.

    Each fold's features are chosen by its own full model, so no test row has a say in them.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    settings = settings or ForestSettings(seed=seed)
    assembled = written(assembled, "assembled")
    rows = assembled.withColumn("fold", fold_of(assembled, k, seed))
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    if len(sizes) < k:
        raise ValueError(f"{sum(sizes.values())} complete rows are too few for {k} folds")

    @inheritable_thread_target(rows.sparkSession)
    def reports(fold: int) -> tuple[ModelReport, ModelReport]:
        return fit_full_and_top(rows.withColumn("is_test", F.col("fold") == fold), settings)

    # Many steps of a fit are too short for all cores, so the folds share them.
    with ThreadPool(min(k, FOLDS_AT_ONCE)) as pool:
        found = zip(sorted(sizes), pool.map(reports, sorted(sizes)))
        return [(fold, sum(sizes.values()) - sizes[fold], sizes[fold], report) for fold, both in found for report in both]


@dataclass
class TrainingRun:
    dropped_rows: int
    n_rows: int
    n_test: int
    full: ModelReport
    top: list[str]
    top5: ModelReport
    run_timestamp: datetime


def train(feature_table: DataFrame, settings: ForestSettings | None = None, test_size: float = 0.3,
          seed: int = 42, run_timestamp: datetime | None = None) -> TrainingRun:
    """Assemble, split, fit the full and the top-five forests, and score both.

    ``feature_table`` is read several times; pass a stored one if it takes long to compute.
    """
    settings = settings or ForestSettings(seed=seed)
    assembled, dropped = assemble(feature_table)
    labelled = assembled.withColumn("is_test", in_test_set(assembled, test_size, seed))
    counts = {r["is_test"]: r["count"] for r in labelled.groupBy("is_test").count().collect()}
    full, top5 = fit_full_and_top(labelled, settings)
    stamp = run_timestamp or datetime.now().replace(microsecond=0)
    return TrainingRun(dropped, sum(counts.values()), counts.get(True, 0), full, top5.features, top5, stamp)


# ---------------------------------------------------------------- run history

METRICS_SCHEMA = ("id BIGINT, model_type STRING, train_accuracy DOUBLE, test_accuracy DOUBLE, "
                  "features_count INT, run_timestamp TIMESTAMP_NTZ")
IMPORTANCE_SCHEMA = "id BIGINT, feature STRING, importance DOUBLE, run_timestamp TIMESTAMP_NTZ"


def _next_id(spark: SparkSession, path: str, schema: str) -> int:
    try:
        existing = spark.read.schema(schema).parquet(path)
        top = existing.agg(F.max("id")).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        top = None
    return (top or 0) + 1


def append_history(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> DataFrame:
    """Append rows to the history table at ``path`` (created with its schema when absent),
    numbering them after the largest existing id. One writer at a time."""
    start = _next_id(spark, path, schema)
    numbered = [(start + i, *row) for i, row in enumerate(rows)]
    frame = spark.createDataFrame(numbered, schema)
    frame.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path).where(F.col("id") >= start)


def metrics_rows(run: TrainingRun) -> list[tuple]:
    return [(r.model_type, r.train_accuracy, r.test_accuracy, len(r.features), run.run_timestamp)
            for r in (run.full, run.top5)]


def importance_rows(run: TrainingRun) -> list[tuple]:
    return [(name.lower(), value, run.run_timestamp)
            for name, value in zip(run.full.features, run.full.importances)]


def record_run(spark: SparkSession, run: TrainingRun, history_dir: str) -> tuple[DataFrame, DataFrame]:
    """Append the run's two metric rows and its importances (once) to the histories."""
    metrics = append_history(spark, f"{history_dir}/model_metrics", metrics_rows(run), METRICS_SCHEMA)
    importances = append_history(spark, f"{history_dir}/feature_importance", importance_rows(run),
                                 IMPORTANCE_SCHEMA)
    return metrics, importances


def summary_frame(spark: SparkSession, run: TrainingRun) -> DataFrame:
    return spark.createDataFrame(
        [(run.top, run.full.test_accuracy, run.top5.test_accuracy)],
        "top_features ARRAY<STRING>, full_model_accuracy DOUBLE, top5_model_accuracy DOUBLE")
