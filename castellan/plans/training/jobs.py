"""Training jobs over the measurements table.

``features_to_model`` is the scheduled end-to-end job. The other functions expose
its steps one by one. Those after the split train anew unless they are given the
``TrainingRun`` to report on.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.plans.features import measurements as mf
from castellan.plans.training import forest
from castellan.session import scratch_dir, written

_LOG = logging.getLogger(__name__)


def _feature_table(spark: SparkSession, source) -> DataFrame:
    # Few bytes become many features, so all cores share the rows whatever the number of files.
    staged = mf.measurement_staging_view(spark, source)
    return mf.build_feature_table(staged.repartition(spark.sparkContext.defaultParallelism))


def _stored_feature_table(spark: SparkSession, source) -> DataFrame:
    """The feature table for jobs that read it several times."""
    return written(_feature_table(spark, source), "feature-table")


def training_run(spark: SparkSession, source, run_timestamp: datetime | None = None) -> forest.TrainingRun:
    """Build the features of ``source`` and train both forests on them."""
    return forest.train(_stored_feature_table(spark, source), run_timestamp=run_timestamp)


def assemble_features(spark: SparkSession, source) -> DataFrame:
    """measurement_id, label and the 48 features as ARRAY<DOUBLE>; rows with a NULL
    feature are left out and their number is logged."""
    assembled, dropped = forest.assemble(_feature_table(spark, source))
    _LOG.warning("%d rows with a NULL feature left out", dropped)
    return assembled


def train_test_split(spark: SparkSession, source, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """measurement_id and is_test, with exactly ceil(test_size n) test rows."""
    assembled, _ = forest.assemble(_feature_table(spark, source))
    return forest.split(assembled, test_size, seed)


def feature_table_fit_on_train(spark: SparkSession, source, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """The feature table with statistics and bins of the training rows only, so that test rows leak nothing.

    ``is_test`` follows the split of :func:`train_test_split` and is NULL for rows that it leaves out.
    """
    return _fit_on_train(_feature_table(spark, source), test_size, seed)


def _fit_on_train(table: DataFrame, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    complete = forest.complete(mf.feature_columns())
    in_test = forest.in_test_set(table.where(complete), test_size, seed)
    rows = written(table.select(forest.ROW_ID, F.when(complete, in_test).alias("is_test"), *mf.MEASUREMENTS, mf.LABEL),
                   "split")
    return mf.build_feature_table(rows, fitted_on=rows.where(~F.col("is_test")), keep=("is_test",))


def fit_before_split_effect(spark: SparkSession, source) -> DataFrame:
    """Accuracy of the full forest with feature statistics of all rows and of training rows only."""
    names, settings, out = mf.feature_columns(), forest.ForestSettings(), []
    whole = _stored_feature_table(spark, source)
    split = forest.split(forest.assemble(whole)[0])
    # The rows of the split stay the same; only their features differ.
    for fitted_on, table in (("all_rows", whole),
                             ("training_rows", _fit_on_train(whole).where("is_test is not null").drop("is_test"))):
        values = F.array(*[F.col(f).cast("double") for f in names])
        rows = (table.select(forest.ROW_ID, F.col(forest.LABEL_CODE).cast("double").alias("label"), values.alias("features"))
                .join(split, forest.ROW_ID))
        report = forest.fit_and_score(forest.binned(rows, settings), names, None, settings, fitted_on)
        out.append((fitted_on, report.train_accuracy, report.test_accuracy))
    return spark.createDataFrame(out, "fitted_on STRING, train_accuracy DOUBLE, test_accuracy DOUBLE")


def model_cross_validation(spark: SparkSession, source, k: int = 5, seed: int = 42) -> DataFrame:
    """Test accuracy of the full and the top-five forest on each of k folds, as one split can favour either by chance."""
    assembled, dropped = forest.assemble(_stored_feature_table(spark, source))
    _LOG.warning("%d rows with a NULL feature left out", dropped)
    found = forest.cross_validate(assembled, k=k, seed=seed)
    return spark.createDataFrame(
        [(fold, report.model_type, trained, tested, report.test_accuracy) for fold, trained, tested, report in found],
        "fold INT, model_type STRING, train_rows BIGINT, test_rows BIGINT, test_accuracy DOUBLE")


def score_measurements(spark: SparkSession, source, model_dir: str | None = None) -> DataFrame:
    """Train on all labelled rows, save the model with its species names, and score every complete row with it.

    The model is written to ``model_dir``, by default a fresh folder below the checkpoint folder, and loaded
    from there for scoring. Rows with a NULL feature are left out and their number is logged.
    """
    model_dir = model_dir or f"{scratch_dir(spark, 'scoring')}/model"
    assembled, dropped = forest.assemble(_stored_feature_table(spark, source), keep=(mf.LABEL,))
    _LOG.warning("%d rows with a NULL feature left out", dropped)
    forest.fit_classifier(assembled.where(F.col(mf.LABEL).isNotNull())).save(spark, model_dir)
    return forest.predict_species(assembled, model_dir)


def _report_frame(spark: SparkSession, report: forest.ModelReport) -> DataFrame:
    return spark.createDataFrame(
        [(report.model_type, report.train_accuracy, report.test_accuracy, len(report.features))],
        "model_type STRING, train_accuracy DOUBLE, test_accuracy DOUBLE, features_count INT")


def forest_full_model(spark: SparkSession, source, run: forest.TrainingRun | None = None) -> DataFrame:
    """Train and test accuracy of the 100-tree forest on all 48 features."""
    return _report_frame(spark, (run or training_run(spark, source)).full)


def retrain_top_features(spark: SparkSession, source, run: forest.TrainingRun | None = None) -> DataFrame:
    """Train and test accuracy of the forest refitted on the five top features."""
    return _report_frame(spark, (run or training_run(spark, source)).top5)


def feature_importance(spark: SparkSession, source, run: forest.TrainingRun | None = None) -> DataFrame:
    """Impurity importance of each of the 48 features in the full forest."""
    report = (run or training_run(spark, source)).full
    return spark.createDataFrame(list(zip(report.features, report.importances)),
                                 "feature STRING, importance DOUBLE")


def select_top_features(spark: SparkSession, source, run: forest.TrainingRun | None = None) -> DataFrame:
    """The five most important features, ranked 1..5 (ties by name)."""
    top = (run or training_run(spark, source)).top
    return spark.createDataFrame([(name, i + 1) for i, name in enumerate(top)], "feature STRING, rnk INT")


def metrics_history_append(spark: SparkSession, source, history_dir: str | None = None,
                           run_timestamp: datetime | None = None,
                           run: forest.TrainingRun | None = None) -> DataFrame:
    """Append the run's two model rows to the metrics history; returns them."""
    run = run or training_run(spark, source, run_timestamp)
    history_dir = history_dir or scratch_dir(spark, "history")
    return forest.append_history(spark, f"{history_dir}/model_metrics", forest.metrics_rows(run),
                                 forest.METRICS_SCHEMA)


def importance_history_append(spark: SparkSession, source, history_dir: str | None = None,
                              run_timestamp: datetime | None = None,
                              run: forest.TrainingRun | None = None) -> DataFrame:
    """Append the full model's importances, once, to the importance history."""
    run = run or training_run(spark, source, run_timestamp)
    history_dir = history_dir or scratch_dir(spark, "history")
    return forest.append_history(spark, f"{history_dir}/feature_importance", forest.importance_rows(run),
                                 forest.IMPORTANCE_SCHEMA)


def training_summary(spark: SparkSession, source, run: forest.TrainingRun | None = None) -> DataFrame:
    """One row: the top features and both test accuracies."""
    return forest.summary_frame(spark, (run or training_run(spark, source)))


def features_to_model(spark: SparkSession, source, output_dir: str | None = None,
                      run_date: str | None = None, run_timestamp: datetime | None = None) -> DataFrame:
    """The scheduled job: publish the staging view, rebuild the feature table in full,
    train both forests on it, append the run to both histories and return the summary.

    ``run_date`` is accepted for schedulers and filters nothing: every run trains on the
    whole table. ``output_dir`` (default: a fresh folder below the checkpoint folder)
    holds ``feature_table`` and the two history tables.
    """
    output_dir = output_dir or scratch_dir(spark, "features-to-model")
    table = mf.feature_table_build(spark, source, output_path=f"{output_dir}/feature_table")
    run = forest.train(table, run_timestamp=run_timestamp)
    forest.record_run(spark, run, output_dir)
    return forest.summary_frame(spark, run)
