"""The feature and model job with its results in a schema of the session's catalog.

Where the catalog is persistent (a metastore that the session is configured with), the view and the tables
can be read by name from any later session.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.plans.features import measurements as mf
from castellan.plans.training import forest

STAGING, FEATURES, METRICS, IMPORTANCES = (
    "measurement_staging", "measurement_features", "model_metrics", "feature_importance")


def _quoted(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _append(spark: SparkSession, table: str, rows: list[tuple], schema: str) -> None:
    """Append rows to a history table, made if absent, and number them after its largest id."""
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], schema).write.format("parquet").saveAsTable(table)
    last = spark.table(table).agg(F.max("id")).first()[0] or 0
    numbered = [(last + i, *row) for i, row in enumerate(rows, start=1)]
    spark.createDataFrame(numbered, schema).write.format("parquet").mode("append").saveAsTable(table)


def results_to_schema(spark: SparkSession, relation: str, schema: str,
                      run_timestamp: datetime | None = None) -> DataFrame:
    """Run the job on a table of measurements and keep everything in ``schema``, made if absent.

    ``relation`` names the table as SQL does, for example ``lab.measurements`` or a parquet folder as
    ``parquet.`/data/measurements.parquet```. Each run replaces the staging view and the feature table, and
    appends two rows of metrics and 48 of importances to the histories. Other tables of the schema stay.

    Returns table_name, kind and row_count of the four relations. One run at a time.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quoted(schema)}")
    columns = ", ".join([mf.ROW_ID, *mf.MEASUREMENTS, mf.LABEL])
    view = _quoted(schema, STAGING)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {relation}")
    features = _quoted(schema, FEATURES)
    mf.build_feature_table(spark.table(view)).write.format("parquet").mode("overwrite").saveAsTable(features)
    run = forest.train(spark.table(features), run_timestamp=run_timestamp)
    _append(spark, _quoted(schema, METRICS), forest.metrics_rows(run), forest.METRICS_SCHEMA)
    _append(spark, _quoted(schema, IMPORTANCES), forest.importance_rows(run), forest.IMPORTANCE_SCHEMA)
    found = [(name, "view" if name == STAGING else "table", spark.table(_quoted(schema, name)).count())
             for name in (STAGING, FEATURES, METRICS, IMPORTANCES)]
    return spark.createDataFrame(found, "table_name STRING, kind STRING, row_count BIGINT")


def model_results_to_database(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """:func:`results_to_schema` for the measurements of a folder, by default into a schema of this run's own."""
    schema = schema or f"model_results_{datetime.now():%Y%m%d_%H%M%S_%f}"
    return results_to_schema(spark, f"parquet.{_quoted(folder.rstrip('/') + '/measurements.parquet')}", schema)
