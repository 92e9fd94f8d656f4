"""Typed CSV seeds: a header row, declared column types, and a failed load (not NULLs)
when a field does not parse as its type. Empty fields are NULL; text keeps its
leading and trailing spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MEASUREMENT_SEED_SCHEMA = ("sepal_length DOUBLE, sepal_width DOUBLE, petal_length DOUBLE, "
                           "petal_width DOUBLE, species STRING")


def read_typed_csv(spark: SparkSession, path: str, schema: str = MEASUREMENT_SEED_SCHEMA) -> DataFrame:
    return (spark.read.schema(schema)
            .option("header", True).option("mode", "FAILFAST").option("nullValue", "")
            .option("enforceSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def write_csv_seed(df: DataFrame, path: str) -> None:
    """Write a seed file with a header, NULL as an empty field."""
    (df.write.mode("overwrite").option("header", True).option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
