"""The measurement feature pipeline: staging view, fitted statistics, the individual
transform blocks and the wide feature table.

Statistics are fitted once per run and reach the driver as a handful of numbers:
one aggregate pass gives count, min, max, mean and sample deviation of every
measurement; one distributed positions pass gives the exact quartiles and the
binarize cutoffs of all columns together; the category levels are a bounded list.
Equal-count bins need the rows at their borders only, found by counting. Transforms are then
column expressions in a single projection, which applies to any other relation as well: statistics
can come from a reference group or from the training rows alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.functions import features as fx
from castellan.operators import positions, selection
from castellan.sources.tables import tables

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
ROW_ID = "measurement_id"
LABEL = "species"
STAGING_VIEW = "stg_measurements"


@dataclass
class FittedStats:
    """Statistics of each measurement over the fit relation."""
    count: dict = field(default_factory=dict)
    minimum: dict = field(default_factory=dict)
    maximum: dict = field(default_factory=dict)
    mean: dict = field(default_factory=dict)
    stddev: dict = field(default_factory=dict)
    percentiles: dict = field(default_factory=dict)  # (column, p) -> value
    levels: list = field(default_factory=list)


def measurements(spark: SparkSession, source) -> DataFrame:
    return tables(spark, source).measurements


def measurement_staging_view(spark: SparkSession, source, view: str = STAGING_VIEW) -> DataFrame:
    """Publish the five measurement columns (and the row id) as a view, unchanged."""
    src = measurements(spark, source).select(ROW_ID, *MEASUREMENTS, LABEL)
    src.createOrReplaceTempView(view)
    return spark.table(view)


def fit_statistics(df: DataFrame, columns=MEASUREMENTS, percentiles=(0.25, 0.5, 0.75),
                   label: str | None = LABEL) -> FittedStats:
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{c}"), F.min(x).alias(f"lo_{c}"), F.max(x).alias(f"hi_{c}"),
                 F.avg(x).alias(f"mean_{c}"), F.stddev_samp(x).alias(f"sd_{c}")]
    row = df.agg(*aggs).first()
    stats = FittedStats()
    for c in columns:
        stats.count[c] = row[f"n_{c}"]
        stats.minimum[c] = row[f"lo_{c}"]
        stats.maximum[c] = row[f"hi_{c}"]
        stats.mean[c] = row[f"mean_{c}"]
        stats.stddev[c] = row[f"sd_{c}"]
    if percentiles:
        for r in positions.exact_percentiles(df, list(columns), sorted(set(percentiles))).collect():
            stats.percentiles[(r["column_name"], round(r["p"], 12))] = r["value"]
    if label:
        stats.levels = class_levels(df, label)
    return stats


def class_levels(df: DataFrame, label: str = LABEL) -> list[str]:
    """Distinct non-NULL class values in ascending code-point order: one column each in the
    indicator tables, so they are part of the schema."""
    values = df.select(label).where(F.col(label).isNotNull()).distinct().collect()
    return sorted(r[0] for r in values)


def _pct(stats: FittedStats, c: str, p: float):
    return stats.percentiles.get((c, round(p, 12)))


# ---------------------------------------------------------------- transform blocks

def log_columns(columns=MEASUREMENTS):
    return [fx.log_positive(c).alias(f"{c}_logged") for c in columns]


def uniform_bin_columns(stats: FittedStats, k: int = 5, columns=MEASUREMENTS):
    return [fx.uniform_bin(c, stats.minimum[c], stats.maximum[c], k).alias(f"{c}_uniform_bin")
            for c in columns]


def robust_columns(stats: FittedStats, columns=MEASUREMENTS):
    return [fx.robust_scale(c, _pct(stats, c, 0.25), _pct(stats, c, 0.5), _pct(stats, c, 0.75))
            .alias(f"{c}_robust_scaled") for c in columns]


def max_abs_columns(stats: FittedStats, columns=MEASUREMENTS):
    return [fx.max_abs_scale(c, stats.minimum[c], stats.maximum[c]).alias(f"{c}_max_absolute_scaled")
            for c in columns]


def min_max_columns(stats: FittedStats, new_min=0.0, new_max=1.0, columns=MEASUREMENTS):
    return [fx.min_max_scale(c, stats.minimum[c], stats.maximum[c], new_min, new_max)
            .alias(f"{c}_max_min_max_scaled") for c in columns]


def binarize_percentile_columns(stats: FittedStats, cutoff: float = 0.5, columns=MEASUREMENTS):
    return [fx.binarize(c, _pct(stats, c, cutoff)).alias(f"{c}_binarized") for c in columns]


def binarize_threshold_columns(cutoff: float = 0.5, columns=MEASUREMENTS):
    return [fx.binarize(c, cutoff).alias(f"{c}_binarized") for c in columns]


def standard_columns(stats: FittedStats, columns=MEASUREMENTS):
    return [fx.standardize(c, stats.mean[c], stats.stddev[c]).alias(f"{c}_standardized")
            for c in columns]


def interaction_columns(columns=MEASUREMENTS):
    out = []
    for a, b in combinations(columns, 2):
        out.append(fx.interact(a, b, "multiplicative").alias(f"{a}_x_{b}_interaction"))
        out.append(fx.interact(a, b, "additive").alias(f"{a}_plus_{b}_interaction"))
    return out


def quantile_bin_columns(df: DataFrame, k: int = 5, columns=MEASUREMENTS, row_id: str = ROW_ID):
    """``<v>_quantile_bin`` per column: ntile(k) over all rows of ``df``, ordered by v (NULL last) then
    row id. A row of another relation takes the bin of the last row of ``df`` before it, or 1."""
    orders = {c: [*selection.nulls_last(F.col(c)), F.col(row_id)] for c in columns}
    return [tile.alias(f"{c}_quantile_bin") for c, tile in selection.tiles(df, orders, k).items()]


# ---------------------------------------------------------------- queries

def _keyed(df, cols):
    return df.select(ROW_ID, *cols)


def log_positive(spark: SparkSession, source) -> DataFrame:
    """Natural log of each measurement where positive, else NULL."""
    return _keyed(measurements(spark, source), log_columns())


def bin_uniform(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """Equal-width bins between each measurement's min and max; the max gets k + 1."""
    df = measurements(spark, source)
    return _keyed(df, uniform_bin_columns(fit_statistics(df, percentiles=(), label=None), k))


def bin_quantile(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """Equal-count bins 1..k per measurement, splitting rows rather than values."""
    df = measurements(spark, source)
    return _keyed(df, quantile_bin_columns(df, k))


def scale_robust(spark: SparkSession, source) -> DataFrame:
    """Centre on the median and divide by the interquartile range."""
    df = measurements(spark, source)
    return _keyed(df, robust_columns(fit_statistics(df, label=None)))


def scale_max_abs(spark: SparkSession, source) -> DataFrame:
    """Divide by the larger magnitude of the column's min and max."""
    df = measurements(spark, source)
    return _keyed(df, max_abs_columns(fit_statistics(df, percentiles=(), label=None)))


def scale_min_max(spark: SparkSession, source, new_min: float = 0.0, new_max: float = 1.0) -> DataFrame:
    """Rescale linearly from the observed range to [new_min, new_max]."""
    df = measurements(spark, source)
    return _keyed(df, min_max_columns(fit_statistics(df, percentiles=(), label=None), new_min, new_max))


def binarize_percentile(spark: SparkSession, source, cutoff: float = 0.5) -> DataFrame:
    """1 where the value is at or above the column's exact ``cutoff`` percentile."""
    df = measurements(spark, source)
    return _keyed(df, binarize_percentile_columns(fit_statistics(df, percentiles=(cutoff,), label=None), cutoff))


def binarize_threshold(spark: SparkSession, source, cutoff: float = 0.5) -> DataFrame:
    """1 where the value is at or above a fixed cutoff."""
    return _keyed(measurements(spark, source), binarize_threshold_columns(cutoff))


def scale_standard(spark: SparkSession, source) -> DataFrame:
    """Standardize by mean and sample standard deviation."""
    df = measurements(spark, source)
    return _keyed(df, standard_columns(fit_statistics(df, percentiles=(), label=None)))


def interact_all_pairs(spark: SparkSession, source) -> DataFrame:
    """Products and sums of every ordered pair of measurements."""
    return _keyed(measurements(spark, source), interaction_columns())


def encode_label(spark: SparkSession, source) -> DataFrame:
    """Species coded by ascending value order; NULL takes the code after the largest."""
    df = measurements(spark, source)
    return df.select(ROW_ID, LABEL, fx.label_code(LABEL, class_levels(df)).alias("species_label_encoded"))


def encode_one_hot(spark: SparkSession, source) -> DataFrame:
    """One 0/1 column per distinct species value; NULL rows are all 0."""
    df = measurements(spark, source)
    return df.select(ROW_ID, *fx.one_hot(LABEL, class_levels(df), LABEL))


def transform_by_source_relation(spark: SparkSession, source, reference: str = "species = 'setosa'") -> DataFrame:
    """Scale, binarize and encode all measurements with the statistics of a reference group.

    Median, quartiles, cutoffs and the set of species come from the rows that meet the condition ``reference``
    only. A species that the group lacks has no indicator column, and a measurement of which the group has
    no value gives NULL when scaled and 0 when binarized.
    """
    df = measurements(spark, source)
    return transformed(df, fit_statistics(df.where(reference)))


def transformed(target: DataFrame, stats: FittedStats) -> DataFrame:
    """Robust scaling, median flags and species indicators of ``target`` by statistics of any relation."""
    return _keyed(target, [*robust_columns(stats), *binarize_percentile_columns(stats),
                           *fx.one_hot(LABEL, stats.levels, LABEL)])


def distinct_species(spark: SparkSession, source) -> DataFrame:
    """Species values present, with their row counts, ascending (NULL last)."""
    df = measurements(spark, source)
    return (df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col(LABEL).asc_nulls_last()))


def _stat_columns(c):
    x = F.col(c).cast("double")
    return [F.count(x).alias(f"n_{c}"), F.min(x).alias(f"lo_{c}"), F.max(x).alias(f"hi_{c}"),
            F.avg(x).alias(f"mean_{c}"), F.stddev_samp(x).alias(f"sd_{c}")]


def _stats_rows(columns):
    return F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("non_null"),
                 F.col(f"lo_{c}").alias("min_value"), F.col(f"hi_{c}").alias("max_value"),
                 F.col(f"mean_{c}").alias("mean_value"), F.col(f"sd_{c}").alias("stddev_value"))
        for c in columns])).alias("s")


def column_summary_stats(spark: SparkSession, source) -> DataFrame:
    """Count, min, max, mean and sample deviation of each measurement column."""
    df = measurements(spark, source)
    one = df.agg(*[a for c in MEASUREMENTS for a in _stat_columns(c)])
    return one.select(_stats_rows(MEASUREMENTS)).select("s.*")


def species_summary_stats(spark: SparkSession, source) -> DataFrame:
    """The same statistics per species (exact text, NULL its own group) and column."""
    df = measurements(spark, source)
    grouped = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"),
                                    *[a for c in MEASUREMENTS for a in _stat_columns(c)])
    return grouped.select(LABEL, "rows", _stats_rows(MEASUREMENTS)).select(
        LABEL, "s.column_name", "rows", "s.non_null", "s.min_value", "s.max_value",
        "s.mean_value", "s.stddev_value")


def feature_columns(columns=MEASUREMENTS) -> list[str]:
    """Names of the 48 features, in table order."""
    names = list(columns)
    names += [f"{c}_{kind}" for c in columns for kind in ("quantile_bin", "uniform_bin")]
    names += [f"{c}_{kind}" for c in columns
              for kind in ("robust_scaled", "max_absolute_scaled", "max_min_max_scaled")]
    names += [f"{c}_logged" for c in columns]
    names += [f"{c}_binarized" for c in columns]
    names += [f"{c}_standardized" for c in columns]
    for a, b in combinations(columns, 2):
        names += [f"{a}_x_{b}_interaction", f"{a}_plus_{b}_interaction"]
    return names


def build_feature_table(df: DataFrame, fitted_on: DataFrame | None = None, k: int = 5, cutoff: float = 0.5,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """The wide feature table of ``df``: row id, 48 features, the class, its code and one indicator per class.

    Statistics and bins are those of ``fitted_on``, by default ``df`` itself; codes and indicators
    always cover the classes of ``df``. Columns named in ``keep`` follow the row id.
    """
    relation = df if fitted_on is None else fitted_on
    stats = fit_statistics(relation, percentiles=sorted({0.25, 0.5, 0.75, cutoff}), label=None)
    stats.levels = class_levels(df)
    uniform = uniform_bin_columns(stats, k)
    projected = [F.col(ROW_ID), *[F.col(c) for c in (*keep, *MEASUREMENTS)]]
    for bins in zip(quantile_bin_columns(relation, k), uniform):
        projected += bins
    for scaled in zip(robust_columns(stats), max_abs_columns(stats), min_max_columns(stats)):
        projected += scaled
    projected += log_columns()
    projected += binarize_percentile_columns(stats, cutoff)
    projected += standard_columns(stats)
    projected += interaction_columns()
    projected += [F.col(LABEL), fx.label_code(LABEL, stats.levels).alias("species_label_encoded")]
    projected += fx.one_hot(LABEL, stats.levels, LABEL)
    return df.select(*projected)


def feature_table_build(spark: SparkSession, source, output_path: str | None = None,
                        k: int = 5) -> DataFrame:
    """Publish the staging view, build the feature table from it and, when
    ``output_path`` is given, rebuild the stored table there in full."""
    staged = measurement_staging_view(spark, source)
    table = build_feature_table(staged, k=k)
    if output_path is None:
        return table
    table.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)
