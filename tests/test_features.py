import pytest
from pyspark.sql import functions as F

from castellan.functions import features as fx
from castellan.plans.features import measurements as m
from castellan.plans.features import sql_statements as sql

from conftest import assert_same_rows, data_dir, duck

CASES = [
    (m.measurement_staging_view, sql.MEASUREMENT_STAGING_SQL),
    (m.log_positive, sql.LOG_POSITIVE_SQL),
    (m.bin_uniform, sql.UNIFORM_BINS_SQL),
    (m.bin_quantile, sql.QUANTILE_BINS_SQL),
    (m.transform_by_source_relation, sql.SETOSA_RELATIVE_SQL),
    (m.scale_robust, sql.ROBUST_SCALED_SQL),
    (m.scale_max_abs, sql.MAX_ABS_SCALED_SQL),
    (m.scale_min_max, sql.MIN_MAX_SCALED_SQL),
    (m.binarize_percentile, sql.MEDIAN_BINARIZED_SQL),
    (m.binarize_threshold, sql.THRESHOLD_BINARIZED_SQL),
    (m.scale_standard, sql.STANDARDIZED_SQL),
    (m.interact_all_pairs, sql.PAIR_INTERACTIONS_SQL),
    (m.encode_label, sql.SPECIES_LABEL_CODES_SQL),
    (m.encode_one_hot, sql.SPECIES_ONE_HOT_SQL),
    (m.distinct_species, sql.DISTINCT_SPECIES_SQL),
    (m.column_summary_stats, sql.COLUMN_SUMMARY_SQL),
    (m.species_summary_stats, sql.SPECIES_SUMMARY_SQL),
    (m.feature_table_build, sql.FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, statement):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder, statement))


def _column(spark, values):
    rows = [(i, None if v is None else float(v), "x") for i, v in enumerate(values)]
    return {"measurements": spark.createDataFrame(
        [(i, v, v, v, v, s) for i, v, s in rows],
        "measurement_id long, sepal_length double, sepal_width double, petal_length double, "
        "petal_width double, species string")}


def _first(df, column):
    return [r[column] for r in df.orderBy("measurement_id").collect()]


def test_five_row_column(spark):
    world = _column(spark, [1, 2, 3, 10, None])
    r = lambda v: None if v is None else round(v, 6)
    assert [r(v) for v in _first(m.log_positive(spark, world), "sepal_length_logged")] == \
        [0.0, 0.693147, 1.098612, 2.302585, None]
    assert _first(m.bin_quantile(spark, world, k=2), "sepal_length_quantile_bin") == [1, 1, 1, 2, 2]
    assert _first(m.bin_uniform(spark, world), "sepal_length_uniform_bin") == [1, 1, 2, 6, None]
    assert [r(v) for v in _first(m.scale_robust(spark, world), "sepal_length_robust_scaled")] == \
        [-0.5, -0.166667, 0.166667, 2.5, None]
    assert [r(v) for v in _first(m.scale_max_abs(spark, world), "sepal_length_max_absolute_scaled")] == \
        [0.1, 0.2, 0.3, 1.0, None]
    assert [r(v) for v in _first(m.scale_min_max(spark, world), "sepal_length_max_min_max_scaled")] == \
        [0.0, 0.111111, 0.222222, 1.0, None]
    assert _first(m.binarize_percentile(spark, world), "sepal_length_binarized") == [0, 0, 1, 1, 0]
    assert _first(m.binarize_threshold(spark, world, cutoff=2), "sepal_length_binarized") == [0, 1, 1, 1, 0]
    assert [r(v) for v in _first(m.scale_standard(spark, world), "sepal_length_standardized")] == \
        [-0.734847, -0.489898, -0.244949, 1.469694, None]


def test_constant_and_zero_columns(spark):
    world = _column(spark, [2, 2, 2])
    assert _first(m.bin_uniform(spark, world), "sepal_length_uniform_bin") == [None] * 3
    assert _first(m.scale_robust(spark, world), "sepal_length_robust_scaled") == [None] * 3
    assert _first(m.scale_min_max(spark, world), "sepal_length_max_min_max_scaled") == [None] * 3
    assert _first(m.scale_standard(spark, world), "sepal_length_standardized") == [None] * 3
    zeros = _column(spark, [0, 0])
    assert _first(m.log_positive(spark, zeros), "sepal_length_logged") == [None, None]
    assert _first(m.scale_max_abs(spark, zeros), "sepal_length_max_absolute_scaled") == [None, None]
    one = _column(spark, [4])
    assert _first(m.scale_standard(spark, one), "sepal_length_standardized") == [None]


def test_fewer_rows_than_bins_and_empty(spark):
    world = _column(spark, [5, 1, 3])
    assert _first(m.bin_quantile(spark, world, k=5), "sepal_length_quantile_bin") == [3, 1, 2]
    empty = _column(spark, [])
    table = m.feature_table_build(spark, empty)
    assert table.count() == 0
    assert table.columns[:5] == ["measurement_id", *m.MEASUREMENTS]


def test_categories(spark):
    frame = spark.createDataFrame([(1, "A y"), (2, "b-x"), (3, None), (4, "it's.ok")],
                                  "id long, c string")
    levels = m.class_levels(frame, "c")
    assert levels == ["A y", "b-x", "it's.ok"]
    out = frame.select("id", fx.label_code("c", levels).alias("code"), *fx.one_hot("c", levels, "c"))
    rows = {r["id"]: r.asDict() for r in out.collect()}
    assert rows[1]["code"] == 0 and rows[2]["code"] == 1 and rows[3]["code"] == 3
    assert (rows[1]["c_a_y"], rows[1]["c_b_x"]) == (1, 0)
    assert (rows[3]["c_a_y"], rows[3]["c_b_x"], rows[3]["c_it's.ok"]) == (0, 0, 0)
    with pytest.raises(ValueError):
        fx.one_hot("c", ["a-b", "a b"], "c")


def test_feature_table_columns(spark):
    table = m.feature_table_build(spark, data_dir("sf0.01"))
    features = m.feature_columns()
    assert len(features) == 48
    assert table.columns[1:49] == features
    assert table.columns[49:51] == ["species", "species_label_encoded"]
    assert all(c.startswith("species_") for c in table.columns[51:])


def test_any_number_of_species(spark):
    frame = spark.range(1001).selectExpr(
        "id AS measurement_id", "1.0D AS sepal_length", "2.0D AS sepal_width", "3.0D AS petal_length",
        "4.0D AS petal_width", "format_string('s%04d', id) AS species")
    source = {"measurements": frame}
    codes = {r.measurement_id: r.species_label_encoded for r in m.encode_label(spark, source).collect()}
    assert codes == {i: i for i in range(1001)}
    assert len(m.encode_one_hot(spark, source).columns) == 1002


def test_statistics_of_a_reference_group(spark):
    rows = [(1, 1.0, None, 5.0, 0.0, "a"), (2, 3.0, None, 5.0, 1.0, "a"), (3, 9.0, 2.0, 5.0, None, "b"), (4, None, 1.0, 7.0, 2.0, None)]
    world = {"measurements": spark.createDataFrame(
        rows, "measurement_id long, sepal_length double, sepal_width double, petal_length double, petal_width double, "
              "species string")}
    got = {r["measurement_id"]: r for r in m.transform_by_source_relation(spark, world, "species = 'a'").collect()}
    assert [got[i]["sepal_length_robust_scaled"] for i in (1, 2, 3, 4)] == [-1.0, 1.0, 7.0, None]
    assert [got[i]["sepal_length_binarized"] for i in (1, 2, 3, 4)] == [0, 1, 1, 0]
    # The group has no sepal widths, and its petal lengths don't vary.
    assert {(r["sepal_width_robust_scaled"], r["sepal_width_binarized"]) for r in got.values()} == {(None, 0)}
    assert {r["petal_length_robust_scaled"] for r in got.values()} == {None}
    assert [got[i]["species_a"] for i in (1, 2, 3, 4)] == [1, 1, 0, 0] and "species_b" not in got[1]
    more = world["measurements"].unionByName(world["measurements"].where("species = 'b'").withColumn("measurement_id", F.lit(9)))
    again = {r["measurement_id"]: r for r in m.transform_by_source_relation(spark, {"measurements": more}, "species = 'a'").collect()}
    assert {i: again[i] for i in got} == got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_relation_as_source_and_target(spark, scale):
    folder = data_dir(scale)
    whole = m.transform_by_source_relation(spark, folder, "true")
    parts = (m.scale_robust(spark, folder).join(m.binarize_percentile(spark, folder), "measurement_id")
             .join(m.encode_one_hot(spark, folder), "measurement_id"))
    assert whole.columns == parts.columns
    assert sorted(whole.collect(), key=str) == sorted(parts.collect(), key=str)
