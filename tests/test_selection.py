"""Places and tiles of global orders against a plain sort and the built-in ntile."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from castellan.operators import selection


def table(spark, values):
    rows = [(7 * i - 900, v) for i, v in enumerate(values)]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, "id long, v double").repartition(4)


CASES = {
    "ties": [random.Random(1).choice([1.5, 1.5, 1.5, 2.5, None]) for _ in range(900)],
    "spread": [random.Random(i).gauss(0, 1) * 10 ** (i % 30) for i in range(900)],
    "odd": [math.nan, math.inf, -math.inf, 0.0, -0.0, None, 1.7e308, -1.7e308, 5e-324, 1e-323] * 40,
    "fewer than tiles": [3.0, None, 1.0],
    "none": [],
}


@pytest.mark.parametrize("few_rows", [0, 20, 10_000])
@pytest.mark.parametrize("name", CASES)
def test_tiles_equal_ntile(spark, name, few_rows):
    df = table(spark, CASES[name])
    key = [*selection.nulls_last(F.col("v")), F.col("id")]
    ours = df.select("id", selection.tiles(df, {"v": key}, 7, few_rows)["v"].alias("tile"))
    order = Window.orderBy(F.asc_nulls_last("v"), "id")
    assert sorted(ours.collect()) == sorted(df.select("id", F.ntile(7).over(order)).collect())


def test_rows_outside_take_the_tile_before_them(spark):
    given, others = table(spark, CASES["ties"]), table(spark, [0.0, 1.5, 2.0, 2.5, 9.0, None, math.nan] * 9)
    others = others.withColumn("id", F.col("id") * 3 + 1)
    tile = selection.tiles(given, {"v": [*selection.nulls_last(F.col("v")), F.col("id")]}, 5, 10)["v"]
    def place(row):
        return (row["v"] is None, math.isnan(row["v"] or 0), 0 if row["v"] is None or math.isnan(row["v"]) else row["v"], row["id"])
    inside = sorted((place(r), r["tile"]) for r in given.select("*", tile.alias("tile")).collect())
    for row in others.select("*", tile.alias("tile")).collect():
        assert row["tile"] == max([t for key, t in inside if key < place(row)], default=1)


def test_large_whole_numbers(spark):
    """Neighbours that are the same as floating-point numbers stay apart."""
    values = [2 ** 62 + i for i in range(300)] + [-2 ** 63, 2 ** 63 - 1]
    df = spark.createDataFrame([(v,) for v in values], "id long")
    places = [0, 1, 150, 300, 301]
    assert selection.keys_at(df, {"id": [F.col("id")]}, lambda n: places, 0)["id"] == [
        (sorted(values)[p],) for p in places]


def test_conditions_stay_short(spark):
    """Each wanted place adds one comparison of whole keys; conditions on every part of them ran many times slower."""
    df = table(spark, CASES["spread"])
    tile = selection.tiles(df, {"v": [*selection.nulls_last(F.col("v")), F.col("id")]}, 5)["v"]
    plan = df.select(tile)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("isnan(") <= 16
