import numpy as np
import pytest
from pyspark.sql import functions as F

from castellan.plans.training import trees
from castellan.plans.training.forest import ForestSettings


@pytest.fixture(scope="module")
def chequered(spark):
    """Labels that follow from two features together, in squares; a third feature is noise."""
    cell = lambda x: F.floor(F.col(x) * 4)
    rows = (spark.range(4000).select(F.rand(1).alias("x"), F.rand(2).alias("y"), F.rand(3).alias("z"))
            .select(F.array("x", "y", "z").alias("features"),
                    ((cell("x") + cell("y")) % 3).cast("double").alias("label"), (F.rand(4) < 0.25).alias("is_test")))
    return trees.binned_rows(rows, 3, 32)


def test_large_nodes_are_split_by_counts(chequered):
    """A task that may hold few rows gets few, and the forest learns as much."""
    settings = ForestSettings(num_trees=12)
    whole, parted = trees.fit(chequered, settings), trees.fit(chequered, settings, rows_per_task=300)
    for forest in (whole, parted):
        found = trees.accuracies(chequered, forest)
        assert found[False] > 0.98 and found[True] > 0.85
        assert forest.importances[2] < 0.25 and abs(forest.importances.sum() - 1) < 1e-9
    again = trees.fit(trees.BinnedRows(chequered.groups.repartition(5), chequered.cuts, chequered.classes), settings)
    assert all((a == b).all() for one, other in zip(whole.trees, again.trees) for a, b in zip(one, other))


def test_every_copy_is_drawn_for_itself():
    ids = np.arange(40_000)
    for copies in (1, 5, 150):
        found = trees.drawn(ids, np.full(len(ids), copies), 3, 42)
        assert abs(found.mean() / copies - 1) < 0.03 and abs(found.var() / copies - 1) < 0.05
    assert abs(np.corrcoef(trees.drawn(ids, ids * 0 + 1, 3, 42), trees.drawn(ids, ids * 0 + 1, 4, 42))[0, 1]) < 0.03


def test_saved_forest_is_the_same(spark, chequered, scratch):
    forest = trees.fit(chequered, ForestSettings(num_trees=3), [0, 1])
    forest.save(spark, f"{scratch}/forest")
    bins = np.random.default_rng(5).integers(0, 32, (500, 3)).astype(np.uint8)
    assert (trees.Forest.load(spark, f"{scratch}/forest").predict(bins) == forest.predict(bins)).all()
    assert forest.importances[2] == 0


def test_rows_alike_in_the_used_features_are_sent_once():
    """A forest on few features doesn't tell rows apart that differ in the others only."""
    bins = np.random.default_rng(1).integers(0, 3, (5000, 2)).astype(np.uint8)
    weight, label = np.arange(5000) % 4 + 1, bins[:, 0].astype(np.int32)
    own, total, labels = trees._combined(bins, weight, label)
    assert len(own) == 9 and total.sum() == weight.sum() and (labels == own[:, 0]).all()
    assert all(t == weight[(bins == b).all(axis=1)].sum() for b, t in zip(own, total))


def test_trees_are_the_same_with_and_without_sorting(monkeypatch):
    """Rows of few nodes are counted in a full table, which must give what sorting them gives."""
    rng = np.random.default_rng(2)
    bins = rng.integers(0, 32, (3000, 6)).astype(np.uint8)
    label, weight = (bins[:, 0] // 9 + rng.integers(0, 2, 3000)).astype(np.int64), rng.integers(1, 5, 3000)
    grown = []
    for places in (0, 4, 10 ** 6):
        monkeypatch.setattr(trees, "CELLS_PER_ROW", places)
        grown.append(trees.grow(bins, label, weight, np.arange(6), 3, 5, 30, np.random.default_rng(3)))
    assert all((a == b).all() for other in grown[1:] for a, b in zip(grown[0], other))
