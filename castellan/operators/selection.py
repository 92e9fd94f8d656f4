"""Rows at given places of a global order, found without sorting the table.

Each round counts the rows in narrow ranges of the order and goes on only within the ranges that hold a
wanted place. The counts are combined before the shuffle, so a value shared by most rows costs no more
than any other. Once few rows are left, they are fetched and sorted. The table is read a handful of times;
nothing of its size is shuffled, sorted or stored.

Tiles of equal size and exact splits follow from a few such rows: whether another row comes before or after
them is a plain expression on its own columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ranges counted per round and wanted place, and rows that may be fetched at the end.
_RANGES = 1024
FEW_ROWS = 100_000


class Stretch(NamedTuple):
    """Rows of one order whose first key parts are ``same``. No key part is below ``low`` or above ``high``."""

    name: str
    same: tuple
    low: tuple
    high: tuple
    rows: int


def nulls_last(value: Column) -> list[Column]:
    """Key parts that order a number as Spark does ascending, infinities and NaN included, with NULL last."""
    x = value.cast("double")
    kind = (F.when(x.isNull(), 4).when(F.isnan(x), 3).when(x == math.inf, 2).when(x == -math.inf, 0).otherwise(1))
    return [kind, F.when(kind == 1, x).otherwise(0.0)]


def at_or_after(parts: Sequence[Column], key: Sequence) -> Column:
    """Whether a row with these key parts comes at or after ``key``.

    The parts are compared as one value: spelled out part by part, a handful of keys already makes
    an expression that runs many times slower.
    """
    kinds = ["bigint" if isinstance(value, int) else "double" for value in key]
    return (F.struct(*[part.cast(kind).alias(f"part{i}") for i, (part, kind) in enumerate(zip(parts, kinds))])
            >= F.struct(*[F.lit(value).cast(kind).alias(f"part{i}") for i, (value, kind) in enumerate(zip(key, kinds))]))


def _range_of(part: Column, low, high) -> Column:
    """Number of the range that a value between low and high falls in; never falls as the value rises."""
    start, end = float(low), float(high)
    if start == end:
        return (part - low).cast("int")
    half = 0.5 if math.isinf(end - start) else 1.0
    return F.floor((part.cast("double") * half - start * half) / (end * half - start * half) * _RANGES).cast("int")


def keys_at(df: DataFrame, orders: Mapping[str, Sequence[Column]],
            places: Callable[[int], Sequence[int]], few_rows: int = FEW_ROWS) -> dict[str, list[tuple]]:
    """For every named order the keys of the rows at ``places(number of rows)``, counted from 0.

    An order is a list of whole or floating-point key parts without NULLs, the same number and types for all names. Rows of
    equal keys are taken as equal; end the keys with an id to tell them apart.
    """
    width = len(next(iter(orders.values())))
    bounds = [f(f"part{i}").alias(f"{f.__name__}{i}") for i in range(width) for f in (F.min, F.max)]

    def counted(rows: DataFrame, *by: str) -> list:
        return rows.groupBy(*by).agg(F.count("*").alias("rows"), *bounds).collect()

    # Each key is compared as one value. Conditions on its single parts grow with the places looked for, and
    # soon run many times slower than the rest.
    names, parts = list(orders), [F.col(f"key.part{i}").alias(f"part{i}") for i in range(width)]
    keys = df.select(F.explode(F.array(*[
        F.struct(F.lit(order).alias("order"), *(p.alias(f"part{i}") for i, p in enumerate(orders[name])))
        for order, name in enumerate(names)])).alias("key"))
    key_type = keys.schema["key"].dataType

    def narrowed(name: str, row) -> Stretch:
        low, high = (tuple(row[f"{end}{i}"] for i in range(width)) for end in ("min", "max"))
        return Stretch(name, tuple(a for a, _ in takewhile(lambda ends: ends[0] == ends[1], zip(low, high))), low, high, row["rows"])

    results, open_places = {name: {} for name in orders}, {}
    wanted = dict.fromkeys(orders, ())
    for row in counted(keys.select("key.order", *parts), "order"):
        name = names[row["order"]]
        wanted[name] = places(row["rows"])
        open_places[narrowed(name, row)] = [(place, place) for place in wanted[name]]

    def marked(mark: Callable[[int, Stretch], Column]) -> DataFrame:
        """The keys with the mark of the open stretch that they lie in, NULL outside of them."""
        cases = F
        for number, stretch in enumerate(open_places):
            low, high = (F.struct(*map(F.lit, (names.index(stretch.name), *end))).cast(key_type)
                         for end in (stretch.low, stretch.high))
            cases = cases.when(F.col("key").between(low, high), mark(number, stretch))
        return keys.select(cases.alias("mark"), *parts)

    while True:
        for stretch in [s for s, own in open_places.items() if len(s.same) == width or not own]:
            for place, _ in open_places.pop(stretch):
                results[stretch.name][place] = stretch.same
        if not open_places:
            break
        if sum(stretch.rows for stretch in open_places) <= few_rows:
            left = {number: [] for number in range(len(open_places))}
            for number, *key in marked(lambda number, _: F.lit(number)).where("mark is not null").collect():
                left[number].append(tuple(key))
            for number, (stretch, own) in enumerate(open_places.items()):
                left[number].sort()
                for place, rest in own:
                    results[stretch.name][place] = left[number][rest]
            break
        # Marks of different stretches lie far enough apart for all their ranges.
        step = 4 * _RANGES
        rows = marked(lambda number, s: number * step + _range_of(
            F.col(f"key.part{len(s.same)}"), s.low[len(s.same)], s.high[len(s.same)]))
        stretches, following = list(open_places.items()), {}
        passed = [0] * len(stretches)
        for row in sorted((r for r in counted(rows, "mark") if r["mark"] is not None), key=lambda r: r["mark"]):
            number = row["mark"] // step
            stretch, own = stretches[number]
            inside = [(place, rest - passed[number]) for place, rest in own
                      if passed[number] <= rest < passed[number] + row["rows"]]
            passed[number] += row["rows"]
            if inside:
                following[narrowed(stretch.name, row)] = inside
        open_places = following
    return {name: [found[place] for place in wanted[name]] for name, found in results.items()}


def tile_starts(n: int, k: int) -> list[int]:
    """First places of k tiles over n rows: sizes differ by one at most, larger ones first."""
    size, more = divmod(n, k)
    return [i * size + min(i, more) for i in range(min(k, n))]


def tiles(df: DataFrame, orders: Mapping[str, Sequence[Column]], k: int,
          few_rows: int = FEW_ROWS) -> dict[str, Column]:
    """Per order an expression for the tile 1..k of a row, as ``ntile(k)`` over ``df`` gives it.

    For rows outside of ``df`` it gives the tile of the last row of ``df`` before them, or 1 if there is none.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    starts = keys_at(df, orders, lambda n: tile_starts(n, k), few_rows)
    return {name: reduce(lambda a, b: a + b, [F.when(at_or_after(parts, key), 1).otherwise(0)
                                              for key in starts[name][1:]], F.lit(1)).cast("int")
            for name, parts in orders.items()}
