"""Feature transforms as column expressions.

Each function takes the input column and already-fitted statistics (plain Python
numbers, which Spark embeds as literals) and returns a ``Column``. Keeping them as
expressions means a whole feature table is one projection inside generated code,
with no Python in the row path. A zero spread or a missing statistic yields NULL
rather than an error, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _num(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _safe_ratio(numerator: Column, denominator: float | None) -> Column:
    if denominator is None or denominator == 0:
        return F.lit(None).cast("double")
    return numerator / F.lit(float(denominator))


def log_positive(c) -> Column:
    """ln(x) when x > 0, else NULL."""
    x = _num(c)
    return F.when(x > 0, F.log(x)).cast("double")


def uniform_bin(c, lo: float | None, hi: float | None, k: int) -> Column:
    """Equal-width bins 1..k between lo and hi; x >= hi gets k + 1, x < lo gets 0.

    NULL when x is NULL or the range is empty (lo = hi, or no values).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    x = _num(c)
    if lo is None or hi is None or lo == hi:
        return F.lit(None).cast("int")
    width = float(hi) - float(lo)
    inside = F.floor(F.lit(float(k)) * (x - F.lit(float(lo))) / F.lit(width)) + 1
    return (F.when(x >= F.lit(float(hi)), F.lit(k + 1)).when(x < F.lit(float(lo)), F.lit(0))
            .otherwise(inside).cast("int"))


def robust_scale(c, q1: float | None, median: float | None, q3: float | None) -> Column:
    """(x - median) / (Q3 - Q1); NULL when the quartiles are equal."""
    if q1 is None or q3 is None or median is None:
        return F.lit(None).cast("double")
    return _safe_ratio(_num(c) - F.lit(float(median)), float(q3) - float(q1))


def max_abs_scale(c, lo: float | None, hi: float | None) -> Column:
    """x / max(|min|, |max|); NULL for an all-zero column."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    return _safe_ratio(_num(c), max(abs(float(lo)), abs(float(hi))))


def min_max_scale(c, lo: float | None, hi: float | None,
                  new_min: float = 0.0, new_max: float = 1.0) -> Column:
    """(x - min) / (max - min) * (new_max - new_min) + new_min; NULL for a constant column."""
    if lo is None or hi is None or lo == hi:
        return F.lit(None).cast("double")
    unit = (_num(c) - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return unit * F.lit(float(new_max) - float(new_min)) + F.lit(float(new_min))


def binarize(c, cutoff: float | None) -> Column:
    """1 when x >= cutoff, else 0; NULL input (or no cutoff) gives 0."""
    if cutoff is None:
        return F.lit(0).cast("int")
    return F.when(_num(c) >= F.lit(float(cutoff)), 1).otherwise(0).cast("int")


def standardize(c, mean: float | None, stddev: float | None) -> Column:
    """(x - mean) / sample standard deviation; NULL for zero or undefined deviation."""
    if mean is None:
        return F.lit(None).cast("double")
    return _safe_ratio(_num(c) - F.lit(float(mean)), stddev)


def interact(a, b, interaction: str = "multiplicative") -> Column:
    """a * b (multiplicative) or a + b (additive)."""
    if interaction == "multiplicative":
        return _num(a) * _num(b)
    if interaction == "additive":
        return _num(a) + _num(b)
    raise ValueError(f"unknown interaction {interaction!r}")


def category_slug(value: str) -> str:
    """Column-name suffix of a category value: '-' and ' ' become '_', then lower case."""
    return value.replace("-", "_").replace(" ", "_").lower()


def label_code(c, levels: list[str]) -> Column:
    """Code of each value by its place in ``levels`` (ascending); NULL gets len(levels)."""
    x = F.col(c) if isinstance(c, str) else c
    if not levels:
        return F.when(x.isNull(), F.lit(0)).cast("bigint")
    mapping = F.create_map(*[item for i, v in enumerate(levels) for item in (F.lit(v), F.lit(i))])
    return F.when(x.isNull(), F.lit(len(levels))).otherwise(mapping[x]).cast("bigint")


def one_hot(c, levels: list[str], prefix: str) -> list[Column]:
    """One 0/1 column per level, named ``<prefix>_<slug>``; NULL rows are all 0.

    Raises when two levels give the same column name.
    """
    x = F.col(c) if isinstance(c, str) else c
    names: dict[str, str] = {}
    out = []
    for value in levels:
        name = f"{prefix}_{category_slug(value)}"
        if name in names:
            raise ValueError(f"levels {names[name]!r} and {value!r} both map to column {name!r}")
        names[name] = value
        out.append(F.when(x == F.lit(value), 1).otherwise(0).cast("int").alias(name))
    return out
