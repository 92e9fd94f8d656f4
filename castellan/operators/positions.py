"""Exact global positions in a sort order, without funnelling rows into one task.

A window with ``ORDER BY`` and no ``PARTITION BY`` plans as a single partition.
Instead the rows are range-partitioned on the full sort key (Spark samples the
boundaries, so a heavy value is split across partitions as long as the key has a
tie-breaker), sorted within each partition and numbered locally. The partitioned
rows are checkpointed so that every later step sees exactly the same partitions;
the per-partition totals (one number per partition) become prefix offsets.

The same machinery yields dense codes, ranks with ties and exact interpolated percentiles.
Tiles and splits need no positions of all rows: see :mod:`castellan.operators.selection`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castellan.session import checkpoint_dir, written

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _num_parts(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions") or 200)


def _offsets_column(part: Column, totals: dict[int, int]) -> tuple[Column, int]:
    """Literal array of exclusive prefix sums, indexed by partition number."""
    size = (max(totals) + 1) if totals else 1
    offsets, running = [], 0
    for index in range(size):
        offsets.append(running)
        running += totals.get(index, 0)
    array = F.array(*[F.lit(o).cast("bigint") for o in offsets])
    return F.element_at(array, (part + 1).cast("int")), running


def ordered_positions(df: DataFrame, order: Sequence[Column], *, weight: str | None = None,
                      pos_col: str = "_pos", partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add ``pos_col``: the total weight of the rows strictly before each row.

    ``order`` must be a total order (end it with a unique key) when ``weight`` is
    None; each row then gets its 0-based row number. With ``weight`` the rows must be
    distinct in the order and the result is a running sum of that column.
    Returns the frame and the total weight.
    """
    checkpoint_dir(df.sparkSession)
    n_parts = _num_parts(df, partitions)
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    if weight is None:
        tagged = ranged.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
        part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
        totals = {int(r[0]): int(r[1]) for r in
                  tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1))).collect()}
        offset, total = _offsets_column(part, totals)
        out = tagged.withColumn(pos_col, offset + (F.col("_rid").bitwiseAND(F.lit(_LOCAL_MASK))))
        return out.drop("_rid"), total
    tagged = ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    totals = {int(r[0]): int(r[1] or 0) for r in
              tagged.groupBy("_part").agg(F.sum(weight)).collect()}
    offset, total = _offsets_column(F.col("_part"), totals)
    running = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = tagged.withColumn(pos_col, offset + F.sum(weight).over(running) - F.col(weight))
    return out.drop("_part"), total


def rank_by(df: DataFrame, metric: str, descending: bool = True, nulls_first: bool = True,
            rank_col: str = "rnk", partitions: int | None = None) -> DataFrame:
    """``RANK() OVER (ORDER BY metric)`` for every row, computed at scale.

    The rank depends on the metric value only: 1 plus the number of rows ordered
    strictly before it. Rows are first reduced to a histogram of distinct values
    (partial aggregation absorbs heavy values), the histogram gets running counts,
    and the ranks are joined back; adaptive execution broadcasts the histogram when
    it is small and splits skewed join partitions when it is not.
    """
    col = F.col(metric)
    if descending:
        sort = col.desc_nulls_first() if nulls_first else col.desc_nulls_last()
    else:
        sort = col.asc_nulls_first() if nulls_first else col.asc_nulls_last()
    # Read for the histogram and for the join, so whatever made the rows runs once.
    df = written(df, "ranked-rows")
    hist = df.groupBy(metric).agg(F.count(F.lit(1)).alias("_w"))
    hist, _ = ordered_positions(hist, [sort], weight="_w", partitions=partitions)
    ranks = hist.select(F.col(metric).alias("_m"), (F.col("_pos") + 1).cast("bigint").alias(rank_col))
    joined = df.join(ranks, df[metric].eqNullSafe(ranks["_m"]), "inner")
    return joined.drop("_m")


def dense_codes(df: DataFrame, value: str, code_col: str, nulls_code_last: bool = True,
                partitions: int | None = None) -> DataFrame:
    """Code each row's ``value`` by its place among the distinct non-NULL values,
    ascending from 0 without gaps; NULL takes the code after the largest."""
    distinct = df.select(value).where(F.col(value).isNotNull()).distinct()
    coded, n_distinct = ordered_positions(distinct, [F.col(value).asc()], partitions=partitions)
    coded = coded.select(F.col(value).alias("_v"), F.col("_pos").cast("bigint").alias(code_col))
    joined = df.join(coded, df[value] == coded["_v"], "left").drop("_v")
    if nulls_code_last:
        joined = joined.withColumn(code_col, F.coalesce(F.col(code_col), F.lit(n_distinct).cast("bigint")))
    return joined


def exact_percentiles(df: DataFrame, columns: Sequence[str], ps: Sequence[float],
                      partitions: int | None = None) -> DataFrame:
    """Exact, linearly interpolated percentiles of several numeric columns.

    For the n non-NULL values of a column sorted as x0..x(n-1), percentile p sits at
    position p (n - 1). Values are reduced to a histogram per column, positioned with
    running counts in one range pass for all columns, and only the (at most two)
    histogram entries around each position are read back.

    Returns ``column_name, p, value`` with NULL value when a column has no values.
    """
    spark = df.sparkSession
    long = None
    for name in columns:
        part = df.select(F.lit(name).alias("column_name"), F.col(name).cast("double").alias("value"))
        long = part if long is None else long.unionByName(part)
    hist = (long.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_w")))
    hist, _ = ordered_positions(hist, [F.col("column_name").asc(), F.col("value").asc()],
                                weight="_w", partitions=partitions)
    counts = {r[0]: int(r[1]) for r in hist.groupBy("column_name").agg(F.sum("_w")).collect()}
    starts, running = {}, 0
    for name in sorted(counts):
        starts[name] = running
        running += counts[name]
    targets = []
    for name in columns:
        n = counts.get(name, 0)
        for p in ps:
            if not 0.0 <= p <= 1.0:
                raise ValueError("percentiles must lie in [0, 1]")
            if n == 0:
                continue
            exact = p * (n - 1)
            lo = int(exact // 1)
            hi = min(lo + 1, n - 1) if exact > lo else lo
            targets.append((name, float(p), starts[name] + lo, starts[name] + hi, exact - lo))
    wanted = spark.createDataFrame(
        [(c, float(p)) for c in columns for p in ps], "column_name string, p double")
    if not targets:
        return wanted.withColumn("value", F.lit(None).cast("double"))
    target_df = F.broadcast(spark.createDataFrame(
        targets, "column_name string, p double, lo long, hi long, frac double"))
    end = F.col("_pos") + F.col("_w")
    hits = hist.join(target_df, "column_name").where(
        ((F.col("lo") >= F.col("_pos")) & (F.col("lo") < end))
        | ((F.col("hi") >= F.col("_pos")) & (F.col("hi") < end)))
    lo_hit = (F.col("lo") >= F.col("_pos")) & (F.col("lo") < end)
    hi_hit = (F.col("hi") >= F.col("_pos")) & (F.col("hi") < end)
    values = hits.groupBy("column_name", "p").agg(
        F.max(F.when(lo_hit, F.col("value"))).alias("_lo"),
        F.max(F.when(hi_hit, F.col("value"))).alias("_hi"),
        F.first("frac").alias("_frac"))
    values = values.select("column_name", "p",
                           (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias("value"))
    return wanted.join(values, ["column_name", "p"], "left")
