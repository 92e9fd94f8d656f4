"""Scratch tables, size-checked broadcasts and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.session import scratch_dir

# A side is broadcast only when it is counted to hold at most this much.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 << 20
ROWS_PER_LOT = 20_000
BYTES_PER_LOT = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame below the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when the stored frame has at most ``rows`` rows and few bytes in them.

    Beyond that the frame is returned as it is and the join shuffles both sides.
    """
    wide = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    n, size = df.limit(rows + 1).agg(F.count("*"), F.sum(sum(wide, F.lit(0)).cast("long"))).first()
    return F.broadcast(df) if n <= rows and (size or 0) <= BROADCAST_BYTES else df


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id isn't in ``dropped``, a stored table of one column.

    Rows without a doc_id stay. Other columns may have any names.
    """
    return docs.join(broadcast_if_small(dropped.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    ``links`` has two long columns ``a`` and ``b``. Every round points all neighbours of
    a node at the smallest of them (first the larger ones, then the smaller ones) until
    nothing changes, so a chain of n links takes about log(n) rounds. Nodes
    without links are not returned.
    """
    def normal(pairs: DataFrame) -> DataFrame:
        return (pairs.where("a <> b")
                .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def settled(edges: DataFrame) -> bool:
        """Every node has one link, and none is both a target and a source."""
        roles = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            edges.select(F.col("b").alias("a"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        return (roles.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                .where("up > 1 or (up > 0 and down > 0)").isEmpty())

    edges = stored(normal(links), "links")
    while not settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        wide = normal(both.where("b > a").join(low, "a").select(F.col("b").alias("a"),
                                                                F.col("low").alias("b"))
                      .unionByName(low.select("a", F.col("low").alias("b"))))
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(normal(wide.join(low, "a").select("b", "low").toDF("a", "b")
                              .unionByName(low.toDF("a", "b"))), "links")
    return (edges.toDF("node", "component")
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())


def in_blocks(members: DataFrame, key: str, unit: str, block: int, size: Column | None = None) -> DataFrame:
    """Spread the groups of (key, unit) so that all pairs of a group can meet in bounded parts.

    A group of more than ``block`` units is cut into parts by hash; each row is repeated
    for every pair of parts that its own belongs to. Groups of one unit are left out. Adds
    ``part``, ``pair`` and ``lot``: rows of equal key and pair share a lot, and lots
    hold about ``ROWS_PER_LOT`` rows each, or fewer when ``size``, the bytes that a row will
    bring along, adds up to more than ``BYTES_PER_LOT``.
    """
    crowd = (members.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
             .select(key, F.ceil(F.col("n") / block).cast("int").alias("parts")))
    met = (members.join(crowd, key)
           .withColumn("part", F.pmod(F.xxhash64(unit), "parts").cast("int"))
           .withColumn("pair", F.explode(F.transform(
               F.sequence(F.lit(0), F.col("parts") - 1),
               lambda x: F.least(x, "part") * F.col("parts") + F.greatest(x, "part"))))
           .drop("parts"))
    met = stored(met, "blocks")
    rows, total = met.agg(F.count("*"), F.sum(F.lit(0) if size is None else size)).first()
    lots = 1 + max(rows // ROWS_PER_LOT, (total or 0) // BYTES_PER_LOT)
    return met.withColumn("lot", F.pmod(F.xxhash64(key, "pair"), F.lit(lots)))
