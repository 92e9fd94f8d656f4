"""Near-duplicate documents by circulant MinHash.

All signature coordinates come from two permutations of a fixed domain: the first
scatters the shingles, the second ranks them, and coordinate k ranks them after a circular
shift by k. Bands of coordinates form buckets; links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.llm.tables import (broadcast_if_small, connected_components, in_blocks, read_table,
                                  stored, without)
from castellan.llm.words import mix64, shingle_sets, text_slices

WORDS_PER_SHINGLE = 5
SIMILARITY_PERCENT = 75
BANDS = 32
ROWS_PER_BAND = 4
DOMAIN = 1 << 22
# So many random documents of a bucket meet those that nothing connects to them yet.
ANCHORS = 3
BLOCK = 1024
# Bytes of text hashed at once; hashing takes many times as much memory.
SLICE = 1 << 19
# Shingles compared at once.
STRETCH = 1 << 20


def _shifted_ranks() -> np.ndarray:
    """Row p holds the ranks of place p under all circular shifts of the second permutation."""
    ranks = np.arange(DOMAIN + BANDS * ROWS_PER_BAND, dtype=np.uint32)
    np.random.Generator(np.random.PCG64(7)).shuffle(ranks[:DOMAIN])
    ranks[DOMAIN:] = ranks[:BANDS * ROWS_PER_BAND]
    return np.lib.stride_tricks.sliding_window_view(ranks, BANDS * ROWS_PER_BAND)


def _signature(shingles: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The shingles' smallest rank under each circular shift."""
    # Taking hash bits after a bijective mix is the first permutation.
    places = (mix64(shingles) >> np.uint64(42)).astype(np.int64)
    low = windows[places[:4096]].min(axis=0)
    for i in range(4096, len(places), 4096):
        low = np.minimum(low, windows[places[i:i + 4096]].min(axis=0))
    return low


def _band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of coordinates."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS_PER_BAND).T:
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64))
    return keys


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    windows = _shifted_ranks()
    for batch in batches:
        sizes, digests, bands = [], [], []
        for _, data, offsets in text_slices(batch.column(1), SLICE):
            for shingles in shingle_sets(data, offsets, WORDS_PER_SHINGLE):
                sizes.append(len(shingles))
                if len(shingles):
                    again = mix64(shingles ^ np.uint64(0x5851F42D4C957F2D))
                    digests.append(np.array([shingles.sum(), again.sum()], dtype=np.uint64).tobytes())
                    bands.append(_band_keys(_signature(shingles, windows)).view(np.int64))
                else:
                    digests.append(None)
                    bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1), SLICE):
            sets = shingle_sets(data, offsets, WORDS_PER_SHINGLE)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary()),
                 pa.array([len(s) for s in sets], pa.int64())], ["doc_id", "shingles", "size"])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared, union = [], []
        for x, y in zip(batch.column(2), batch.column(3)):
            x = np.frombuffer(x.as_buffer(), dtype=np.uint64)
            y = np.frombuffer(y.as_buffer(), dtype=np.uint64)
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            shared.append(int((both[1:] == both[:-1]).sum()))
            union.append(len(both) - shared[-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(shared, pa.int64()), pa.array(union, pa.int64())],
            ["a", "b", "shared", "total"])


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, shared, total): sizes of the intersection and union of both shingle sets."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
            .mapInArrow(_overlaps, "a long, b long, shared long, total long"))


def _linked(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Which of the other sets are similar enough to this one; all are sorted and not empty."""
    sizes = np.array([len(x) for x in others])
    joined = np.concatenate(others)
    places = np.minimum(np.searchsorted(one, joined), len(one) - 1)
    shared = np.add.reduceat((one[places] == joined).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * shared >= SIMILARITY_PERCENT * (sizes + len(one) - shared)


def _sweep(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the documents of each bucket as far as their sets allow.

    Pairs whose sizes allow a link are compared in full. Two documents that a link of the
    bucket already connects aren't compared again, so a bucket of n documents gives fewer than n links.
    """
    rows = rows.sort_values(["bucket", "pair"], kind="stable")
    bucket, pair, part, ids, sizes, component = (
        rows[c].to_numpy() for c in ("bucket", "pair", "part", "doc_id", "size", "component"))
    sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
    cuts = np.flatnonzero((bucket[1:] != bucket[:-1]) | (pair[1:] != pair[:-1])) + 1
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
        across = part[a:b].min() != part[a:b].max()   # two parts of a large bucket
        joined = component[a:b].copy()
        for i in range(a, b - 1):
            j = slice(i + 1, b)
            fits = (joined[i + 1 - a:] != joined[i - a]) & (
                100 * np.minimum(sizes[j], sizes[i]) >= SIMILARITY_PERCENT * np.maximum(sizes[j], sizes[i]))
            if across:
                fits &= part[j] != part[i]
            near = i + 1 + np.flatnonzero(fits)
            for some in np.array_split(near, 1 + int(sizes[near].sum()) // STRETCH) if len(near) else ():
                if len(some):
                    some = some[_linked(sets[i], [sets[k] for k in some])]
                    reached, first = np.unique(joined[some - a], return_index=True)
                    fresh = some[first[reached != joined[i - a]]]
                    left.append(np.full(len(fresh), ids[i]))
                    right.append(ids[fresh])
                    joined[np.isin(joined, reached)] = joined[i - a]
    left, right = np.concatenate(left), np.concatenate(right)
    return pd.DataFrame({"a": np.minimum(left, right), "b": np.maximum(left, right)}).drop_duplicates()


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that connect what is connected within the buckets, without listing all pairs.

    First every bucket compares its smallest document with the others, then a few random ones
    with those that no link connects to them yet; that joins up large groups. In what is
    left, all unconnected documents of a bucket meet in bounded parts, and only links leave them.
    """
    def confirmed(pairs: DataFrame) -> DataFrame:
        found = _compare(pairs.distinct(), sets)
        return stored(found.where(f"100 * shared >= {SIMILARITY_PERCENT} * total").select("a", "b"),
                      "minhash-links")

    def unconnected(members: DataFrame, links: DataFrame) -> DataFrame:
        """Members of the buckets that hold more than one component."""
        parts = broadcast_if_small(stored(connected_components(links), "minhash-parts"))
        members = (members.select("bucket", "doc_id")
                   .join(parts, F.col("doc_id") == F.col("node"), "left")
                   .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")))
        apart = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                               F.max("component").alias("high"))
                 .where("low < high").select("bucket", "n"))
        return stored(members.join(apart, "bucket"), "minhash-apart")

    first = members.groupBy("bucket").agg(F.min("doc_id").alias("a"))
    links = confirmed(members.join(first, "bucket").where("doc_id <> a").select("a", F.col("doc_id").alias("b")))
    members = unconnected(members, links).where("n > 2")
    anchors = (members.where(F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / ANCHORS)) == 0)
               .select("bucket", F.col("doc_id").alias("anchor"), F.col("component").alias("other")))
    met = members.join(anchors, "bucket").where("component <> other")
    links = links.unionByName(confirmed(met.select(F.least("doc_id", "anchor").alias("a"),
                                                   F.greatest("doc_id", "anchor").alias("b"))))
    members = unconnected(members, links).drop("n").join(sets.select("doc_id", "size"), "doc_id")
    swept = (in_blocks(members, "bucket", "doc_id", BLOCK, 8 * F.col("size")).drop("size").join(sets, "doc_id")
             .groupBy("lot").applyInPandas(_sweep, "a long, b long"))
    return links.unionByName(stored(swept, "minhash-links"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked when their sets of five-word shingles overlap by at least three
    quarters of their union; component_id is the smallest doc_id reachable by links and kept
    marks it. A text of fewer than five words is one shingle; a null, empty or blank text
    has none and is linked with nothing, and so is a row without a doc_id. Rows that repeat a
    doc_id are one document. Only doc_id and text are read, other columns never matter. An
    empty table gives an empty result.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(
        _sign, "doc_id long, n_shingles long, digest binary, bands array<long>"), "minhash-signed")
    # Equal sets meet once: the smallest document stands for all of them.
    known = signed.where("digest is not null and doc_id is not null")
    classes = known.groupBy("digest").agg(F.min("doc_id").alias("head"))
    heads = stored(known.select("doc_id", "digest").join(classes, "digest").where("doc_id <> head")
                   .groupBy("doc_id").agg(F.min("head").alias("head")), "minhash-heads")
    copies = broadcast_if_small(heads)
    members = (known.join(copies, "doc_id", "left_anti")
               .select("doc_id", F.explode("bands").alias("bucket")))
    # Stored first, so that the join can split a bucket that holds many documents.
    crowded = stored(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"),
                     "minhash-crowded")
    members = stored(members.join(crowded, "bucket"), "minhash-members")
    wanted = broadcast_if_small(stored(members.select("doc_id").distinct(), "minhash-wanted"))
    sets = stored(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
                  .mapInArrow(_sets, "doc_id long, shingles binary, size long"), "minhash-sets")
    parts = connected_components(_links(members, sets))
    head = F.coalesce("head", "doc_id")
    return (signed.select("doc_id", "n_shingles").join(copies, "doc_id", "left")
            .withColumn("node", head).join(broadcast_if_small(parts), "node", "left")
            .withColumn("component_id", F.coalesce("component", "node"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder."""
    return near_duplicates(read_table(spark, folder, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns."""
    return without(docs, stored(near_duplicates(docs).where("not kept").select("doc_id"), "minhash-dropped"))
