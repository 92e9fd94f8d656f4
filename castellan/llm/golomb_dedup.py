"""Exact deduplication by an exchange of Golomb-coded fingerprints.

Every input partition sends each owner of a hash range its sorted distinct fingerprints,
Golomb-coded, and gets back one bit per fingerprint: seen elsewhere or not. Only the texts
of documents marked that way are then grouped by their bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.llm.tables import broadcast_if_small, read_table, stored, without

# Keys that an owner compares at once.
OWNED_KEYS = 2_000_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """(shift, unary quotients, remainders) of the gaps between sorted distinct 64-bit numbers.

    The divisor is the power of two below the mean gap, which keeps quotients short.
    """
    if not len(values):
        return 0, b"", b""
    gaps = np.diff(values, prepend=np.uint64(0))
    shift = max(0, int(values[-1] // np.uint64(len(values))).bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(shift)).astype(np.int64) + 1) - 1
    unary = np.zeros(ends[-1] + 1, dtype=np.uint8)
    unary[ends] = 1
    bits = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - shift:]
    return shift, np.packbits(unary).tobytes(), np.packbits(bits).tobytes()


def golomb_decode(n: int, shift: int, unary: bytes, rest: bytes) -> np.ndarray:
    if not n:
        return np.zeros(0, dtype=np.uint64)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, dtype=np.uint8)))[:n]
    quotients = (np.diff(ends, prepend=-1) - 1).astype(np.uint64)
    bits = np.zeros((n, 64), dtype=np.uint8)
    bits[:, 64 - shift:] = np.unpackbits(
        np.frombuffer(rest, dtype=np.uint8), count=n * shift).reshape(n, shift)
    remainders = np.packbits(bits, axis=1).view(">u8").reshape(n).astype(np.uint64)
    return np.cumsum((quotients << np.uint64(shift)) + remainders, dtype=np.uint64)


def _send(owners: int):
    span = (1 << 64) // owners + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(1).to_numpy().view(np.uint64)
            order = np.argsort(prints, kind="stable")
            ids, prints = batch.column(0).to_numpy()[order], prints[order]
            firsts = np.flatnonzero(np.diff(prints, prepend=~prints[:1]))
            sizes = np.diff(firsts, append=len(prints))
            owner = (prints[firsts] // np.uint64(span)).astype(np.int64)
            block, rows = uuid.uuid4().hex, []
            for k in np.unique(owner):
                i, j = np.searchsorted(owner, [k, k + 1])
                end = firsts[j] if j < len(firsts) else len(prints)
                shift, unary, rest = golomb_encode(prints[firsts[i:j]] - np.uint64(int(k) * span))
                rows.append((block, int(k), int(j - i), shift, unary, rest,
                             ids[firsts[i]:end].tobytes(), sizes[i:j].astype(np.int32).tobytes()))
            if rows:
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=[
                    "block", "owner", "n", "shift", "unary", "rest", "ids", "sizes"]),
                    preserve_index=False)
    return pack


def _answer(blocks: pd.DataFrame) -> pd.DataFrame:
    """One bit per received fingerprint: another block has it too."""
    prints = [golomb_decode(*row) for row in
              blocks[["n", "shift", "unary", "rest"]].itertuples(index=False)]
    _, place, times = np.unique(np.concatenate(prints), return_inverse=True, return_counts=True)
    marks = np.split(times[place] > 1, np.cumsum([len(p) for p in prints])[:-1])
    return pd.DataFrame({"block": blocks["block"], "owner": blocks["owner"],
                         "marks": [np.packbits(m).tobytes() for m in marks]})


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, sizes, marks in zip(*(batch.column(k).to_pylist() for k in range(3))):
            sizes = np.frombuffer(sizes, dtype=np.int32)
            marked = np.unpackbits(np.frombuffer(marks, dtype=np.uint8), count=len(sizes)) > 0
            ids = np.frombuffer(ids, dtype=np.int64)[np.repeat(marked | (sizes > 1), sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(ids)], ["doc_id"])


def owners_for(rows: DataFrame, share: int = OWNED_KEYS) -> int:
    """Number of owners that the hash range is cut into, so that each gets ``share`` keys at most on average."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, rows.count() // share + 1)


def suspected_copies(prints: DataFrame) -> DataFrame:
    """doc_id of all rows of (doc_id, print) whose 64-bit print occurs more than once."""
    owners = owners_for(prints)
    blocks = stored(prints.select("doc_id", "print").mapInArrow(
        _send(owners), "block string, owner long, n long, shift long, unary binary, rest binary, "
                       "ids binary, sizes binary"), "golomb-blocks")
    answers = (blocks.select("block", "owner", "n", "shift", "unary", "rest").groupBy("owner")
               .applyInPandas(_answer, "block string, owner long, marks binary"))
    return (blocks.select("block", "owner", "ids", "sizes").join(answers, ["block", "owner"])
            .select("ids", "sizes", "marks").mapInArrow(_suspects, "doc_id long"))


def normalised(text: str = "text") -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, UPPER.lower())


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every document.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal
    texts the largest doc_id stays. A row without a doc_id is a copy of nothing and stays; rows
    that repeat a doc_id and its text stay or go together. Only doc_id and text are read; an
    empty table gives an empty result.
    """
    prints = stored(docs.select("doc_id", normalised().alias("t"))
                    .select("doc_id", F.xxhash64("t").alias("print"),
                            F.unhex(F.sha2("t", 256)).alias("digest")), "golomb-prints")
    suspects = stored(suspected_copies(prints.where("doc_id is not null")), "golomb-suspects")
    # Grouping by the text itself compares all bytes; copies collapse before the shuffle.
    groups = stored(docs.select("doc_id", "text").join(broadcast_if_small(suspects), "doc_id", "left_semi")
                    .groupBy(normalised().alias("t"))
                    .agg(F.max("doc_id").alias("keep"), F.count("*").alias("size")).where("size > 1")
                    .select(F.unhex(F.sha2("t", 256)).alias("digest"), "keep", "size"), "golomb-groups")
    keep = F.coalesce("keep", "doc_id")
    groups = groups.withColumnRenamed("digest", "of")
    return (prints.select("doc_id", "digest")
            .join(broadcast_if_small(groups), (F.col("digest") == F.col("of")) & F.col("doc_id").isNotNull(), "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
                    keep.eqNullSafe(F.col("doc_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents of a folder."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of equal texts, with all its columns."""
    return without(docs, stored(exact_duplicates(docs).where("not kept").select("doc_id"), "golomb-dropped"))
