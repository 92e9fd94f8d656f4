"""Removal of repeated substrings by a hash-compared suffix sort.

Every 100-byte string has an anchor: the smallest hash among its 24-byte pieces. Equal strings
have equal anchors, so only surroundings of anchors that occur more than once are brought
together. There the text on both sides of each anchor is mergesorted; two suffixes are compared
by finding their common length with binary search over polynomial prefix hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.llm.tables import ROWS_PER_LOT, read_table, stored
from castellan.llm.words import mix64, prefix_hashes, range_hashes, text_slices

LENGTH = 100
PIECE = 24
# Anchors with more occurrences are keyed by each whole string instead, which spreads them.
COMMON_ANCHOR = 2000


def anchors(data: np.ndarray, offsets: np.ndarray):
    """(key, row, place, first start, end of starts) of every anchor: it stands for the 100-byte
    strings that begin at its starts. Also returns the prefix hashes."""
    sums = prefix_hashes(data)
    starts = np.arange(max(0, len(data) - PIECE + 1))
    pieces = mix64(range_hashes(sums, starts, starts + PIECE))
    # Hash above place: the minimum is the leftmost of the smallest.
    low = (pieces & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    width, span = LENGTH - PIECE + 1, 1
    while span < width and len(low):
        step = min(span, width - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    whole = np.zeros(len(low) + 1, dtype=bool)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        whole[a:max(a, b - LENGTH + 1)] = True
    start = np.flatnonzero(whole[:-1])
    place = (low[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.searchsorted(offsets, start, "right") - 1
    new = np.flatnonzero(np.diff(place, prepend=-1) != 0)
    end = start[np.append(new[1:], len(start)) - 1] + 1 if len(new) else start[:0]
    return (pieces[place[new]], row[new], place[new], start[new], end), sums


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first, data, offsets in text_slices(batch.column(1), 1 << 19):
            (key, row, _, _, _), _ = anchors(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(ids[first + row]),
                 pa.array(np.arange(len(row)) - np.searchsorted(row, row))], ["anchor", "doc_id", "number"])


def _pack_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two bits for each anchor of a document: repeated, and common."""
    for batch in batches:
        marks = []
        for own in batch.column(1):
            own = own.values.to_numpy()
            bits = np.zeros((int(own.max() >> 1) + 1, 2), dtype=np.uint8)
            bits[own >> 1, 0] = 1
            bits[own >> 1, 1] = own & 1
            marks.append(np.packbits(bits).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.binary())], ["doc_id", "marks"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around repeated anchors. Of equal ones in a slice only the earliest goes out
    with its text; the others are repeats already and go out without."""
    for batch in batches:
        ids, marks = batch.column(0).to_numpy(), batch.column(2)
        for first, data, offsets in text_slices(batch.column(1), 1 << 20):
            (key, row, place, start, end), sums = anchors(data, offsets)
            keep, common = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
            bounds = np.searchsorted(row, np.arange(len(offsets)))
            for k in range(len(offsets) - 1):
                bits = np.unpackbits(np.frombuffer(marks[first + k].as_buffer(), dtype=np.uint8)).reshape(-1, 2)
                own = slice(bounds[k], min(bounds[k] + len(bits), bounds[k + 1]))
                keep[own], common[own] = bits[:own.stop - own.start].T
            # Common anchors: one row for each single string, keyed by its hash.
            some, each = np.flatnonzero(keep & ~common), np.flatnonzero(keep & common)
            times = end[each] - start[each]
            single = np.repeat(start[each] + times - np.cumsum(times), times) + np.arange(times.sum())
            row = np.concatenate([row[some], np.repeat(row[each], times)])
            begin, stop = np.concatenate([start[some], single]), np.concatenate([end[some], single + 1])
            at = np.concatenate([place[some], single])
            key = np.concatenate([key[some], mix64(range_hashes(sums, single, single + LENGTH))])
            owner = ids[first + row]
            order = np.lexsort((begin, owner))
            row, begin, stop, at, key, owner = (x[order] for x in (row, begin, stop, at, key, owner))
            whole = mix64(range_hashes(sums, begin, stop + LENGTH - 1) + key) + (stop - begin).astype(np.uint64)
            _, earliest, place = np.unique(whole, return_index=True, return_inverse=True)
            begin_in_row, first_of = begin - offsets[row], earliest[place]
            texts = np.full(len(key), None, dtype=object)
            for i in earliest.tolist():
                texts[i] = data[begin[i]:stop[i] + LENGTH - 1].tobytes()
            # The same place of a repeated row is no repeat.
            own = ((owner != owner[first_of]) | (begin_in_row != begin_in_row[first_of])
                   | (first_of == np.arange(len(key))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)[own]), pa.array(owner[own]), pa.array(begin_in_row[own]),
                 pa.array((stop - begin)[own]), pa.array((at - begin)[own]), pa.array(texts[own], pa.binary())],
                ["anchor", "doc_id", "start", "n", "inset", "around"])


class Suffixes:
    """Suffixes of one buffer, each up to its own limit, compared through prefix hashes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray):
        self.data, self.starts, self.limits = np.append(data, np.uint8(0)), starts, limits
        self.sums = prefix_hashes(data)

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the common start of suffixes i and j, by binary search."""
        low, high = np.zeros(len(i), dtype=np.int64), np.minimum(self.limits[i], self.limits[j])
        a, b = self.starts[i], self.starts[j]
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = range_hashes(self.sums, a, a + middle) == range_hashes(self.sums, b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def after(self, i: np.ndarray, j: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix i sorts after j; equal ones do where ``ties`` says so."""
        n = self.common(i, j)
        ended = (n == self.limits[i]) | (n == self.limits[j])
        x = np.where(ended, self.limits[i], self.data[self.starts[i] + n])
        y = np.where(ended, self.limits[j], self.data[self.starts[j] + n])
        return (x > y) | ((x == y) & ties)

    def sort(self, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mergesort within groups of consecutive suffixes: the order, and the length each shares
        with the one before it (-1 for the first of a group)."""
        first = np.searchsorted(group, group)
        size = np.searchsorted(group, group, "right") - first
        place, order, step = np.arange(len(group)) - first, np.arange(len(group)), 1
        while step < size.max(initial=0):
            run = place // step
            other = (run ^ 1) * step
            length = np.clip(size - other, 0, step)
            at = np.flatnonzero(length)
            low, high, base = np.zeros(len(at), dtype=np.int64), length[at], first[at] + other[at]
            while True:
                open_ = np.flatnonzero(low < high)
                if not len(open_):
                    break
                middle = (low[open_] + high[open_]) // 2
                later = self.after(order[at[open_]], order[base[open_] + middle], run[at[open_]] % 2 == 1)
                low[open_] = np.where(later, middle + 1, low[open_])
                high[open_] = np.where(later, high[open_], middle)
            merged = order.copy()
            merged[first[at] + np.minimum(run[at] * step, other[at]) + place[at] % step + low] = order[at]
            order, step = merged, step * 2
        shared = np.full(len(order), -1)
        inner = np.flatnonzero(place > 0)
        shared[inner] = self._verified(order[inner], order[inner - 1])
        return order, shared

    def _verified(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common lengths with every byte compared, in case two hashes collided."""
        shared = self.common(i, j)
        for k in range(0, len(i), 1 << 16):
            n = shared[k:k + (1 << 16)]
            steps = np.arange(n.max(initial=0))
            x = self.data[np.minimum(self.starts[i[k:k + (1 << 16)], None] + steps, len(self.data) - 1)]
            y = self.data[np.minimum(self.starts[j[k:k + (1 << 16)], None] + steps, len(self.data) - 1)]
            wrong = (x != y) & (steps < n[:, None])
            n[:] = np.where(wrong.any(axis=1), wrong.argmax(axis=1) if len(steps) else 0, n)
        return shared


def _repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of starts whose 100-byte string also starts earlier among the same anchors."""
    rows = rows.sort_values(["anchor", "doc_id", "start"], kind="stable")
    anchor, doc_id, start, n, inset = (
        rows[c].to_numpy() for c in ("anchor", "doc_id", "start", "n", "inset"))
    data = np.frombuffer(b"".join(rows["around"]), dtype=np.uint8)
    sizes = n + LENGTH - 1
    begin = np.cumsum(sizes) - sizes
    group = np.unique(anchor, return_inverse=True)[1]
    order, shared = Suffixes(data, begin + inset, sizes - inset).sort(group)
    back, behind = Suffixes(data[::-1].copy(), len(data) - begin - inset, inset).sort(group)
    repeated = []
    for left in range(int(inset.max()) + 1):
        # Strings that begin ``left`` bytes before their anchor are equal when both sides are.
        some = np.flatnonzero((inset >= left) & (inset - left < n))
        right_class, left_class = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        right_class[order] = np.cumsum(shared < LENGTH - left)
        left_class[back] = np.cumsum(behind < left)
        both = right_class[some] * (len(rows) + 1) + left_class[some]
        _, first, place = np.unique(both, return_index=True, return_inverse=True)
        first = some[first[place]]
        some = some[(doc_id[some] != doc_id[first]) | (start[some] + inset[some] != start[first] + inset[first])]
        repeated.append(np.stack([doc_id[some], start[some] + inset[some] - left]))
    doc, at = np.concatenate(repeated, axis=1)
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
    return pd.DataFrame({"doc_id": doc[new], "start": at[new], "n": np.diff(new, append=len(doc))})


def _pack_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes under a document's repeated strings, as start and end of maximal spans."""
    for batch in batches:
        spans = []
        for own in batch.column(1):
            start, n = (own.values.field(k).to_numpy() for k in (0, 1))
            order = np.argsort(start, kind="stable")
            start, end = start[order], np.maximum.accumulate((start + n + LENGTH - 1)[order])
            new = np.append(True, start[1:] > end[:-1])
            spans.append(np.stack([start[new], end[np.append(new[1:], True)]], axis=1).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.binary())], ["doc_id", "spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, rows = batch.column(2).to_pylist(), []
        for first, data, offsets in text_slices(batch.column(1)):
            for k in range(len(offsets) - 1):
                text = data[offsets[k]:offsets[k + 1]].tobytes()
                gone = np.frombuffer(spans[first + k] or b"", dtype=np.int64).reshape(-1, 2)
                edges = [0, *gone.ravel().tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(text), len(text) - len(kept), len(gone), kept))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document; kept are the bytes left.

    A byte goes when a 100-byte string over it also starts earlier: in a smaller doc_id, or
    earlier in the same text. Strings never cross documents and are judged on the input. A null
    text counts as empty; shorter texts stay whole, and so does a row without a doc_id. Rows that
    repeat a doc_id are one document. Only doc_id and text are read; an empty table gives an
    empty result.
    """
    return (docs.select("doc_id", "text").join(repeated_spans(docs), "doc_id", "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): start and end of the bytes to remove, for documents that have any."""
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = stored(texts.mapInArrow(_anchor_rows, "anchor long, doc_id long, number long"), "suffix-anchors")
    # Stored first, so that the join can split an anchor that occurs very often.
    twice = stored(found.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1")
                   .select("anchor", (F.col("times") > COMMON_ANCHOR).cast("long").alias("common")), "suffix-twice")
    marks = stored(found.join(twice, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.col("number") * 2 + F.col("common")).alias("marks"))
        .mapInArrow(_pack_marks, "doc_id long, marks binary"), "suffix-marks")
    around = stored(texts.join(marks, "doc_id").select("doc_id", "text", "marks").mapInArrow(
        _surroundings, "anchor long, doc_id long, start long, n long, inset long, around binary"), "suffix-around")
    compared = around.where("around is not null")
    lots = 1 + compared.count() // ROWS_PER_LOT
    runs = (compared.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(lots)).alias("lot"))
            .applyInPandas(_repeats, "doc_id long, start long, n long")
            .unionByName(around.where("around is null").select("doc_id", "start", "n")))
    return stored(runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
                  .mapInArrow(_pack_spans, "doc_id long, spans binary"), "suffix-spans")


def repeated_substring_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from all documents of a folder, with a digest of what stays."""
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def cut_repeated_substrings(docs: DataFrame) -> DataFrame:
    """The documents with repeated substrings cut out of their text and n_chars brought in line.

    A character that a cut splits goes as a whole; a document left without text goes too.
    """
    names, place = docs.columns, docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            texts, left = columns[place].to_pylist(), np.ones(len(batch), dtype=bool)
            done, = _cut([pa.RecordBatch.from_arrays([columns[0], columns[place], columns[-1]], ["id", "text", "spans"])])
            for i in np.flatnonzero(done.column(2).to_numpy()).tolist():
                texts[i] = done.column(4)[i].as_py().decode(errors="ignore")
                left[i] = bool(texts[i].strip())
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns[:-1], names).filter(pa.array(left))

    # The spans come last whatever the other columns are called.
    spare = "spans" + "_" * max(map(len, names))
    done = (docs.join(repeated_spans(docs).withColumnRenamed("spans", spare), "doc_id", "left")
            .select(*names, spare).mapInArrow(cut, docs.schema))
    return done.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in names))
