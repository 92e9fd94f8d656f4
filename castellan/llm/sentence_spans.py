"""Removal of passages that repeat across documents, by sliding spans of sentences.

Every run of several consecutive sentences is hashed and joined globally; words covered
by a run that also occurs earlier (smaller doc_id, or earlier in the same document) go.
Runs of 35 words from places chosen by hash are treated alike, so that a passage of fifty
words is found wherever it starts and however few sentences it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.llm.tables import read_table
from castellan.llm.words import (mix64, prefix_hashes, range_hashes, text_slices, word_bounds)

SENTENCES_PER_SPAN = 3
WORDS_PER_SPAN = 12
LONG_SENTENCE = 24
# Every window of so many words holds an anchor, and so does the start of every passage.
WINDOW = 16
PASSAGE = 50
WORDS_FROM_ANCHOR = PASSAGE - WINDOW + 1
_ENDS = np.isin(np.arange(256), list(b".!?"))
_UNBASE = np.uint64(0xF1DE83E19937733D)


def sentences(data: np.ndarray, offsets: np.ndarray):
    """(word hashes, word starts, first word of every sentence, per-row sentence offsets).

    A sentence ends with a word that ends in . ! or ?, or at a line end. Sentences of over 24
    words are also cut behind words chosen by their hash, so that a passage inside run-on
    text is cut alike wherever it stands.
    """
    starts, ends, rows = word_bounds(data, offsets)
    words = mix64(range_hashes(prefix_hashes(data, fold=True), starts, ends))
    lines = np.concatenate([[0], np.cumsum(data == 0x0A)])
    last = np.zeros(len(words) + 1, dtype=bool)
    last[1:] = _ENDS[data[ends - 1]] if len(words) else []
    last[1:-1] |= lines[starts[1:]] > lines[ends[:-1]]
    last[rows] = True
    first = np.flatnonzero(last[:-1])
    length = np.diff(first, append=len(words))
    chosen = np.zeros(len(words) + 1, dtype=bool)
    chosen[1:] = (words & np.uint64(7)) == 0
    last[:-1] |= chosen[:-1] & np.repeat(length > LONG_SENTENCE, length)
    first = np.flatnonzero(last[:-1])
    return words, starts, first, np.searchsorted(first, rows)


def _anchors(words: np.ndarray, row_end: np.ndarray) -> np.ndarray:
    """Places where a word and the next have the smallest hash in a window of their row."""
    pairs = mix64(words[:-1] * np.uint64(3) + words[1:])
    n = max(0, len(pairs) - WINDOW + 1)
    low = pairs[:n].copy()
    for k in range(1, WINDOW):
        np.minimum(low, pairs[k:k + n], out=low)
    low[np.arange(n) + WINDOW >= row_end[:n]] = 0
    high = np.zeros(len(pairs), dtype=np.uint64)
    for k in range(WINDOW if n else 0):
        np.maximum(high[k:k + n], low, out=high[k:k + n])
    return np.flatnonzero(high == pairs)


def _span_hashes(words: np.ndarray, first: np.ndarray, rows: np.ndarray):
    """(hash, first word, end word) of every span within its row: the shortest run of at least three
    sentences and twelve words from each sentence on, and 35 words from each anchor on."""
    bounds = np.append(first, len(words))
    begin = np.arange(len(first))
    end = np.maximum(begin + SENTENCES_PER_SPAN, np.searchsorted(bounds, first + WORDS_PER_SPAN))
    fits = end <= np.repeat(rows[1:], np.diff(rows))
    row_end = np.repeat(bounds[rows[1:]], np.diff(bounds[rows]))
    anchors = _anchors(words, row_end)
    anchors = anchors[anchors + WORDS_FROM_ANCHOR <= row_end[anchors]]
    begin = np.concatenate([first[fits], anchors])
    end = np.concatenate([bounds[end[fits]], anchors + WORDS_FROM_ANCHOR])
    up = np.multiply.accumulate(np.concatenate(
        [[np.uint64(1)], np.full(len(words), 0x9E3779B97F4A7C15, dtype=np.uint64)]))
    down = np.multiply.accumulate(np.concatenate(
        [[np.uint64(1)], np.full(len(words), _UNBASE, dtype=np.uint64)]))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix64((sums[end] - sums[begin]) * down[begin]), begin, end


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for row, data, offsets in text_slices(batch.column(1)):
            words, _, first, rows = sentences(data, offsets)
            if not len(first):
                continue
            spans, begin, end = _span_hashes(words, first, rows)
            rows = np.append(first, len(words))[rows]
            owner = np.searchsorted(rows, begin, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(spans.view(np.int64)), pa.array(ids[row + owner]),
                 pa.array((begin - rows[owner] << 32) + end - begin)], ["span", "doc_id", "place"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = batch.column(2)
        texts, totals, gone = [], [], []
        for row, data, offsets in text_slices(batch.column(1)):
            words, starts, first, rows = sentences(data, offsets)
            bounds = np.append(first, len(words))
            for k in range(len(offsets) - 1):
                text = data[offsets[k]:offsets[k + 1]]
                totals.append(int(rows[k + 1] - rows[k]))
                gone.append(0)
                begin, end = bounds[rows[k]], bounds[rows[k + 1]]
                if marks[row + k].is_valid and end > begin:
                    own = marks[row + k].values.to_numpy()
                    # Only another text under the same doc_id can have places beyond the end.
                    steps = np.zeros(end - begin + 1, dtype=np.int64)
                    np.add.at(steps, np.minimum(own >> 32, end - begin), 1)
                    np.add.at(steps, np.minimum((own >> 32) + (own & 0xFFFFFFFF), end - begin), -1)
                    removed = np.cumsum(steps[:-1]) > 0
                    gone[-1] = int(np.logical_or.reduceat(removed, first[rows[k]:rows[k + 1]] - begin).sum())
                    edges = np.append(starts[begin:end], offsets[k + 1]) - offsets[k]
                    keep = np.concatenate([np.ones(edges[0], dtype=bool), np.repeat(~removed, np.diff(edges))])
                    text = text[keep]
                texts.append(text.tobytes().decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()),
             pa.array(texts, pa.string())], ["doc_id", "n_sentences", "n_removed", "text"])


def drop_repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, n_sentences, n_removed, text) with repeated passages cut out of the text.

    Every repeated passage of fifty words or more is found; up to 15 words may stay at either
    end of it. Shorter ones go when they hold three whole sentences, and some from 35 words on.
    n_removed counts the sentences that lost words. The first occurrence of a passage stays whole, also where the next
    one overlaps it. Words are compared with A-Z lower-cased and white space ignored. A null text counts as empty and has no sentences. A row without a
    doc_id is compared with nothing and stays whole; rows that repeat a doc_id are one document.
    Only doc_id and text are read; an empty table gives an empty result.
    """
    # Hashing the texts twice takes less than keeping all spans on disk.
    # A place is the first word in the upper half of the bits and the number of words in the lower.
    spans = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        _spans, "span long, doc_id long, place long")
    first = F.shiftright("place", 32)
    n = F.col("place").bitwiseAND(F.lit(0xFFFFFFFF))
    spot = F.struct("doc_id", first.alias("first"))
    originals = spans.groupBy("span").agg(F.min(spot).alias("original"))
    begin = F.when(F.col("doc_id") == F.col("original.doc_id"),
                   F.greatest(first, F.col("original.first") + n)).otherwise(first)
    marks = (spans.join(originals, "span").where(spot != F.col("original"))
             .select("doc_id", begin.alias("begin"), (first + n).alias("end")).where("begin < end")
             .groupBy("doc_id").agg(F.collect_list(
                 F.shiftleft("begin", 32) + F.col("end") - F.col("begin")).alias("marks")))
    return (docs.select("doc_id", "text").join(marks, "doc_id", "left")
            .select("doc_id", "text", "marks")
            .mapInArrow(_cut, "doc_id long, n_sentences long, n_removed long, text string"))


def repeated_span_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder without the passages that repeat earlier ones."""
    return drop_repeated_spans(read_table(spark, folder, "documents"))
