"""Scoring of texts with a word bigram model by deleted interpolation.

The probability of a word mixes its frequency after the word before it, its own frequency and
an equal share of the vocabulary. The mixture depends on how often the context occurs; its
weights come from expectation-maximisation over all training words, each held out of the
counts in turn.

Blocks of documents send the owners of hash ranges their distinct words and word pairs with
counts, Golomb-coded, and get the corpus totals back. A block keeps one total for each distinct word and
pair; its texts are scored from them without ever listing the totals of single words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.llm.golomb_dedup import golomb_decode, golomb_encode
from castellan.llm.tables import read_table, stored
from castellan.llm.words import mix64, text_slices, word_hashes

BLOCK_WORDS = 250_000
# Keys that an owner adds up at once, on average.
OWNED_KEYS = 1_000_000
# The end of a text is a word of its own and the context of the next text's first word.
END = np.uint64(0x2545F4914F6CDD1D)
# A pair's hash has so many bits more than the number of tokens: about one pair in a million shares its hash
# with another, however large the corpus is.
SPARE_BITS = 20
# Stands for a missing doc_id inside the blocks.
NO_ID = -(1 << 63)
STEPS = 2          # cells of the weights' histogram per factor of two
ROUNDS = 60

_BLOCK = "block string, n long, ids binary, held_out binary, lengths binary, words binary, codes binary"


def _pack(values: np.ndarray) -> bytes:
    """The numbers in as few bytes each as the largest needs, behind their number and width; all first
    bytes come first, then all second ones, which compresses better."""
    values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return np.array([len(values), values.itemsize], dtype=np.int64).tobytes() + pa.compress(
        planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n, width = np.frombuffer(packed[:16], dtype=np.int64).tolist()
    planes = np.frombuffer(pa.decompress(packed[16:], n * width, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(f"u{width}").reshape(n)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers of distinct words, in blocks of bounded size."""
    held: list[tuple] = []

    def block() -> pa.RecordBatch:
        ids, out, lengths, words = (np.concatenate(x) for x in zip(*held))
        held.clear()
        distinct, codes, times = np.unique(words, return_inverse=True, return_counts=True)
        # Frequent words get small numbers.
        order = np.argsort(-times, kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        distinct, codes = distinct[order], rank[codes]
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex]), pa.array([len(codes)]), *(pa.array([x], pa.binary()) for x in (
                ids.tobytes(), _pack(out), _pack(lengths), distinct.tobytes(), _pack(codes)))],
            ["block", "n", "ids", "held_out", "lengths", "words", "codes"])

    for batch in batches:
        ids, out = batch.column(0).fill_null(NO_ID).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
        for first, data, offsets in text_slices(batch.column(1), 1 << 19):
            words, rows = word_hashes(data, offsets)
            some = slice(first, first + len(offsets) - 1)
            held.append((ids[some], out[some].astype(np.uint8), np.diff(rows) + 1, np.insert(words, rows[1:], END)))
            if sum(len(x[3]) for x in held) >= BLOCK_WORDS:
                yield block()
    if held:
        yield block()


def _keys(words: bytes, codes: bytes, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(words, order that sorts them, number of each token's word, pair keys, number of each token's pair)."""
    distinct, codes = np.frombuffer(words, dtype=np.uint64), _unpack(codes).astype(np.int64)
    tokens = distinct[codes]
    before = np.concatenate([[END], tokens[:-1]])
    pairs, places = np.unique(mix64(before * np.uint64(0x9E3779B97F4A7C15) + tokens) >> np.uint64(64 - bits),
                              return_inverse=True)
    return distinct, np.argsort(distinct), codes, pairs, places


def _send(owners: int, bits: int):
    """Messages to the owners of hash ranges: the first ``owners`` own words, as many others own pairs."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, held_out, lengths, words, codes in zip(*(c.to_pylist() for c in batch.columns)):
                learned = np.repeat(_unpack(held_out) == 0, _unpack(lengths))
                words, order, codes, pairs, places = _keys(words, codes, bits)
                rows = []
                for first, keys, size, counts in (
                        (0, words[order], 64, np.bincount(codes[learned], minlength=len(words))[order]),
                        (owners, pairs, bits, np.bincount(places[learned], minlength=len(pairs)))):
                    span = (1 << size) // owners + 1
                    cuts = np.searchsorted(keys, np.array([k * span for k in range(owners)], dtype=np.uint64))
                    for owner, (a, b) in enumerate(zip(cuts.tolist(), [*cuts[1:].tolist(), len(keys)])):
                        if a < b:
                            rows.append((block, first + owner, b - a,
                                         *golomb_encode(keys[a:b] - np.uint64(owner * span)), _pack(counts[a:b])))
                names = ["block", "owner", "n", "shift", "unary", "rest", "counts"]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)
    return send


def _total(owners: int):
    def total(rows: pa.Table) -> pa.Table:
        """Corpus counts of all received keys, and how many of them are words seen in training."""
        keys = [golomb_decode(*row) for row in zip(*(rows[c].to_pylist() for c in ("n", "shift", "unary", "rest")))]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([_unpack(x.as_buffer().to_pybytes()) for x in rows["counts"]])
        totals = np.bincount(place, counts).astype(np.int64)
        known = np.zeros(len(rows), dtype=np.int64)
        if rows["owner"][0].as_py() < owners:
            known[0] = (totals > 0).sum()
        ends = np.cumsum([len(k) for k in keys])
        parts = [_pack(totals[place[end - len(k):end]]) for k, end in zip(keys, ends.tolist())]
        return pa.table({"block": rows["block"], "owner": rows["owner"], "known": known,
                         "totals": pa.array(parts, pa.binary())})
    return total


def _same_pairs(codes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """(a token of each distinct pair, number of each token's pair), by the numbers of the words."""
    before = np.concatenate([[end], codes[:-1]])
    _, first, places = np.unique(before << 32 | codes, return_index=True, return_inverse=True)
    return first, places


def _answered(bits: int):
    """Blocks with the totals of their words and pairs, ordered by word numbers, in place of the words."""
    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                words, packed, answers = (batch.column(k)[i].as_py() for k in range(3))
                answers.sort(key=lambda answer: answer["owner"])
                totals = np.concatenate([_unpack(answer["totals"]).astype(np.int64) for answer in answers])
                words, order, codes, _, places = _keys(words, packed, bits)
                of_words = np.empty(len(words), dtype=np.int64)
                of_words[order] = totals[:len(words)]
                end = int(np.flatnonzero(words == END)[0])
                of_pairs = totals[len(words):][places[_same_pairs(codes, end)[0]]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([end]), *(pa.array([x], pa.binary()) for x in (packed, _pack(of_words), _pack(of_pairs))),
                     *(batch.column(k).slice(i, 1) for k in (3, 4, 5))],
                    ["end", "codes", "words", "pairs", "ids", "held_out", "lengths"])
    return answered


class Counts(NamedTuple):
    """Corpus counts of a block's texts: per token its word and the word with the one before; per text
    its id, whether it is held out, and its number of tokens."""

    word: np.ndarray
    pair: np.ndarray
    ids: np.ndarray
    held_out: np.ndarray
    lengths: np.ndarray


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
    for batch in batches:
        for end, *packed in zip(*(column.to_pylist() for column in batch.columns)):
            codes, words, pairs = (_unpack(x).astype(np.int64) for x in packed[:3])
            ids, held_out, lengths = packed[3:]
            yield Counts(words[codes], pairs[_same_pairs(codes, end)[1]], np.frombuffer(ids, dtype=np.int64),
                         _unpack(held_out) > 0, _unpack(lengths).astype(np.int64))


def _shares(counts: Counts, ends: int, n: int, left_out: int):
    """(context bucket, share after the context, share of all words) of a block's tokens, with
    ``left_out`` occurrences of each taken from the counts."""
    context = np.concatenate([[ends], counts.word[:-1]]) - left_out
    bucket = np.frexp(np.maximum(context, 0).astype(np.float64))[1]
    return (bucket, (counts.pair - left_out) / np.maximum(context, 1),
            (counts.word - left_out) / max(n - left_out, 1))


def fit_weights(counted: DataFrame, ends: int, n: int, vocabulary: int) -> np.ndarray:
    """Mixture weights (pair, word, uniform) by context bucket.

    All training words enter a histogram over bucket and both shares; only its cells reach
    the driver, at most about 200,000 however large the corpus is.
    """
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _counts(batches):
            code, *shares = _shares(counts, ends, n, 1)
            code = code.astype(np.int64) + 1
            for s in shares:
                steps = np.where(s > 0, np.rint(-STEPS * np.log2(np.maximum(s, 1e-18))), -1)
                code = code << 16 | steps.astype(np.int64) + 1
            found, times = np.unique(code[np.repeat(~counts.held_out, counts.lengths)], return_counts=True)
            yield pa.RecordBatch.from_arrays([*(pa.array((found >> k & 0xFFFF) - 1) for k in (32, 16, 0)),
                                              pa.array(times)], ["bucket", "pair", "word", "times"])

    rows = (counted.mapInArrow(cells, "bucket long, pair long, word long, times long")
            .groupBy("bucket", "pair", "word").agg(F.sum("times").alias("times")).toPandas())
    weights = np.full((65, 3), 1 / 3)
    bucket, times = rows["bucket"].to_numpy(dtype=np.int64), rows["times"].to_numpy(dtype=np.float64)
    parts = np.stack([np.where(rows[c] >= 0, 2.0 ** (-rows[c] / STEPS), 0) for c in ("pair", "word")]
                     + [np.full(len(rows), 1 / (vocabulary + 1))], axis=1)
    for _ in range(ROUNDS):
        mixed = weights[bucket] * parts
        mixed *= (times / mixed.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, mixed[:, k], 65) for k in range(3)], axis=1) + 1e-6
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every document.

    Words are runs without ASCII white space, A-Z lower-cased; each text has one end more.
    ``held_out`` documents are scored but not learned from. ``score`` is the model's log10
    probability of the text, ``base_score`` that of smoothed word frequencies, n_known
    counts words seen in training. A null text counts as empty; rows without a doc_id or with
    a repeated one are scored like all others. Only doc_id and text are read; an empty table
    gives an empty result.
    """
    blocks = stored(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
                    .mapInArrow(_blocks, _BLOCK), "lm-blocks")
    n_all = blocks.agg(F.sum("n")).first()[0] or 0
    owners = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2, n_all // OWNED_KEYS) + 1
    bits = min(64, n_all.bit_length() + SPARE_BITS)
    answers = stored(blocks.select("block", "held_out", "lengths", "words", "codes").mapInArrow(
        _send(owners, bits), "block string, owner long, n long, shift long, unary binary, rest binary, counts binary")
        .groupBy("owner").applyInArrow(_total(owners), "block string, owner long, known long, totals binary"),
        "lm-totals")
    # An owner answers a block once, so a block's answers are bounded like the block itself.
    known = answers.groupBy("block").agg(F.collect_list(F.struct("owner", "totals")).alias("answers"))
    counted = stored(blocks.join(known, "block").select("words", "codes", "answers", "ids", "held_out", "lengths").mapInArrow(
        _answered(bits), "end long, codes binary, words binary, pairs binary, ids binary, held_out binary, lengths binary"),
        "lm-counts")
    vocabulary = answers.agg(F.sum("known")).first()[0] or 0

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for out, lengths in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                learned = _unpack(out) == 0
                yield pa.RecordBatch.from_arrays([pa.array([int(learned.sum())]), pa.array(
                    [int(_unpack(lengths)[learned].sum())])], ["texts", "tokens"])

    ends, n = (blocks.select("held_out", "lengths").mapInArrow(sizes, "texts long, tokens long")
               .agg(F.coalesce(F.sum("texts"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first())
    weights = fit_weights(counted, ends, n, vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _counts(batches):
            bucket, after, alone = _shares(counts, ends, n, 0)
            mix = weights[bucket]
            first = np.cumsum(counts.lengths) - counts.lengths
            mixed = np.log10(mix[:, 0] * after + mix[:, 1] * alone + mix[:, 2] / (vocabulary + 1))
            base = np.log10((counts.word + 0.5) / (n + 0.5 * (vocabulary + 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.ids), pa.array(counts.held_out), pa.array(counts.lengths),
                 pa.array(np.add.reduceat((counts.word > 0).astype(np.int64), first)),
                 pa.array(np.full(len(first), n)), pa.array(np.add.reduceat(base, first)),
                 pa.array(np.add.reduceat(mixed, first))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                     "train_tokens long, base_score double, score double"
                              ).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def text_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of a folder, learned from four fifths of them."""
    return score_texts(read_table(spark, folder, "documents"),
                       F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
