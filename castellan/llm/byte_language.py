"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of bytes in both directions and gives language probabilities
at every position; a document's probabilities are their mean. It is trained in numpy by
backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from castellan.llm.tables import read_table, stored, without
from castellan.llm.words import text_slices

WINDOW = 64
HIDDEN = 8
# Bound of the training sample: documents per language and windows taken from each.
SAMPLE_DOCUMENTS = 400
# Windows labelled in one step.
AT_ONCE = 2048
SAMPLE_WINDOWS = 4
EPOCHS = 12
BATCH = 256
SLICE_BYTES = 1 << 19
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class ByteNetwork:
    """One gated recurrent layer per reading direction and a shared softmax per position."""

    def __init__(self, n_classes: int, hidden: int = HIDDEN, seed: int = 0, kind=np.float32):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        # Input weights by direction and byte, recurrent weights, and output weights; the three
        # blocks of columns belong to the update gate, the reset gate and the candidate.
        self.weights = [rng.normal(0, 0.3, (2, 256, 3 * hidden)).astype(kind),
                        rng.normal(0, hidden ** -0.5, (2, hidden, 3 * hidden)).astype(kind),
                        rng.normal(0, 0.3, (2, hidden, n_classes)).astype(kind),
                        np.zeros(n_classes, dtype=kind)]

    def _step(self, codes: np.ndarray, state: np.ndarray):
        given, recurrent, h = self.weights[0], self.weights[1], self.hidden
        x = np.stack([given[0].take(codes[0], axis=0), given[1].take(codes[1], axis=0)])
        g = state @ recurrent
        gates = _sigmoid(x[..., :2 * h] + g[..., :2 * h])
        update, reset = gates[..., :h], gates[..., h:]
        candidate = np.tanh(x[..., 2 * h:] + reset * g[..., 2 * h:])
        return candidate + update * (state - candidate), (update, reset, candidate, g[..., 2 * h:])

    def probabilities(self, windows: np.ndarray, tape: list | None = None) -> np.ndarray:
        """(position, window, class) for windows of bytes given as (position, window)."""
        out, bias = self.weights[2], self.weights[3]
        length, n = windows.shape
        state = np.zeros((2, n, self.hidden), dtype=out.dtype)
        scores = np.zeros((length, n, len(bias)), dtype=out.dtype) + bias
        for t in range(length):
            after, parts = self._step((windows[t], windows[length - 1 - t]), state)
            if tape is not None:
                tape.append((state, after, parts))
            state = after
            scores[t] += state[0] @ out[0]
            scores[length - 1 - t] += state[1] @ out[1]
        scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores

    def gradients(self, windows: np.ndarray, classes: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all positions and its gradient, backwards through time."""
        given, recurrent, out, _ = self.weights
        tape: list = []
        error = self.probabilities(windows, tape)
        length, n = windows.shape
        picked = error[:, np.arange(n), classes]
        loss = float(-np.log(picked + 1e-12).mean())
        error[:, np.arange(n), classes] -= 1
        error /= length * n
        grads = [np.zeros_like(w) for w in self.weights]
        grads[3] += error.sum(axis=(0, 1))
        back = np.zeros((2, n, self.hidden), dtype=out.dtype)
        inputs = np.zeros((length, 2, n, 3 * self.hidden), dtype=out.dtype)
        for t in reversed(range(length)):
            before, state, (update, reset, candidate, g) = tape[t]
            here = np.stack([error[t], error[length - 1 - t]])
            grads[2] += state.transpose(0, 2, 1) @ here
            back = back + here @ out.transpose(0, 2, 1)
            to_candidate = back * (1 - update) * (1 - candidate ** 2)
            to_update = back * (before - candidate) * update * (1 - update)
            to_reset = to_candidate * g * reset * (1 - reset)
            inputs[t] = np.concatenate([to_update, to_reset, to_candidate], axis=2)
            gates = np.concatenate([to_update, to_reset, to_candidate * reset], axis=2)
            grads[1] += before.transpose(0, 2, 1) @ gates
            back = back * update + gates @ recurrent.transpose(0, 2, 1)
        np.add.at(grads[0][0], windows.ravel(), inputs[:, 0].reshape(length * n, -1))
        np.add.at(grads[0][1], windows[::-1].ravel(), inputs[:, 1].reshape(length * n, -1))
        return loss, grads

    def fit(self, windows: np.ndarray, classes: np.ndarray, epochs: int = EPOCHS) -> None:
        """Adam over shuffled batches, with a step size that falls to zero."""
        rng = np.random.default_rng(1)
        mean = [np.zeros_like(w) for w in self.weights]
        spread = [np.zeros_like(w) for w in self.weights]
        steps, done = epochs * -(-len(classes) // BATCH), 0
        for _ in range(epochs):
            order = rng.permutation(len(classes))
            for k in range(0, len(order), BATCH):
                some = order[k:k + BATCH]
                _, grads = self.gradients(windows[:, some], classes[some])
                done += 1
                rate = 0.02 * (1 - done / (steps + 1))
                for w, g, m, v in zip(self.weights, grads, mean, spread):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** done)) / (np.sqrt(v / (1 - 0.99 ** done)) + 1e-8)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts in windows: (position, window) bytes, window lengths, per-row offsets."""
    counts = -(-np.diff(offsets) // WINDOW)
    rows = np.append(0, np.cumsum(counts))
    starts = (np.repeat(offsets[:-1], counts)
              + WINDOW * (np.arange(rows[-1]) - np.repeat(rows[:-1], counts)))
    lengths = np.minimum(WINDOW, np.repeat(offsets[1:], counts) - starts)
    padded = np.append(data, np.zeros(WINDOW, dtype=np.uint8))
    windows = padded[np.arange(WINDOW)[:, None] + starts]
    windows[np.arange(WINDOW)[:, None] >= lengths] = 0
    return windows, lengths, rows


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by checksum of the id, that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train_on(docs: DataFrame) -> tuple[list[str], ByteNetwork | None]:
    """Fit the network to a sample of (doc_id, text, lang): at most 400 documents of each
    language, chosen by a hash of their id, and four windows spread over each."""
    step = F.greatest(F.length("text") - WINDOW, F.lit(0)) / SAMPLE_WINDOWS
    parts = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "doc_id", F.xxhash64("doc_id").alias("chance"), F.array(*(
            F.substr("text", (1 + step * (k + 0.5)).cast("int"), F.lit(WINDOW))
            for k in range(SAMPLE_WINDOWS))).alias("parts"))
    # Every task passes on no more than the sample's size of each language, and of whole texts only the windows.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("chance", "doc_id"))
    sample = (parts.withColumn("place", place).where(F.col("place") <= SAMPLE_DOCUMENTS)
              .select("lang", "place", F.explode("parts").alias("part"))
              .orderBy("lang", "place", "part").collect())
    languages = sorted({row["lang"] for row in sample})
    if not languages:
        return [], None
    windows = np.zeros((WINDOW, len(sample)), dtype=np.uint8)
    for k, row in enumerate(sample):
        part = np.frombuffer(row["part"].encode()[:WINDOW], dtype=np.uint8)
        windows[:len(part), k] = part
    network = ByteNetwork(len(languages))
    network.fit(windows, np.array([languages.index(row["lang"]) for row in sample]))
    return languages, network


def identify_languages(docs: DataFrame, languages: list[str], network: ByteNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every document, from its whole text alone.

    A null text or one without a letter is ``und`` with score 0, and so is every text when
    nothing was learned. Rows may lack a doc_id or repeat one; an empty table gives an empty result. Only
    doc_id and text are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for first, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                known = batch.column(1).slice(first, len(offsets) - 1).is_valid().to_pylist()
                windows, lengths, rows = cut_windows(data, offsets)
                sums = np.zeros((rows[-1] + 1, len(languages)))
                for k in range(0, rows[-1], AT_ONCE):
                    some = slice(k, min(k + AT_ONCE, rows[-1]))
                    found = network.probabilities(windows[:, some])
                    found[np.arange(WINDOW)[:, None] >= lengths[some]] = 0
                    sums[1:][some] = found.sum(axis=0)
                sums = np.cumsum(sums, axis=0)
                share = (sums[rows[1:]] - sums[rows[:-1]]) / np.maximum(np.diff(offsets), 1)[:, None]
                best = share.argmax(axis=1)
                names += [languages[k] if told else UNKNOWN for k, told in zip(best, known)]
                scores += np.clip(share.max(axis=1) * known, 0, 1).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    if network is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return (docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of a folder, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    languages, network = train_on(docs.where(~held_out()))
    return identify_languages(docs, languages, network).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Drop documents without letters and those whose language stays below a score of 0.5.

    When no document has a language to learn from, only those without letters go. A row without a doc_id
    always stays; rows that repeat one go together.
    """
    languages, network = train_on(docs)
    if network is None:
        dropped = docs.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    else:
        found = identify_languages(docs, languages, network)
        dropped = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least))
    return without(docs, stored(dropped.select("doc_id"), "language-dropped"))
