"""Fill-in-the-middle rewriting of documents.

A document is cut at two random unit borders and its middle moved to the end, so that a
model learns to fill gaps. A unit is a word with the white space before it, or white space at
the end of the text. Units are found eight bytes at a time: the text is viewed as 64-bit
words, the bytes that end a unit are marked by arithmetic on whole words, and the k-th mark
is found from running counts per word and then inside its word.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.llm.tables import read_table
from castellan.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_EACH = np.uint64(0x0101010101010101)
_TOP = np.uint64(0x8080808080808080)
_REST = np.uint64(0x7F7F7F7F7F7F7F7F)


def _in_each(value: int) -> np.uint64:
    return np.uint64(value * 0x0101010101010101)


class Marks:
    """Marked bytes of a text, one top bit each, with running counts per 64-bit word."""

    def __init__(self, tops: np.ndarray):
        self.tops = tops
        self.sums = np.append(0, np.cumsum(np.bitwise_count(tops), dtype=np.int64))

    def before(self, places: np.ndarray) -> np.ndarray:
        """Number of marked bytes before each place."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        below = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
        return self.sums[word] + np.bitwise_count(self.tops[word] & below)

    def place(self, k: np.ndarray) -> np.ndarray:
        """Place of the k-th marked byte, counted from 1."""
        word = np.searchsorted(self.sums, k) - 1
        rank = (k - self.sums[word]).astype(np.uint64)
        # Byte j of this product counts the marks up to byte j.
        counts = (self.tops[word] >> np.uint64(7)) * _EACH
        reached = ((counts | _TOP) - rank * _EACH) & _TOP
        return word * 8 + 8 - np.bitwise_count(reached)


def text_marks(data: np.ndarray, offsets: np.ndarray) -> tuple[Marks, Marks]:
    """(last bytes of units, first bytes of characters) of a slice of UTF-8 texts."""
    words = np.zeros(len(data) // 8 + 1, dtype=np.uint64)
    words.view(np.uint8)[:len(data)] = data
    low = words & _REST
    blank = (low + _in_each(0x80 - 0x09)) & ~(low + _in_each(0x80 - 0x0E))
    blank |= ~((low ^ _in_each(0x20)) + _REST)
    blank &= ~words & _TOP
    follows = blank >> np.uint64(8)
    follows[:-1] |= blank[1:] << np.uint64(56)
    ends = follows & ~blank
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    ends.view(np.uint8)[last] = 0x80
    continued = words & ~(words << np.uint64(1))
    return Marks(ends), Marks(_TOP & ~continued)


def draws(seed: int, doc_id: int | None) -> tuple[int, int, int, int]:
    """Four 32-bit random numbers of a document, the same in every run."""
    text = f"{seed}:{'' if doc_id is None else doc_id}"
    return struct.unpack(">4I", hashlib.sha256(text.encode()).digest()[:16])


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every document.

    ``share`` per cent of the documents are rewritten; of these ``suffix_first`` per cent as
    ``<S>`` suffix ``<P>`` prefix ``<M>`` middle (form ``spm``) and the others as ``<P>`` prefix ``<S>``
    suffix ``<M>`` middle (``psm``). Empty texts and texts that hold one of the three marks stay as
    they are (``plain``, without lengths). ``n`` counts the units of the text, lengths count characters.

    A null text counts as empty. Rows may repeat a doc_id, and then share their draws, or lack one.
    Only doc_id and text are read. Every row is rewritten by itself: nothing is shuffled, and memory
    follows one Arrow batch.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in text_slices(batch.column(1)):
                own = ids.slice(first, len(offsets) - 1)
                random = np.array([draws(seed, i) for i in own.to_pylist()], dtype=np.int64)
                ends, characters = text_marks(data, offsets)
                start, stop = offsets[:-1], offsets[1:]
                seen = ends.before(start)
                n = ends.before(stop) - seen
                cuts = np.sort(random[:, :2] % (n + 1)[:, None], axis=1)
                places = [np.where(k > 0, ends.place(np.maximum(seen + k, 1)) + 1, start) if len(data) else start
                          for k in cuts.T]
                chars = np.diff([characters.before(p) for p in (start, *places)], axis=0)
                forms, outputs = [], []
                raw = data.tobytes()
                for a, b, c, d, draw, order in zip(start.tolist(), places[0].tolist(), places[1].tolist(),
                                                   stop.tolist(), random[:, 2].tolist(), random[:, 3].tolist()):
                    if a == d or draw % 100 >= share or any(raw.find(m, a, d) >= 0 for m in marks):
                        forms.append("plain")
                        outputs.append(raw[a:d])
                    elif order % 100 < suffix_first:
                        forms.append("spm")
                        outputs.append(b"".join([marks[1], raw[c:d], marks[0], raw[a:b], marks[2], raw[b:c]]))
                    else:
                        forms.append("psm")
                        outputs.append(b"".join([marks[0], raw[a:b], marks[1], raw[c:d], marks[2], raw[b:c]]))
                plain = np.array(forms) == "plain"
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array(n, pa.int64()), pa.array(forms), pa.array(chars[0], pa.int64(), mask=plain),
                     pa.array(chars[1], pa.int64(), mask=plain), pa.array(outputs, pa.binary())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return (docs.select("doc_id", "text")
            .mapInArrow(rewrite, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                                 "output binary")
            .withColumn("output", F.col("output").cast("string")))


def original_text(output: Column, form: Column) -> Column:
    """The text that was rewritten as ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(output))


def rewriting_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lengths and digests of the rewritten documents of a folder, and of the texts rebuilt from them."""
    done = fill_in_middle(read_table(spark, folder, "documents"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
