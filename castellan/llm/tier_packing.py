"""Packing of documents into training sequences of several lengths.

Every task routes its documents to context sizes: full windows are cut off first, the rest
goes to the smallest size that holds it. Long windows are filled first, with the best-fitting
shorter pieces; the last gap takes a piece cut to measure. Sequences are dealt to step groups
of near-equal token counts.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from castellan.llm.chunks import tokenizer_encoder, tokenizer_file
from castellan.llm.tables import read_table

WINDOW = 1024
SMALLEST_CONTEXT = 128
STEP_TOKENS = 32 * WINDOW
# A task packs whenever this many pieces wait, so memory doesn't follow its input.
WAITING_PIECES = 4096
END = np.zeros(1, dtype=np.uint32)
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "`offset` long, context long, step_group long")


def context_size(length: int) -> int:
    """The smallest context, a power of two from 128 to the window, that holds a piece."""
    return max(SMALLEST_CONTEXT, 1 << (length - 1).bit_length())


class Packer:
    """Fills sequences with pieces (length, doc_id, start, ids of the document)."""

    def __init__(self, task: int):
        self._pieces: list[tuple] = []
        self._sequences: list[list[tuple]] = []
        self._next_sequence = self._next_group = task << 32

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        for start in range(0, len(ids) - WINDOW + 1, WINDOW):
            self._sequences.append([(WINDOW, doc_id, start, ids)])
        rest = len(ids) % WINDOW
        if rest:
            self._insert((rest, doc_id, len(ids) - rest, ids))

    def _insert(self, piece: tuple) -> None:
        insort(self._pieces, piece, key=lambda p: p[0])

    def full(self) -> bool:
        return len(self._pieces) + len(self._sequences) >= WAITING_PIECES

    def pack(self, last: bool = False) -> list[tuple]:
        """Rows of the sequences closed now; without ``last`` a few short pieces wait on."""
        while self._pieces and (last or len(self._pieces) > 64):
            sequence = [self._pieces.pop()]
            gap = context_size(sequence[0][0]) - sequence[0][0]
            while gap and self._pieces:
                fits = bisect_right(self._pieces, gap, key=lambda p: p[0])
                piece = self._pieces.pop(max(0, fits - 1))
                if piece[0] > gap:
                    length, doc_id, start, ids = piece
                    self._insert((length - gap, doc_id, start + gap, ids))
                    piece = (gap, doc_id, start, ids)
                sequence.append(piece)
                gap -= piece[0]
            self._sequences += [sequence] if not gap else self._halve(sequence)
        rows = self._rows()
        self._sequences = []
        return rows

    @staticmethod
    def _halve(sequence: list[tuple]) -> Iterator[list[tuple]]:
        """The task's last sequence, cut into ever smaller powers of two: it needs no padding."""
        left = sum(piece[0] for piece in sequence)
        while left:
            size = room = 1 << (left.bit_length() - 1)
            part = []
            while room:
                length, doc_id, start, ids = sequence.pop(0)
                if length > room:
                    sequence.insert(0, (length - room, doc_id, start + room, ids))
                    length = room
                part.append((length, doc_id, start, ids))
                room -= length
            left -= size
            yield part

    def _rows(self) -> list[tuple]:
        """Long sequences first, each to the step group that has the fewest tokens so far."""
        sized = sorted(((sum(p[0] for p in s), k) for k, s in enumerate(self._sequences)), reverse=True)
        groups = [(0, self._next_group + k) for k in range(-(-sum(n for n, _ in sized) // STEP_TOKENS))]
        self._next_group += len(groups)
        rows = []
        for size, k in sized:
            load, group = groups[0]
            heapq.heapreplace(groups, (load + size, group))
            offset = 0
            for length, doc_id, start, ids in self._sequences[k]:
                crc = zlib.crc32(ids[start:start + length].astype("<u4").tobytes())
                rows.append((doc_id, start, length, crc, len(ids), self._next_sequence, offset, size, group))
                offset += length
            self._next_sequence += 1
        return rows


def pack_documents(docs: DataFrame, tokenizer_path: str, ranks_path: str | None = None) -> DataFrame:
    """One row per piece: its document, place in the document, sequence and place in that.

    A document's ids are those of the tokenizers file without added special tokens, then id 0;
    a null or empty text is that one id. doc_tokens counts them all. Each id lies in one
    piece, each sequence holds at most 1024 and only full powers of two occur, so nothing is
    padded. ``ranks_path`` may name the same vocabulary as a rank file. ``context`` is the sequence's length, ``step_group`` its training step. Only doc_id
    and text are read; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_encoder(tokenizer_path, ranks_path)
        packer = Packer(TaskContext.get().partitionId())
        names = [part.split()[0].strip("`") for part in SCHEMA.split(", ")]

        def rows(last: bool = False) -> pa.RecordBatch:
            columns = zip(*packer.pack(last))
            columns = [pa.array(c, pa.int64()) for c in columns] or [pa.array([], pa.int64())] * len(names)
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.texts(batch.column(1))):
                packer.add(doc_id, np.concatenate([ids, END]))
                if packer.full():
                    yield rows()
        yield rows(last=True)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                          tokenizer_file("byte_bpe_50k.tiktoken"))
