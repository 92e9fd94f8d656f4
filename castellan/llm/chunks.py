"""Encoding every distinct piece of text once per task.

Byte-level tokenizers never merge across the borders used here: before a word with its one
leading space, and around white space. A task therefore encodes each distinct piece once and
puts the tokens of whole texts together from them.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from castellan.llm.words import _SPACE, mix64, prefix_hashes, range_hashes, text_slices

# Distinct pieces, and tokens in them, remembered by a task; beyond either it starts afresh with the next batch.
REMEMBERED = 1_000_000
REMEMBERED_TOKENS = 4_000_000
# White space other than the six ASCII characters, and the start of special strings: texts
# with either are encoded whole.
_UNUSUAL = re.compile(rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]"
                      rb"|\xe2\x81\x9f|\xe3\x80\x80|<\|")


# Split pattern of byte-level vocabularies: contractions, words, numbers, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every piece; the pieces cover the slice without gaps.

    A white-space run before a word gives its last character away: a space joins the word,
    any other character stands alone.
    """
    space = _SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    if len(data):
        turn = np.flatnonzero(space[1:] != space[:-1]) + 1
        turn = turn[~cut[turn]]
        cut[turn[space[turn]]] = True
        words = turn[~space[turn]]
        cut[words - 1] = True
        cut[words[data[words - 1] != 0x20]] = True
        raw = data.tobytes()
        for found in _UNUSUAL.finditer(raw):
            row = np.searchsorted(offsets, found.start(), "right")
            if cut[offsets[row - 1] + 1:offsets[row]].any():
                cut[offsets[row - 1] + 1:offsets[row]] = False
    return np.flatnonzero(cut[:-1])


class ChunkEncoder:
    """Gives each distinct piece a number and, on flush, its token ids."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], at_once: int = 20_000):
        self._encode, self._at_once = encode, at_once
        self._reset()

    def _reset(self) -> None:
        self._known: dict[int, int] = {}
        self._waiting: list[str] = []
        self.ids = np.zeros(0, dtype=np.uint32)
        self.counts = np.zeros(0, dtype=np.int64)

    def batch(self, column: pa.Array) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, piece numbers, per-row offsets into them) for every slice of a column."""
        if len(self._known) > REMEMBERED or len(self.ids) > REMEMBERED_TOKENS:
            self._reset()
        out = []
        for row, data, offsets in text_slices(column):
            starts = chunk_starts(data, offsets)
            ends = np.append(starts[1:], len(data))
            hashes = mix64(range_hashes(prefix_hashes(data), starts, ends))
            distinct, at, place = np.unique(hashes, return_index=True, return_inverse=True)
            numbers = np.empty(len(distinct), dtype=np.int64)
            for k, key in enumerate(distinct.tolist()):
                number = self._known.get(key)
                if number is None:
                    number = self._known[key] = len(self._known)
                    self._waiting.append(data[starts[at[k]]:ends[at[k]]].tobytes().decode())
                numbers[k] = number
            out.append((row, numbers[place].astype(np.int32), np.searchsorted(starts, offsets)))
        ids, counts = [self.ids], [self.counts]
        for k in range(0, len(self._waiting), self._at_once):
            new = self._encode(self._waiting[k:k + self._at_once])
            counts.append(np.array([len(x) for x in new], dtype=np.int64))
            ids.append(np.fromiter((i for x in new for i in x), dtype=np.uint32, count=counts[-1].sum()))
        self.ids, self.counts, self._waiting = np.concatenate(ids), np.concatenate(counts), []
        return out

    def pieces(self) -> Iterator[list[int]]:
        """The token ids of every distinct piece, by its number."""
        ends = np.cumsum(self.counts).tolist()
        return (self.ids[a:b].tolist() for a, b in zip([0, *ends[:-1]], ends))

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of every text of a column."""
        slices = self.batch(column)
        first = np.cumsum(self.counts) - self.counts
        for _, numbers, rows in slices:
            counts = self.counts[numbers]
            ends = np.cumsum(counts)
            source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(
                first[numbers] - ends + counts, counts)
            ids, ends = self.ids[source], np.append(0, ends)
            for start, end in zip(ends[rows[:-1]].tolist(), ends[rows[1:]].tolist()):
                yield ids[start:end]


@functools.lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a .json file, once per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@functools.lru_cache(maxsize=2)
def load_ranks(path: str):
    """The encoding of a rank file, once per worker process."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def tokenizer_encoder(path: str, ranks_path: str | None = None) -> ChunkEncoder:
    """Encodes with a tokenizers file, special strings as the library handles them by default.

    ``ranks_path`` may name the same vocabulary as a rank file, which encodes short pieces
    several times faster; pieces that may hold a special string still go to the tokenizer.
    """
    tokenizer = load_tokenizer(path)
    if ranks_path is not None:
        ordinary = load_ranks(ranks_path).encode_ordinary
        return ChunkEncoder(lambda texts: [
            tokenizer.encode(t, add_special_tokens=False).ids if "<|" in t else ordinary(t) for t in texts])

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for i in range(0, len(texts), 2000)
                for e in tokenizer.encode_batch(texts[i:i + 2000], add_special_tokens=False)]

    return ChunkEncoder(encode)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
