"""Byte-level BPE by replaying merges over a corpus.

The distinct words of a batch lie side by side as symbols. An index from token pair to
positions applies each merge, in rank order, to all its places at once and then looks only
at their neighbours. Texts are put together from the words' tokens and decoded again.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from castellan.llm.chunks import REMEMBERED, SPLIT_PATTERN, ChunkEncoder, tokenizer_file
from castellan.llm.tables import read_table

SPLIT = regex.compile(SPLIT_PATTERN)
NO_MERGE = np.int64(1) << 40


class MergeTable:
    """Token ids of a rank file and the id that every mergeable pair of tokens turns into."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {(ranks[token[:k]] << 32) | ranks[token[k:]]: rank
                 for token, rank in ranks.items() for k in range(1, len(token))
                 if token[:k] in ranks and token[k:] in ranks}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two neighbouring tokens merge, or NO_MERGE."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], NO_MERGE)

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of every non-empty word."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        n = len(data)
        symbols = np.append(self.of_byte[data], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        ends = np.cumsum([len(w) for w in words])
        after[ends - 1] = n                       # n stands for "no neighbour"
        before[np.append(0, ends[:-1])] = n
        pair_rank = np.full(n + 1, NO_MERGE)
        places: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def enlist(positions: np.ndarray) -> None:
            found = pair_rank[positions] = np.where(
                after[positions] < n, self.rank(symbols[positions], symbols[after[positions]]), NO_MERGE)
            positions, found = positions[found < NO_MERGE], found[found < NO_MERGE]
            order = np.argsort(found, kind="stable")
            positions, found = positions[order], found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for some in np.split(positions, cuts) if len(positions) else ():
                rank = int(pair_rank[some[0]])
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(ranks, rank)
                places[rank].append(some)

        enlist(np.arange(n))
        while ranks:
            rank = heapq.heappop(ranks)
            at = places.pop(rank)
            at = np.unique(np.concatenate(at)) if len(at) > 1 else at[0]
            at = at[pair_rank[at] == rank]
            if len(at) > 1:
                chained = np.append(False, after[at[:-1]] == at[1:])
                if chained.any():                 # a run such as "aaaa" merges every other pair
                    index = np.arange(len(at))
                    run = np.maximum.accumulate(np.where(chained, 0, index))
                    at = at[(index - run) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at] = rank
            pair_rank[gone] = NO_MERGE
            symbols[gone] = -1
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            enlist(np.unique(np.concatenate([at, left[left < n]])))
        kept = symbols[:n] >= 0
        tokens = symbols[:n][kept].tolist()
        cuts = np.append(0, np.cumsum(kept)[ends - 1]).tolist()
        return [tokens[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


@functools.lru_cache(maxsize=2)
def load_merges(path: str) -> MergeTable:
    return MergeTable(path)


def replay_encoder(path: str) -> ChunkEncoder:
    """Encodes with a rank file; every match of the split pattern separately."""
    merges = load_merges(path)

    def encode(texts: list[str]) -> list[list[int]]:
        split = [[w.encode() for w in SPLIT.findall(text)] for text in texts]
        words = list({w for some in split for w in some})
        tokens = dict(zip(words, merges.encode(words)))
        return [[i for w in some for i in tokens[w]] for some in split]

    return ChunkEncoder(encode, at_once=REMEMBERED)


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids array<int>, decoded binary) for every document; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bytes_of = replay_encoder(ranks_path), load_merges(ranks_path).bytes_of
        for batch in batches:
            ids = [x.tolist() for x in encoder.texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32())),
                 pa.array([b"".join(map(bytes_of.__getitem__, x)) for x in ids], pa.binary())],
                ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def digest_encodings(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every document.

    The digests cover the decimal ids joined by commas and the bytes decoded from them. A null
    text counts as empty. Only doc_id and text are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bytes_of = replay_encoder(ranks_path), load_merges(ranks_path).bytes_of
        for batch in batches:
            slices = encoder.batch(batch.column(1))
            listed = ["".join(f"{i}," for i in ids).encode() for ids in encoder.pieces()]
            decoded = [b"".join(map(bytes_of.__getitem__, ids)) for ids in encoder.pieces()]
            totals, of_ids, of_bytes = [], [], []
            for _, numbers, rows in slices:
                sums = np.append(0, np.cumsum(encoder.counts[numbers]))
                totals += (sums[rows[1:]] - sums[rows[:-1]]).tolist()
                numbers = numbers.tolist()
                for start, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
                    own = numbers[start:end]
                    of_ids.append(hashlib.sha256(b"".join(map(listed.__getitem__, own))[:-1]).hexdigest())
                    of_bytes.append(hashlib.sha256(b"".join(map(decoded.__getitem__, own))).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(of_ids), pa.array(of_bytes)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding digests of all documents of a folder with the multilingual ranks."""
    return digest_encodings(read_table(spark, folder, "documents"),
                            tokenizer_file("byte_bpe_multi_50k.tiktoken"))
