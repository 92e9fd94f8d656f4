import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from castellan.llm import count_cache, merge_replay, tier_packing
from castellan.llm.chunks import tokenizer_file
from corpus_rows import by_id, documents, odd_texts

# Made-up texts with unusual white space, special strings, contractions and runs.
TRICKY = ["a \n\nb  c", "x \n<|endoftext|> y", "I'll  we've 's 't\t\tx\n", "  lead", "trail  \n ",
          "　　a   b", "aaaaaaa aaaa aaa", "1234567 12,5 é́ \x1c\x1d z", "<|endoftext|>",
          "A<|ENDOFTEXT|>", "a<|endoftext|>", "\n\n\n", " ", "a\r\n\r\nb", "日本語 текст 🙂🙂 नमस्ते"]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, odd_texts() + TRICKY).cache()


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_replayed_merges_equal_the_library(docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=merge_replay.SPLIT.pattern, mergeable_ranks=ranks,
                                special_tokens={})
    got, whole = by_id(merge_replay.digest_encodings(docs, path)), by_id(merge_replay.encode_texts(docs, path))
    for i, text in texts_of(docs).items():
        ids = library.encode_ordinary(text)
        assert whole[i]["ids"] == ids and bytes(whole[i]["decoded"]) == text.encode()
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_given_documents_equal_the_library(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=merge_replay.SPLIT.pattern, mergeable_ranks=ranks,
                                special_tokens={})
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    got = by_id(merge_replay.encode_texts(docs, path))
    assert all(got[i]["ids"] == library.encode_ordinary(text) for i, text in texts_of(docs).items())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_library_and_come_from_the_cache(spark, docs, scratch, name):
    tokenizer, cache = Tokenizer.from_file(tokenizer_file(name)), scratch + "/counts"
    for _ in range(2):
        got = by_id(count_cache.count_tokens(docs, tokenizer_file(name), cache, limit=900))
        for i, text in texts_of(docs).items():
            n = len(tokenizer.encode(text, add_special_tokens=False).ids)
            assert (got[i]["n_bytes"], got[i]["n_tokens"], got[i]["over_limit"]) == (len(text.encode()), n, n > 900)
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("content").distinct().count() < len(got)
    assert count_cache.count_tokens(docs.limit(0), tokenizer_file(name), cache).count() == 0


@pytest.mark.parametrize("ranks", [None, "byte_bpe_50k.tiktoken"])
def test_packing_round_trip(docs, ranks):
    path, ranks = tokenizer_file("byte_bpe_50k.json"), ranks and tokenizer_file(ranks)
    tokenizer, pieces = Tokenizer.from_file(path), {}
    rows = tier_packing.pack_documents(docs, path, ranks).collect()
    sequences, groups = {}, {}
    for row in rows:
        pieces.setdefault(row["doc_id"], []).append(row)
        sequences.setdefault(row["sequence_id"], []).append(row)
    for i, text in texts_of(docs).items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [0], dtype="<u4")
        at = 0
        for row in sorted(pieces.pop(i), key=lambda r: r["start"]):
            assert row["start"] == at and row["doc_tokens"] == len(ids)
            at += row["length"]
            assert row["ids_crc32"] == zlib.crc32(ids[row["start"]:at].tobytes())
        assert at == len(ids)
    assert not pieces
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in own]).tolist()
        assert [r["offset"] for r in own] == [0] + ends[:-1]
        assert ends[-1] == own[0]["context"] <= 1024 and ends[-1] & (ends[-1] - 1) == 0
        groups[own[0]["step_group"]] = groups.get(own[0]["step_group"], 0) + ends[-1]
    assert max(groups.values()) <= tier_packing.STEP_TOKENS + 1024
    assert tier_packing.pack_documents(docs.limit(0), path).count() == 0


def test_token_counts_with_missing_and_repeated_ids(spark, scratch):
    rows = [(1, "one two three"), (1, "one"), (2, "one two three"), (None, "four five"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = count_cache.count_tokens(docs, tokenizer_file("word_bpe_49k.json"), scratch + "/cache").collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"]) for r in got) == [
        (0, 0, 0), (0, 9, 2), (1, 3, 1), (1, 13, 3), (2, 13, 3)]
