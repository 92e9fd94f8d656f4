import hashlib
import random

import numpy as np

from castellan.llm import suffix_dedup
from corpus_rows import by_id, documents, odd_texts, text


def truth(texts):
    """Every 100-byte string in order of its start, in plain Python."""
    seen, out = set(), {}
    for i, value in texts:
        data = (value or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(np.frombuffer(data, dtype=np.uint8)[~gone])
        out[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def check(docs):
    expected = truth([(r["doc_id"], r["text"]) for r in docs.orderBy("doc_id").collect()])
    got = {i: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest())
           for i, r in by_id(suffix_dedup.remove_repeated_substrings(docs)).items()}
    assert got == expected


def test_against_brute_force(spark, monkeypatch):
    rng = random.Random(9)
    # Made-up passages cut at every length around the limit, periodic texts and edited copies.
    passage = text(rng, 12)
    cuts = [text(rng, 1)[:rng.randint(0, 40)] + passage[a:a + n] + text(rng, 1)
            for n in (98, 99, 100, 101, 130, 250) for a in (0, 1, 37)]
    docs = documents(spark, odd_texts() + cuts + ["ab" * 300, "é" * 120, "xyz" * 90 + passage[:300]])
    check(docs)
    monkeypatch.setattr(suffix_dedup, "COMMON_ANCHOR", 3)
    check(docs)


def test_cut_documents_keep_their_columns(spark):
    docs = documents(spark)
    cut = suffix_dedup.cut_repeated_substrings(docs)
    assert cut.columns == docs.columns
    assert all(r["n_chars"] == len(r["text"]) for r in cut.where("text is not null").collect())
    assert suffix_dedup.remove_repeated_substrings(docs.limit(0)).count() == 0


def test_suffix_sort_equals_a_plain_sort():
    rng = np.random.default_rng(6)
    data = rng.integers(97, 99, 400).astype(np.uint8)
    starts, limits = rng.integers(0, 380, 300), rng.integers(0, 20, 300)
    group = np.sort(rng.integers(0, 9, 300))
    order, shared = suffix_dedup.Suffixes(data, starts, limits).sort(group)
    suffixes = [(g, bytes(data[s:s + n])) for g, s, n in zip(group, starts, limits)]
    assert [suffixes[i] for i in order] == sorted(suffixes)
    for k in range(1, 300):
        (g, x), (h, y) = suffixes[order[k - 1]], suffixes[order[k]]
        same = next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))
        assert shared[k] == (same if g == h else -1)
