import math
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from castellan.llm import interpolated_lm
from corpus_rows import by_id, documents


def tokens(value):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in value or "")
    return re.findall(r"[^\x20\x09-\x0D]+", folded) + [None]


@pytest.mark.parametrize("given", [False, True])
def test_base_score_and_held_out_gain(spark, monkeypatch, given):
    if given:
        docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    else:
        docs = documents(spark)
        monkeypatch.setattr(interpolated_lm, "BLOCK_WORDS", 500)
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    got = by_id(interpolated_lm.score_texts(docs, out))
    words = {r["doc_id"]: tokens(r["text"]) for r in docs.collect()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in words}
    counts = Counter(w for i, own in words.items() if not held[i] for w in own)
    n, v = sum(counts.values()), len(counts)
    assert got.keys() == words.keys()
    for i, own in words.items():
        row = got[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held[i], len(own), n)
        assert row["n_known"] == sum(counts[w] > 0 for w in own)
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert row["score"] <= 0
    unseen = [r for i, r in got.items() if held[i]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_scores_equal_a_plain_model(spark, monkeypatch):
    """Scores of all texts from dictionaries of counts; after each context the probabilities add up to one."""
    monkeypatch.setattr(interpolated_lm, "BLOCK_WORDS", 300)
    monkeypatch.setattr(interpolated_lm, "OWNED_KEYS", 500)
    fit, found = interpolated_lm.fit_weights, []
    monkeypatch.setattr(interpolated_lm, "fit_weights", lambda *given: found.append(fit(*given)) or found[-1])
    docs = documents(spark)
    held = F.coalesce(F.col("doc_id") % 4 == 1, F.lit(False))
    got = by_id(interpolated_lm.score_texts(docs, held))
    texts = {r["doc_id"]: tokens(r["text"]) for r in docs.collect()}
    learned = [own for i, own in texts.items() if i % 4 != 1]
    words = Counter(w for own in learned for w in own)
    pairs = Counter(pair for own in learned for pair in zip([None, *own], own))
    n, [weights] = sum(words.values()), found

    def probability(before, word):
        mix = weights[words[before].bit_length()]
        return (mix[0] * pairs[before, word] / max(words[before], 1) + mix[1] * words[word] / n
                + mix[2] / (len(words) + 1))

    for i, own in texts.items():
        expected = sum(math.log10(probability(*pair)) for pair in zip([None, *own], own))
        assert math.isclose(got[i]["score"], expected, rel_tol=1e-9)
    for before in [None, "same", "one", *list(words)[:40]]:
        assert math.isclose(sum(probability(before, w) for w in [*words, "never seen"]), 1, rel_tol=1e-9)


def test_empty_table(spark):
    assert interpolated_lm.score_texts(documents(spark).limit(0), F.lit(False)).count() == 0
