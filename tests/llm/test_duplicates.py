import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from castellan.llm import circulant_minhash, golomb_dedup, sentence_spans, suffix_dedup
from castellan.llm.tables import connected_components
from corpus_rows import by_id, documents, odd_texts, sentence, text


def fold(value):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in value or "")


def shingles(value):
    words = re.findall(r"[^\x20\x09-\x0D]+", fold(value))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def components(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for x, y in linked:
        low, high = sorted((root(x), root(y)))
        parent[high] = low
    return {i: root(i) for i in ids}


def near_truth(texts_by_id):
    sets = {i: shingles(t) for i, t in texts_by_id.items()}
    ids = sorted(sets)
    links = [(x, y) for k, x in enumerate(ids) for y in ids[k + 1:]
             if sets[x] and sets[y]
             and 100 * len(sets[x] & sets[y]) >= 75 * len(sets[x] | sets[y])]
    return {i: len(s) for i, s in sets.items()}, components(ids, links)


@pytest.mark.parametrize("shift_case", ["sparse", "dense", "one", "none"])
def test_golomb_round_trip(shift_case):
    rng = np.random.default_rng(1)
    values = {"sparse": np.unique(rng.integers(0, 1 << 63, 500, dtype=np.uint64) * np.uint64(2)),
              "dense": np.arange(1000, dtype=np.uint64),
              "one": np.array([(1 << 64) - 1], dtype=np.uint64),
              "none": np.zeros(0, dtype=np.uint64)}[shift_case]
    shift, unary, rest = golomb_dedup.golomb_encode(values)
    assert (golomb_dedup.golomb_decode(len(values), shift, unary, rest) == values).all()
    if shift_case == "sparse":
        assert len(unary) + len(rest) < 0.93 * values.nbytes


def test_exact_duplicates_against_brute_force(spark):
    docs = documents(spark)
    texts = {r["doc_id"]: fold(r["text"]) for r in docs.collect()}
    got = by_id(golomb_dedup.exact_duplicates(docs))
    assert got.keys() == texts.keys()
    for i, t in texts.items():
        same = [j for j, u in texts.items() if u == t]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))
        assert got[i]["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()


def test_exact_duplicates_hot_group_and_empty_table(spark):
    docs = documents(spark, ["Copy"] * 500 + [f"t{i}" for i in range(700)])
    kept = golomb_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 701
    assert golomb_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_against_brute_force(spark):
    docs = documents(spark)
    sizes, groups = near_truth({r["doc_id"]: r["text"] for r in docs.collect()})
    got = by_id(circulant_minhash.near_duplicates(docs))
    assert {i: r["n_shingles"] for i, r in got.items()} == sizes
    assert {i: r["component_id"] for i, r in got.items()} == groups
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_near_duplicates_with_many_half_similar_texts(spark):
    """A shared half puts texts into common buckets where most pairs are no links."""
    rng = random.Random(8)
    half, texts = text(rng, 20), []
    for _ in range(25):
        own = text(rng, rng.choice([4, 8, 14]))
        texts += [half + " " + own, half + " " + own + " " + sentence(rng, 9)]
    docs = documents(spark, texts)
    _, groups = near_truth({r["doc_id"]: r["text"] for r in docs.collect()})
    got = by_id(circulant_minhash.near_duplicates(docs))
    assert {i: r["component_id"] for i, r in got.items()} == groups


def test_similar_sets_with_unlike_signatures_are_linked():
    """These two texts share six of eight shingles, but only 59 % of their smallest ranks."""
    texts = [" ".join(f"w{k}" for k in range(start, start + 11)) for start in (25525, 25526)]
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array(texts)], ["doc_id", "text"])
    rows = next(circulant_minhash._sets(iter([batch]))).to_pandas()
    links = circulant_minhash._sweep(rows.assign(bucket=0, pair=0, part=0, component=rows["doc_id"]))
    assert links.to_numpy().tolist() == [[1, 2]]


def test_near_duplicates_of_an_empty_table(spark):
    docs = documents(spark).limit(0)
    assert circulant_minhash.near_duplicates(docs).count() == 0
    assert circulant_minhash.drop_near_duplicates(docs).columns == docs.columns


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(30)] + [(500, 499), (499, 500)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == components({i for pair in links for i in pair}, links)


def test_repeated_spans(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    got = by_id(sentence_spans.drop_repeated_spans(docs))
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        row = got[7 * i + 3]
        if row["n_removed"] == 0:
            assert row["text"] == (t or "")
    shared = [i for i, t in enumerate(texts) if t and t.count("\n") == 2]
    passage = texts[shared[0]].split("\n")[1]
    assert passage in got[7 * shared[0] + 3]["text"]
    for i in shared[1:]:
        before, _, after = texts[i].split("\n")
        left = got[7 * i + 3]["text"]
        assert before in left and after in left and passage[:60] not in left and passage[-60:] not in left
    plain = range(len(texts) - 30, len(texts))
    assert all(got[7 * i + 3]["n_removed"] == 0 for i in plain)
    assert sentence_spans.drop_repeated_spans(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sentence_words", [20, 24, 45, 1000])
def test_repeated_passages_inside_sentences(spark, sentence_words):
    """Fifty-one shared words are found wherever they start, with few sentence ends or none."""
    rng = random.Random(sentence_words)

    def run(n):
        words = " ".join(sentence(rng, sentence_words) for _ in range(2 + n // sentence_words)).split()
        start = rng.randrange(sentence_words)
        return words[start:start + n]

    passages = [run(51) for _ in range(150)]
    around = [(run(30), run(30)) for _ in range(300)]
    texts = [" ".join(before + passages[i % 150] + after) for i, (before, after) in enumerate(around)]
    got = by_id(sentence_spans.drop_repeated_spans(documents(spark, texts)))
    for i, (before, after) in enumerate(around):
        left = got[7 * i + 3]["text"]
        if i < 150:
            assert left == texts[i] and got[7 * i + 3]["n_removed"] == 0
        else:
            assert left.startswith(" ".join(before)) and left.endswith(" ".join(after))
            assert len(left.split()) <= 60 + 51 - 35 and got[7 * i + 3]["n_removed"] > 0


def test_first_of_overlapping_spans_stays(spark):
    texts = ["same " * 400, "so it goes on and on. " * 40]
    got = by_id(sentence_spans.drop_repeated_spans(documents(spark, texts)))
    assert all(12 <= len(got[7 * i + 3]["text"].split()) < len(t.split()) for i, t in enumerate(texts))


def test_missing_and_repeated_ids(spark):
    """Rows without a doc_id stay and match nothing; a repeated row is no copy of itself."""
    rng = random.Random(4)
    base, other = text(rng, 30), text(rng, 25)
    rows = [(1, base), (1, base), (2, base), (3, other), (None, base), (None, other), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = golomb_dedup.exact_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["kept"]) for r in exact) == [
        (0, 0, True), (0, 0, True), (0, 0, True), (1, 2, False), (1, 2, False), (2, 2, True), (3, 3, True)]
    near = circulant_minhash.near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in near) == [
        (0, 0, True), (0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    spans = sentence_spans.drop_repeated_spans(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"] > 0) for r in spans) == [
        (0, False), (0, False), (0, False), (1, False), (1, False), (2, True), (3, False)]
    cut = suffix_dedup.remove_repeated_substrings(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in cut) == [
        (0, 0), (0, 0), (0, 0), (1, 0), (1, 0), (2, len(base)), (3, 0)]
    assert suffix_dedup.cut_repeated_substrings(docs).count() == 6


def test_near_duplicates_hash_little_text_at_once():
    texts = [" ".join(str(i * k) for i in range(8000)) for k in range(1, 61)]   # made up
    batch = pa.RecordBatch.from_arrays([pa.array(range(60)), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    try:
        assert sum(len(found) for found in circulant_minhash._sets(iter([batch]))) == 60
        assert tracemalloc.get_traced_memory()[1] < 30 << 20
    finally:
        tracemalloc.stop()
