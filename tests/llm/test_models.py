import os
import random

import numpy as np

from castellan.llm import byte_language, lattice_links
from corpus_rows import by_id, documents


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    network = byte_language.ByteNetwork(3, hidden=4, kind=np.float64)
    windows, classes = rng.integers(0, 5, (7, 6)), rng.integers(0, 3, 6)
    _, grads = network.gradients(windows, classes)
    for weights, grad in zip(network.weights, grads):
        for at in rng.choice(weights.size, 12):
            place = np.unravel_index(at % (60 if weights.ndim == 3 and weights.shape[1] == 256 else weights.size),
                                     weights.shape)
            losses = []
            for step in (1e-5, -2e-5):
                weights[place] += step
                losses.append(network.gradients(windows, classes)[0])
            weights[place] += 1e-5
            assert abs((losses[0] - losses[1]) / 2e-5 - grad[place]) < 1e-6


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    got = by_id(byte_language.language_report(spark, folder))
    assert got.keys() == truth.keys()
    unseen = [i for i, r in got.items() if r["held_out"] and r["lang_pred"] != "und"]
    assert len(unseen) > 100
    assert sum(got[i]["lang_pred"] == truth[i] for i in unseen) / len(unseen) >= 0.93
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_odd_texts_and_tables_without_labels(spark):
    # Made-up words of two invented languages.
    rng = random.Random(2)
    texts = [" ".join(rng.choices(words, k=60)) for words in (["blor", "blim"], ["quay", "quex"]) * 40]
    docs = documents(spark, texts + [None, "", "12 34 !?", "Ж", "blor " * 9000])
    assert {r["lang_pred"] for r in byte_language.identify_languages(
        docs, *byte_language.train_on(docs)).collect()} == {"und"}
    labelled = docs.withColumn("lang", docs["text"].substr(1, 1))
    got = by_id(byte_language.identify_languages(docs, *byte_language.train_on(labelled.where("n_chars < 80"))))
    assert [got[7 * i + 3]["lang_pred"] for i in range(80)] == ["b", "q"] * 40
    assert [got[7 * i + 3]["lang_pred"] for i in (80, 81, 82)] == ["und"] * 3
    assert got[7 * 84 + 3]["lang_pred"] == "b"
    assert byte_language.keep_identified(docs.limit(0)).count() == 0


def test_texts_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "语言", None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in byte_language.keep_identified(docs).collect()) == [1, 4]


def test_links_against_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    heads = rng.normal(size=(30, 32))
    rows = []
    for i in range(900):
        vector = heads[min(i % 90, 29)] + rng.normal(size=32) * rng.choice([0.05, 0.2, 0.27])
        rows.append((3 * i + 1, [float(x) for x in vector.astype(np.float32)], i % 2, "other"))
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [float("inf")] + [1.0] * 31,
           rows[0][1][:16], [x * 1e30 for x in rows[0][1]]]
    rows += [(5000 + k, v, 0, "odd") for k, v in enumerate(odd)] + [(6000, rows[0][1], None, "no label")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links string")
    got = by_id(lattice_links.linked_embeddings(frame).withColumnRenamed("vec_id", "doc_id"))
    assert len(got) == len(rows)

    good = [r for r in rows if r[0] < 5000 or r[0] == 5007]
    unit = np.array([np.array(r[1]) / np.abs(r[1]).max() for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    found = sum(got[r[0]]["n_links"] for r in good)
    assert 0.99 * linked.sum() <= found <= linked.sum()
    assert all(got[r[0]]["n_links"] <= n for r, n in zip(good, linked.sum(axis=1)))
    for i in (*range(5000, 5007), 6000):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
    low = np.array([r[0] for r in good])
    for _ in range(30):
        low = np.minimum(low, np.where(linked, low, low.max()).min(axis=1))
    assert np.mean([got[r[0]]["component_id"] == x for r, x in zip(good, low)]) > 0.99

    monkeypatch.setattr(lattice_links, "BLOCK", 40)   # large cells are compared in parts
    parts = by_id(lattice_links.linked_embeddings(frame).withColumnRenamed("vec_id", "doc_id"))
    assert parts == got
    assert lattice_links.linked_embeddings(frame.limit(0)).count() == 0
