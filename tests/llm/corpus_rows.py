"""Small tables of made-up text for the tests of the training-data operators."""

import random

SYLLABLES = "ba do ke li mu na po ri su ta ve zo".split()


def sentence(rng, n):
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
    return " ".join(words).capitalize() + "."


def text(rng, n_sentences):
    return " ".join(sentence(rng, rng.randint(4, 12)) for _ in range(n_sentences))


def odd_texts():
    """Nulls, empty, blank, short, repeated, non-Latin and long texts (all invented)."""
    rng = random.Random(5)
    base = text(rng, 20)
    words = base.split()
    near = [" ".join(w if rng.random() > 0.02 else "changed" for w in words) for _ in range(12)]
    far = [" ".join(w if rng.random() > 0.12 else "other" for w in words) for _ in range(6)]
    passage = text(rng, 8)
    shared = [text(rng, 4) + "\n" + passage + "\n" + text(rng, 5) for _ in range(5)]
    plain = [text(rng, rng.randint(1, 30)) for _ in range(30)]
    return ([None, "", "   \n", "one", "One", "ONE two", "one TWO", "É é", "é É", "語 語 語 語 語 語",
             "same " * 400, "same " * 300, base, base, base.upper(), text(rng, 3000), "a" * 5000]
            + near + far + shared + plain)


def documents(spark, texts=None):
    """The texts as a table with extra columns whose names also occur in the results."""
    texts = odd_texts() if texts is None else texts
    rows = [(7 * i + 3, t, None, "s", i, "x", True) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, "
              "component_id string, kept boolean").repartition(5)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}
