"""Fill-in-the-middle rewriting against a plain version that cuts by regular expression."""

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from castellan.llm import fill_in_middle
from corpus_rows import documents, odd_texts

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digits = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or h[2] % 100 >= 50 or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def same(docs):
    done = fill_in_middle.fill_in_middle(docs)
    rebuilt = fill_in_middle.original_text(F.col("output"), F.col("form"))
    got = done.withColumn("text", rebuilt).collect()
    given = docs.select("doc_id", "text").collect()
    expected = sorted(((r["doc_id"] or -1, *plainly(*r), r["text"] or "") for r in given), key=str)
    assert sorted(((r["doc_id"] or -1, *r[1:]) for r in got), key=str) == expected
    return {r["form"] for r in got}


def test_odd_texts(spark):
    """Blank borders, marks inside texts, half marks at cuts, wide characters (all invented)."""
    more = [" a", "a ", " ", "\t\n", "a<P>b c d", "< <S < <P x <M", "x <S y <S z <S", "é ü 語　語 \x1c a",
            "\x85 a b \x0b\x0c c", "1234567 1234567 12345678 "] * 6
    assert same(documents(spark, odd_texts() + more)) == {"plain", "psm", "spm"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_texts(spark, scale):
    same(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet")))


def test_rows_without_an_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, None), (5, "x y"), (5, "x y")], "doc_id long, text string")
    same(docs)
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
