"""Token counts from a cache of digests.

Counts are stored by the digest of the normalised text and that of the tokenizer file. Only
distinct texts without a stored count are encoded, and their counts join the cache.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from castellan.llm.chunks import tokenizer_encoder, tokenizer_file
from castellan.llm.golomb_dedup import normalised
from castellan.llm.tables import BROADCAST_ROWS, broadcast_if_small, read_table, stored
from castellan.session import scratch_dir

CACHE_SCHEMA = "content binary, version string, n_tokens long"


def _lower_cases(tokenizer: bytes) -> bool:
    """Whether the tokenizer itself ignores letter case, so that counts may be shared."""
    normalizer = json.loads(tokenizer).get("normalizer") or {}
    return any(x.get("type") == "Lowercase" for x in normalizer.get("normalizers", [normalizer]))


def _read_cache(spark: SparkSession, path: str, version: str) -> DataFrame:
    try:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    # Two jobs that appended at the same time may both have stored a text.
    return cache.where(F.col("version") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every document.

    The tokenizer is a ``tokenizers`` .json file, used without added special tokens. A null
    text counts as empty; rows may lack a doc_id or repeat one. Only doc_id and text are read. ``cache_path`` is a
    table in a folder that all executors share; it is made on first use and only ever grows.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        tokenizer = file.read()
    version = hashlib.sha256(tokenizer).hexdigest()
    text = F.coalesce("text", F.lit(""))
    # Special strings are matched by case, so texts that may hold one keep theirs.
    content = F.when(text.contains("<|"), text).otherwise(normalised()) if _lower_cases(tokenizer) else text
    digests = stored(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                                 F.unhex(F.sha2(content, 256)).alias("content")), "count-digests")
    cached = _read_cache(spark, cache_path, version)
    heads = (digests.join(cached, "content", "left_anti").groupBy("content")
             .agg(F.min("doc_id").alias("doc_id")))
    heads = stored(heads, "count-misses")
    others = stored(digests.select("doc_id").join(heads, "doc_id", "left_anti"), "count-known")
    texts = docs.select("doc_id", "text", content.alias("content"))
    if others.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        texts = texts.join(F.broadcast(others), "doc_id", "left_anti")
    else:
        texts = (texts.join(broadcast_if_small(heads.select("doc_id")), "doc_id", "left_semi")
                 .unionByName(texts.where("doc_id is null")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_encoder(tokenizer_path)
        for batch in batches:
            counts = [np.zeros(0, dtype=np.int64)]
            for _, numbers, rows in encoder.batch(batch.column(1)):
                sums = np.append(0, np.cumsum(encoder.counts[numbers]))
                counts.append(sums[rows[1:]] - sums[rows[:-1]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(counts))],
                                             ["content", "n_tokens"])

    (texts.select(F.unhex(F.sha2("content", 256)).alias("content"), "text")
     .mapInArrow(count, "content binary, n_tokens long")
     .select("content", F.lit(version).alias("version"), "n_tokens")
     .write.mode("append").parquet(cache_path))
    return (digests.join(_read_cache(spark, cache_path, version), "content")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents of a folder, with a cache of this run's own."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"),
                        scratch_dir(spark, "token-counts"))
