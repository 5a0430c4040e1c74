"""Prepare a corpus for training: drop what is unfit, keep one of each group of copies, and encode the rest.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps
with their own columns; the last one adds the encoded texts. ``run`` stores the
result of each stage as Parquet before the next one reads it, so a lost executor
never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.byte_bpe import VOCABULARY, encode
from sensorlake.llm.decontamination import without_benchmark_passages
from sensorlake.llm.language_id import in_known_language, learn_languages
from sensorlake.llm.ngram_join import one_of_each_group
from sensorlake.llm.rows import packed, unpacked
from sensorlake.llm.toxicity import learn_toxicity, not_toxic
from sensorlake.session import fresh_dir
from sensorlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return not_toxic(docs, learn_toxicity(docs, read_table(spark, data_dir, "labels")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written mainly in one of the languages that the corpus labels."""
    return in_known_language(docs, learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with ``token_ids``, ``n_tokens`` and whether the identifiers give back the text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    kept = [c for c in docs.columns if c not in ("token_ids", "n_tokens", "round_trip")]
    encoded = encode(packed(docs.select([F.col(f"`{c}`") for c in kept])), path, check=True, keep=["row", "text"])
    return unpacked(encoded, kept, "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "round_trip")


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
