"""Judge documents by their own text and by the sites they come from.

A classifier gives the evidence of each text. Hosts and the paths below them are
judged by the mean evidence of their documents, shrunk towards the level above:
a path with few documents is taken to be like its host, and a host with few like
the whole corpus. How strongly is estimated from how much the sites differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.arrays import blocks, texts
from sensorlake.llm.quality_rules import rule_counts
from sensorlake.llm.samples import labelled_sample
from sensorlake.session import fresh_dir
from sensorlake.sources.tables import read_table


class Classifier(NamedTuple):
    """Logistic regression on standardised text statistics."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray


def _statistics(column: pa.Array) -> np.ndarray:
    counts, shape = rule_counts(texts(column))
    return np.column_stack([shape, np.log1p(counts[:, 0]), counts[:, 0] < 20])


def _design(known: Classifier, rows: np.ndarray) -> np.ndarray:
    scaled = np.clip((rows - known.mean) / known.spread, -5, 5)
    return np.column_stack([np.ones(len(rows)), scaled, scaled**2])


def fit_classifier(sample: pa.Table, rounds: int = 30) -> Classifier:
    """Fit ``label`` (1 for good) from the texts of ``sample`` by regularised Newton steps."""
    parts = [(_statistics(b.column("text")), b.column("label").to_numpy()) for b in blocks(iter(sample.combine_chunks().to_batches()))]
    width = _statistics(pa.array([""])).shape[1]
    rows = np.concatenate([np.zeros((0, width)), *(p[0] for p in parts)])
    label = np.concatenate([np.zeros(0), *(p[1] for p in parts)])
    if not len(rows):
        return Classifier(np.zeros(width), np.ones(width), np.zeros(2 * width + 1))
    known = Classifier(rows.mean(axis=0), np.maximum(rows.std(axis=0), 1e-6), np.zeros(2 * width + 1))
    design, weights = _design(known, rows), known.weights
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (label - chance) - weights
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return known._replace(weights=weights)


def text_evidence(docs: DataFrame, known: Classifier, column: str = "text") -> DataFrame:
    """``docs`` without ``column`` and with ``evidence``, the chance that the text alone is good."""
    names = [c for c in docs.columns if c not in (column, "evidence")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, column):
            odds = _design(known, _statistics(batch.column(column))) @ known.weights
            chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(chance)], names=[*names, "evidence"])

    return docs.mapInArrow(judge, T.StructType([*(docs.schema[c] for c in names), T.StructField("evidence", T.DoubleType())]))


def _strength(sites: DataFrame, mean: float) -> float:
    """How many documents the level above is worth, from the spread of site means beyond chance."""
    row = sites.agg(
        F.sum(F.col("n") * (F.col("total") / F.col("n") - mean) ** 2).alias("between"),
        F.sum(F.col("squares") - F.col("total") ** 2 / F.col("n")).alias("within"),
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("nn"), F.count("*").alias("sites"),
    ).first()
    if row["sites"] < 2 or row["n"] <= row["sites"]:
        return 10.0
    within = row["within"] / (row["n"] - row["sites"])
    spread = (row["between"] - (row["sites"] - 1) * within) / (row["n"] - row["nn"] / row["n"])
    return float(min(1e4, max(1.0, within / spread))) if spread > 0 else 1e4


def _log_odds(chance: Column) -> Column:
    held = F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(held / (1 - held))


def combine_sites(judged: DataFrame) -> DataFrame:
    """``judged`` (``host``, ``path``, ``evidence``) with ``site_score``, ``score`` and ``kept``.

    ``judged`` is read several times, so it should be a stored table. A document
    does not count towards its own site. Null hosts and paths are sites of their
    own; an empty table gives an empty result. Columns named like the results are replaced.
    """
    key = [F.coalesce("host", F.lit("")).alias("host_key"), F.coalesce("path", F.lit("")).alias("path_key")]
    sums = [F.count("*").alias("n"), F.sum("evidence").alias("total"), F.sum(F.col("evidence") ** 2).alias("squares")]
    paths = judged.select(*key, "evidence").groupBy("host_key", "path_key").agg(*sums)
    hosts = paths.groupBy("host_key").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    whole = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
    mean = 0.5 if whole is None else whole
    of_host, of_path = _strength(hosts, mean), _strength(paths, mean)
    hosts = hosts.select("host_key", F.col("n").alias("host_n"), F.col("total").alias("host_total"))
    sites = paths.join(hosts, "host_key").drop("squares")
    # The rows travel as one value, so no name of theirs can clash.
    row = F.struct(*[F.col(f"`{c}`") for c in judged.columns if c not in ("site_score", "score", "kept")]).alias("row")
    joined = judged.select(row, "evidence", *key).join(sites, ["host_key", "path_key"])
    host = (F.col("host_total") - F.col("evidence") + of_host * mean) / (F.col("host_n") - 1 + of_host)
    path = (F.col("total") - F.col("evidence") + of_path * host) / (F.col("n") - 1 + of_path)
    odds = _log_odds(F.col("evidence")) + _log_odds(path) - _log_odds(F.lit(mean))
    score = 1 / (1 + F.exp(-odds))
    return joined.select("row.*", path.alias("site_score"), score.alias("score"), (score >= 0.5).alias("kept"))


def document_site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and its site.

    The source is the host, and its language sections are the paths.
    """
    docs = read_table(spark, data_dir, "documents")
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", 3000, 50_000)
    known = fit_classifier(sample.orderBy("doc_id").toArrow())
    path = fresh_dir(spark, "text-evidence")
    columns = docs.select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), "text")
    text_evidence(columns, known).write.parquet(path)
    return combine_sites(spark.read.parquet(path)).select("doc_id", "score", "kept", "evidence", "site_score")
