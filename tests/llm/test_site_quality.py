"""Site posteriors against plain Python, on rows made up for the test."""

from __future__ import annotations

import math

import pytest

from sensorlake.llm import site_quality

ROWS = [("a", "x", 0.9), ("a", "x", 0.8), ("a", "x", 0.95), ("a", None, 0.6), ("b", "x", 0.1), ("b", "y", 0.2), ("b", "y", 0.15), (None, None, 0.45), ("b", "x", 0.1)]


def log_odds(p: float) -> float:
    p = min(max(p, 1e-6), 1 - 1e-6)
    return math.log(p / (1 - p))


def test_sparse_sites_shrink_towards_the_level_above(spark, monkeypatch):
    monkeypatch.setattr(site_quality, "_strength", lambda sites, mean: 3.0)
    judged = spark.createDataFrame([(k, *row, "n", 1, 2.0) for k, row in enumerate(ROWS)], "id int, host string, path string, evidence double, n string, `a.b` int, score double")
    found = site_quality.combine_sites(judged)
    assert found.columns == ["id", "host", "path", "evidence", "n", "a.b", "site_score", "score", "kept"]
    mean = sum(e for *_, e in ROWS) / len(ROWS)
    for r in found.collect():
        host = [e for k, (h, _, e) in enumerate(ROWS) if (h or "") == (r.host or "") and k != r.id]
        path = [e for k, (h, p, e) in enumerate(ROWS) if (h or "", p or "") == (r.host or "", r.path or "") and k != r.id]
        of_host = (sum(host) + 3 * mean) / (len(host) + 3)
        of_path = (sum(path) + 3 * of_host) / (len(path) + 3)
        score = 1 / (1 + math.exp(-log_odds(r.evidence) - log_odds(of_path) + log_odds(mean)))
        assert (r.site_score, r.score) == (pytest.approx(of_path), pytest.approx(score)) and r.kept == (score >= 0.5)
    assert site_quality.combine_sites(judged.limit(0)).count() == 0
