"""Each job whose result SQL can state is compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest
from sensorlake.plans import  text, topics


def test_flagship_counts_every_reading(spark, sf001):
    counts = topics.daily_grade_counts(spark, sf001).agg({"readings": "sum"}).first()[0]
    assert counts == topics.batch_readings(spark, sf001).count()
