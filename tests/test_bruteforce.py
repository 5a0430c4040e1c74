"""Jobs without expected-result SQL, checked against plain-Python versions on the small tables."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from sensorlake.plans import archive, topics


def _python_valid(raw: bytes | None) -> bool:
    if raw is None:
        return False
    try:
        json.loads(raw.decode("utf-8"))
        return True
    except (UnicodeDecodeError, ValueError):
        return False


def test_message_validity_matches_python(spark, sf0001, tmp_path):
    want = {}
    for table in ("batch_messages", "record_messages"):
        for r in spark.read.parquet(f"{sf0001}/{table}.parquet").select("topic", "partition", "offset", "value").toLocalIterator():
            want[(r.topic, r.partition, r.offset)] = _python_valid(r.value)
    quarantine = str(tmp_path / "checked")
    got = {(r.topic, r.partition, r.offset): r.valid for r in topics.message_validity(spark, sf0001, quarantine).collect()}
    assert got == want
    held = spark.read.parquet(f"{quarantine}/valid=false")
    assert held.count() == sum(not v for v in want.values())
    assert held.where(F.col("topic").isNull() | F.col("offset").isNull()).count() == 0


def test_latest_readings_match_python(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/reading_archive.parquet").select(F.unix_micros("timestamp").alias("us")).collect()
    want = sorted((r.us for r in rows if r.us is not None), reverse=True)[:10]
    got = sorted((r.us for r in archive.latest_readings(spark, sf0001).select(F.unix_micros("timestamp").alias("us")).collect()), reverse=True)
    assert got == want


def test_word_counts_match_python_split(spark, sf001):
    from collections import Counter

    from sensorlake.plans import text

    lines = [r.value for r in spark.read.parquet(f"{sf001}/text_lines.parquet").select("value").toLocalIterator()]
    want = Counter(w for line in lines for w in line.split())
    got = {r.word: r["count"] for r in text.word_counts(spark, sf001).collect()}
    assert got == dict(want)
    phrase = Counter(w for line in lines if "There are" in line for w in line.split())
    joined = {r.word: (r["count"], r.phrase_count) for r in text.phrase_word_counts(spark, sf001).collect()}
    assert joined == {w: (want[w], n) for w, n in phrase.items()}


def test_line_stats_do_not_depend_on_partitions(spark, sf001):
    from sensorlake.plans import text

    rows = {tuple(text.line_stats(spark, sf001, n).first()) for n in (1, 3, 10, 37)}
    values = [r.value for r in spark.read.parquet(f"{sf001}/text_lines.parquet").select("value").collect()]
    assert rows == {(len(values), sum(1 for v in values if len(v) > 0))}
    assert not spark.sparkContext._jsc.getPersistentRDDs().values()


def test_streams_match_batch_on_odd_tables(spark, odd):
    from sensorlake.plans import streams, topics

    landed = {(r.partition, r.offset): (str(r.day), r.value) for r in streams.land_raw(spark, odd).collect()}
    batches = spark.read.parquet(f"{odd}/batch_messages.parquet").collect()
    want = {}
    for r in batches:
        if _python_valid(r.value):
            day = r.timestamp.astimezone(dt.timezone.utc).date().isoformat() if r.timestamp.tzinfo else r.timestamp.date().isoformat()
            want[(r.partition, r.offset)] = (day, r.value.decode("utf-8"))
    assert landed == want
    latest = {str(r.day): (r.partition, r.offset) for r in streams.latest_per_day(spark, odd).collect()}
    best: dict = {}
    for r in batches:
        if _python_valid(r.value):
            day = want[(r.partition, r.offset)][0]
            key = (r.timestamp, r.partition, r.offset)
            if day not in best or key > best[day]:
                best[day] = key
    assert latest == {d: (k[1], k[2]) for d, k in best.items()}
    validity = topics.message_validity(spark, odd).where("topic = 'sensor-batches' AND valid").count()
    assert validity == len(want)


def test_message_latency_against_exact_ranks(spark, sf001):
    import numpy as np

    from sensorlake.functions.parsing import utc_day, wall_clock_to_epoch_millis
    from sensorlake.plans import topics

    readings = topics.batch_readings(spark, sf001)
    msgs = spark.read.parquet(f"{sf001}/batch_messages.parquet").select(
        "partition", "offset", F.unix_millis("timestamp").alias("broker_ms")
    ).dropDuplicates(["partition", "offset"])

    days = spark.read.parquet(f"{sf001}/batch_messages.parquet").select(
        "partition", "offset", utc_day("timestamp").alias("day")
    ).dropDuplicates(["partition", "offset"])
    joined = readings.join(msgs, ["partition", "offset"]).join(days, ["partition", "offset"])
    rows = joined.select("day", ((F.col("broker_ms") - wall_clock_to_epoch_millis("ts")) / 1000.0).alias("d")).collect()
    exact: dict = {}
    for r in rows:
        if r.d is not None:
            exact.setdefault(r.day, []).append(r.d)
    got = {r.day: r for r in topics.message_latency(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, values in exact.items():
        v = np.sort(np.array(values))
        row = got[day]
        assert row.readings == len(v) and row.max_delay_s == v[-1]
        for q, est in ((0.5, row.median_delay_s), (0.95, row.p95_delay_s)):
            rank = np.searchsorted(v, est, side="right") / len(v)
            assert est in set(v) and abs(rank - q) <= 0.01 + 1 / len(v)


def test_record_sensor_coverage_matches_python(spark, odd):
    from collections import Counter

    from sensorlake.operators.messages import parse_records
    from sensorlake.plans import archive

    day_us = 86_400_000_000
    msgs = spark.read.parquet(f"{odd}/record_messages.parquet").select(
        "partition", "offset", F.unix_micros("timestamp").alias("broker"), "value"
    )
    recs = parse_records(msgs).select(
        "partition", "offset", "broker", "sensor_id", F.unix_micros("timestamp").alias("us"), "malformed"
    ).collect()
    once = {(r.partition, r.offset): r for r in recs}.values()
    sent = Counter(
        ((r.us // day_us) if r.us is not None and r.us <= r.broker + day_us else None, r.sensor_id)
        for r in once if not r.malformed and r.sensor_id is not None
    )
    arch = spark.read.parquet(f"{odd}/reading_archive.parquet").select("sensor_id", F.unix_micros("timestamp").alias("us")).collect()
    have = {(r.us // day_us, r.sensor_id) for r in arch if r.sensor_id is not None and r.us is not None}
    want = {k: n for k, n in sent.items() if k not in have}
    out = archive.record_sensor_coverage(spark, odd).collect()
    got = {((r.day - dt.date(1970, 1, 1)).days if r.day else None, r.sensor_id): r.records for r in out}
    assert got == want and any(k[0] is None for k in got)
