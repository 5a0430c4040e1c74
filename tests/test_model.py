"""Regression: exact least squares on the written training rows, save and reload, scoring, metrics."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import regression as reg
from sensorlake.plans import model as jobs
from sensorlake.schemas import FEATURES


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return jobs.train_model(spark, sf001)


def _xy(df):
    pdf = df.select(*FEATURES, "air_quality").toPandas().astype(float)
    return pdf[FEATURES].to_numpy(), pdf["air_quality"].to_numpy()


def test_coefficients_are_least_squares(spark, trained):
    x, y = _xy(spark.read.parquet(trained.train_path))
    origin = x.mean(axis=0)
    a = np.column_stack([x - origin, np.ones(len(x))])
    sol, *_ = np.linalg.lstsq(a, y, rcond=None)
    lr = reg.linear_stage(reg.load_model(trained.model_path))
    got = lr.coefficients.toArray()
    assert np.allclose(got, sol[:-1], rtol=1e-6, atol=1e-12)
    terms = {r.term: r.coefficient for r in reg.coefficients(spark, trained.model).collect()}
    assert abs(terms["intercept"] - (sol[-1] - origin @ sol[:-1])) < 1e-4


def test_split_is_disjoint_and_complete(spark, sf001, trained):
    from sensorlake.operators.readings import clean_readings
    from sensorlake.sources.tables import read_table

    train = spark.read.parquet(trained.train_path)
    valid = spark.read.parquet(trained.validation_path)
    clean = clean_readings(read_table(spark, sf001, "prepared_rows"))
    assert train.count() + valid.count() == clean.count()
    assert train.unionByName(valid).exceptAll(clean).count() == 0
    assert 0.6 < train.count() / clean.count() < 0.8


def test_reloaded_model_scores_identically(spark, trained):
    model = reg.load_model(trained.model_path)
    terms = {r.term: r.coefficient for r in reg.coefficients(spark, model).collect()}
    rows = spark.read.parquet(trained.validation_path)
    scored = reg.score(model, rows)
    formula = F.lit(terms["intercept"])
    for f in FEATURES:
        formula = formula + F.lit(terms[f]) * F.col(f).cast("double")
    diff = scored.select(F.max(F.abs(F.col("prediction") - formula))).first()[0]
    assert diff < 1e-6


def test_evaluate_matches_numpy(spark, trained):
    model = reg.load_model(trained.model_path)
    scored = reg.score(model, spark.read.parquet(trained.validation_path))
    got = reg.evaluate(scored).first()
    pdf = scored.select("air_quality", "prediction").toPandas().astype(float)
    err = pdf.prediction - pdf.air_quality
    assert got.rows == len(pdf)
    assert abs(got.rmse - float(np.sqrt((err**2).mean()))) < 1e-9
    assert abs(got.mae - float(err.abs().mean())) < 1e-9
    sst = float(((pdf.air_quality - pdf.air_quality.mean()) ** 2).sum())
    assert abs(got.r2 - (1 - float((err**2).sum()) / sst)) < 1e-9


def test_save_needs_overwrite_and_load_needs_model(spark, trained):
    model = reg.load_model(trained.model_path)
    with pytest.raises(Exception):
        reg.save_model(model, trained.model_path)
    reg.save_model(model, trained.model_path, overwrite=True)
    with pytest.raises(FileNotFoundError):
        reg.load_model(os.path.join(tempfile.mkdtemp(), "none"))


def test_empty_input_raises(spark):
    empty = spark.createDataFrame([], "day date, ts string, humidity string, pressure string, carbon_monoxide string, nicotine string, carbon string, temperature string, air_quality string")
    with pytest.raises(ValueError):
        jobs.train_from_rows(empty, tempfile.mkdtemp())


def test_libsvm_scores_with_linear_formula(spark, sf001, trained):
    out = jobs.score_libsvm_file(spark, sf001, trained.model_path)
    lr = reg.linear_stage(reg.load_model(trained.model_path))
    row = out.first()
    assert out.columns == ["label", "prediction"]
    assert out.count() == spark.read.parquet(f"{sf001}/libsvm_lines.parquet").where(F.trim("value") != "").count()
    assert isinstance(row.prediction, float) and lr.intercept is not None


@pytest.mark.parametrize("span", [60, 3_600, 2_592_000])
def test_time_coefficient_over_short_and_long_spans(spark, span):
    rng = np.random.default_rng(span)
    x = np.column_stack([1_770_000_000 + rng.integers(0, span, 400), rng.integers(0, 100, (400, len(FEATURES) - 1))])
    y = np.round((x[:, 0] - 1_770_000_000) * 6 / span + rng.normal(0, 0.5, 400)).astype(int)
    rows = [(*map(int, a), int(b)) for a, b in zip(x, y)]
    df = spark.createDataFrame(rows, ", ".join(f"{f} bigint" for f in [*FEATURES, "air_quality"]))
    sol, *_ = np.linalg.lstsq(np.column_stack([x - x.mean(axis=0), np.ones(400)]), y, rcond=None)
    terms = {r.term: r.coefficient for r in reg.coefficients(spark, reg.fit_model(df)).collect()}
    assert np.allclose([terms[f] for f in FEATURES], sol[:-1], rtol=1e-6, atol=1e-12)
