"""Air-quality model jobs over ``prepared_rows`` and ``libsvm_lines``.

Training cleans the prepared rows, splits them 70/30 with seed 49, writes
both sides, fits least squares on seven features (time in whole epoch
seconds, humidity, pressure, temperature, carbon monoxide, nicotine,
carbon) and saves the model. Evaluation and scoring read what training wrote.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import regression as reg
from sensorlake.operators.readings import clean_readings
from sensorlake.schemas import FEATURES, LABEL, PREPARED_TEXT_SCHEMA, READING_COLUMNS
from sensorlake.session import fresh_dir
from sensorlake.sources.files import parse_libsvm, read_csv_strings, read_day
from sensorlake.sources.tables import read_table, spread_narrow


@dataclass(frozen=True)
class TrainedModel:
    """Where one training run left its outputs, and the fitted model itself."""

    model_path: str
    train_path: str
    validation_path: str
    model: PipelineModel


def train_from_rows(rows: DataFrame, work: str, model_path: str | None = None, overwrite: bool = False) -> TrainedModel:
    """Clean, split, write both sides, fit on the written training rows and save the model.

    Both sides are written by one pass, partitioned by side, so the reported
    training rows are exactly the rows the model saw. Raises when no clean
    row remains.
    """
    spark = rows.sparkSession
    split = reg.split_sides(clean_readings(rows))
    if not split.select("ts").head(1):
        raise ValueError("no clean prepared reading to train on")
    split.write.partitionBy("side").parquet(f"{work}/split")
    train_path, validation_path = f"{work}/split/side=train", f"{work}/split/side=validation"
    model = reg.fit_model(spark.read.parquet(train_path))
    out = TrainedModel(model_path or f"{work}/model", train_path, validation_path, model)
    reg.save_model(model, out.model_path, overwrite=overwrite)
    return out


def train_model(spark: SparkSession, data_dir: str, model_path: str | None = None, overwrite: bool = False) -> TrainedModel:
    rows = spread_narrow(read_table(spark, data_dir, "prepared_rows"))
    return train_from_rows(rows, fresh_dir(spark, "air-quality-model"), model_path, overwrite)


def train_air_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the prepared rows and report one coefficient per term, intercept last."""
    trained = train_model(spark, data_dir)
    return reg.coefficients(spark, trained.model)


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R² of a freshly trained model on its own validation rows."""
    trained = train_model(spark, data_dir)
    return reg.evaluate(reg.score(trained.model, spark.read.parquet(trained.validation_path)))


def score_saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every clean prepared reading with the prediction of the saved model (trained first when no path is given)."""
    path = model_path or train_model(spark, data_dir).model_path
    model = reg.load_model(path)
    clean = clean_readings(spread_narrow(read_table(spark, data_dir, "prepared_rows"))).select(*READING_COLUMNS)
    return reg.score(model, clean).select(*READING_COLUMNS, "prediction")


def score_libsvm_file(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score LIBSVM lines (7 features, taken as written) with the saved model: ``label, prediction``."""
    path = model_path or train_model(spark, data_dir).model_path
    model = reg.load_model(path)
    vectors = parse_libsvm(read_table(spark, data_dir, "libsvm_lines").select("value"), len(FEATURES), names=FEATURES)
    return reg.score(model, vectors).select("label", "prediction")


def train_prepared_day(
    spark: SparkSession, data_dir: str, day: dt.date | str | None = None, root: str | None = None
) -> DataFrame:
    """Train and save the model on one prepared day only, and report its coefficients.

    The default is the day with most rows, the latest of several. With ``root``, the rows come
    from the prepared CSV folders there; a given day's folder is then the only one read. Raises when
    the day has no row or no clean one.
    """
    if root is not None and day is not None:
        chosen = read_day(spark, root, day, schema=PREPARED_TEXT_SCHEMA, header=True, escape='"')
        return reg.coefficients(spark, train_from_rows(chosen, fresh_dir(spark, "air-quality-day-model")).model)
    rows = read_table(spark, data_dir, "prepared_rows") if root is None else read_csv_strings(spark, root)
    if day is None:
        fullest = rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), F.desc("day")).first()
        if fullest is None:
            raise ValueError("no prepared day to train on")
        day = fullest.day
    chosen = rows.where(F.col("day") == F.lit(str(day)).cast("date"))
    return reg.coefficients(spark, train_from_rows(spread_narrow(chosen), fresh_dir(spark, "air-quality-day-model")).model)


def train_grade_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree that predicts the grade as a class, and count its predictions on validation rows.

    Cleaning and split are those of the regression; both sides and the model are
    written to a fresh folder. One row per pair of true and predicted grade.
    """
    work = fresh_dir(spark, "grade-classifier")
    split = reg.split_sides(clean_readings(spread_narrow(read_table(spark, data_dir, "prepared_rows"))))
    split.write.partitionBy("side").parquet(f"{work}/split")
    train = spark.read.parquet(f"{work}/split/side=train")
    grades = StringIndexer(inputCol=LABEL, outputCol="grade_class").fit(train)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        DecisionTreeClassifier(labelCol="grade_class", featuresCol="features", predictionCol="class", maxDepth=10, maxBins=128, seed=reg.SPLIT_SEED),
        IndexToString(inputCol="class", outputCol="grade", labels=grades.labels),
    ]).fit(grades.transform(train))
    reg.save_model(model, f"{work}/model")
    scored = model.transform(spark.read.parquet(f"{work}/split/side=validation"))
    return scored.groupBy(LABEL, F.col("grade").cast("int").alias("prediction")).agg(F.count(F.lit(1)).alias("rows"))
