"""Air-quality regression with MLlib: split, assemble, fit, save, reload, score and evaluate.

The model is ordinary least squares (no regularisation, with intercept)
solved from the normal equations: executors aggregate the feature
cross-products in one pass and the driver solves a 7x7 system.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.sampling import hash_split, hash_unit
from sensorlake.schemas import FEATURES, LABEL

SPLIT_SEED = 49
TRAIN_FRACTION = 0.7
TIME = "ts"
_SINCE = "_sl_since"


def train_validation_split(df: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete training and validation sides (about ``fraction`` for training).

    The side of a row is a seeded hash of its values, so the split does not
    depend on partitioning and a recomputed partition splits the same way.
    Identical rows share a side, which keeps copies of a reading from
    appearing on both sides.
    """
    return hash_split(df, df.columns, seed, fraction)


def split_sides(df: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION, out: str = "side") -> DataFrame:
    """Tag every row with ``train`` or ``validation`` by the same seeded hash as ``train_validation_split``."""
    u = hash_unit(df.columns, seed)
    return df.withColumn(out, F.when(u < fraction, F.lit("train")).otherwise(F.lit("validation")))


def assemble_features(df: DataFrame, features: list[str] = FEATURES, out: str = "features") -> DataFrame:
    """Gather the feature columns, in order, into one vector column."""
    return VectorAssembler(inputCols=features, outputCol=out).transform(df)


def regression_pipeline(features: list[str] = FEATURES, label: str = LABEL, max_iter: int = 10, origin: int = 0) -> Pipeline:
    """Vector assembly followed by least-squares linear regression.

    Times enter as seconds since ``origin``. Epoch seconds are so large beside
    their spread over an hour or a day that their squares would lose it.
    """
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {TIME} - {origin} AS {_SINCE} FROM __THIS__"),
            VectorAssembler(inputCols=[_SINCE if f == TIME else f for f in features], outputCol="features"),
            LinearRegression(
                featuresCol="features",
                labelCol=label,
                predictionCol="prediction",
                maxIter=max_iter,
                regParam=0.0,
                elasticNetParam=0.0,
                fitIntercept=True,
                standardization=True,
                solver="normal",
                loss="squaredError",
                tol=1e-6,
            ),
        ]
    )


def fit_model(train: DataFrame, features: list[str] = FEATURES, label: str = LABEL) -> PipelineModel:
    """Fit on ``train``, with its mean time as the origin of times."""
    origin = round(train.agg(F.avg(TIME)).first()[0] or 0)
    return regression_pipeline(features, label, origin=origin).fit(train)


def linear_stage(model: PipelineModel) -> LinearRegressionModel:
    return next(s for s in model.stages if isinstance(s, LinearRegressionModel))


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save the model with its parameters; an existing model is replaced only when ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    """Reload a saved model; raises ``FileNotFoundError`` when no model is at ``path``."""
    try:
        return PipelineModel.load(path)
    except Exception as err:
        raise FileNotFoundError(f"no saved model at {path}") from err


def coefficients(spark: SparkSession, model: PipelineModel, features: list[str] = FEATURES) -> DataFrame:
    """One row per term (each feature, then ``intercept``) with its coefficient.

    The intercept is that of the formula over epoch seconds: the prediction where every feature is zero.
    """
    lr = linear_stage(model)
    rows = [(f, float(c)) for f, c in zip(features, lr.coefficients.toArray())]
    zero = spark.createDataFrame([(0.0,) * len(features)], ", ".join(f"{f} double" for f in features))
    rows.append(("intercept", score(model, zero).first().prediction))
    return spark.createDataFrame(rows, "term string, coefficient double")


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append ``prediction``: the linear formula, neither rounded nor clamped."""
    return model.transform(df).drop("features", _SINCE)


def evaluate(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Rows, RMSE, MAE and R² of scored rows in one aggregation.

    R² is one minus the residual sum of squares over the total sum of
    squares about the mean label; the latter comes from Spark's numerically
    stable population variance.
    """
    err = F.col(prediction) - F.col(label).cast("double")
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("_sl_mse"),
        F.avg(F.abs(err)).alias("_sl_mae"),
        F.sum(err * err).alias("_sl_sse"),
        (F.var_pop(F.col(label).cast("double")) * F.count(F.lit(1))).alias("_sl_sst"),
    )
    return stats.select(
        "rows",
        F.sqrt("_sl_mse").alias("rmse"),
        F.col("_sl_mae").alias("mae"),
        (F.lit(1.0) - F.try_divide("_sl_sse", "_sl_sst")).alias("r2"),
    )
