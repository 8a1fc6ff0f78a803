"""Intrusion classifier: feature vectors, scalers and a random forest.

Everything is an MLlib ``Pipeline`` stage, so the same fitted model scores a
batch table and a stream alike and can be saved with its scaling.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import MinMaxScaler, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencepost.operators.history import FEATURES

NUM_TREES = 20
MAX_DEPTH = 5
SEED = 42


def assemble_features(df: DataFrame, cols: list[str] = FEATURES,
                      out: str = "features") -> DataFrame:
    """Pack ``cols`` into one vector column, in that order."""
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="error").transform(df)


def standard_scale(df: DataFrame, with_mean: bool = False, with_std: bool = True,
                   col: str = "features", out: str = "scaled_features") -> DataFrame:
    """Divide each feature by its sample standard deviation (no centring by
    default); a constant feature scales to 0.0."""
    model = StandardScaler(inputCol=col, outputCol=out, withMean=with_mean,
                           withStd=with_std).fit(df)
    return model.transform(df)


def minmax_scale(df: DataFrame, lo: float = 0.0, hi: float = 1.0, col: str = "features",
                 out: str = "features_minmax") -> DataFrame:
    """Rescale each raw feature linearly to [lo, hi]; a constant one maps to the middle."""
    model = MinMaxScaler(inputCol=col, outputCol=out, min=lo, max=hi).fit(df)
    return model.transform(df)


def as_array(col: str) -> F.Column:
    return vector_to_array(F.col(col), "float64")


def classifier_pipeline(cols: list[str] = FEATURES, label: str = "label", seed: int = SEED,
                        num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH) -> Pipeline:
    """Assemble, min-max scale (statistics from the fitting rows), random forest."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw_features"),
        MinMaxScaler(inputCol="raw_features", outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=num_trees,
                               maxDepth=max_depth, seed=seed),
    ])


def fit_classifier(train: DataFrame, cols: list[str] = FEATURES, label: str = "label",
                   seed: int = SEED, **params) -> PipelineModel:
    """Fit the pipeline; the input is persisted for the forest's passes."""
    data = train.withColumn(label, F.col(label).cast("double")).persist()
    try:
        return classifier_pipeline(cols, label, seed, **params).fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (of class 1) and ``prediction`` (1.0 when above 0.5).

    The model's own vector columns are dropped again.
    """
    scored = model.transform(df)
    p1 = vector_to_array(F.col("probability"), "float64")[1]
    return (scored.drop("raw_features", "features", "rawPrediction", "prediction")
            .withColumn("probability", p1)
            .withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)))
