"""Train, save and load ML models."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p

from tillhouse.operators.frames import literal_rows
from tillhouse.plans.warehouse import Warehouse
from tillhouse.storage.files import Folder

NUM_HASH_FEATURES = 2**14

# Each training iteration launches one task per partition, so coalesce to about this many rows.
_ROWS_PER_TASK = 50_000


def log_scale(value: Column | str) -> Column:
    """Return ``ln(1 + value)`` to dampen outliers. Nulls and negative values map to 0."""
    return log1p(greatest(value, lit(0)))


def fit_classifier(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    num_features: int = NUM_HASH_FEATURES,
) -> PipelineModel:
    """Fit a logistic regression that predicts a boolean label from numeric and string features.

    Feature hashing handles nulls and unseen categories without collecting a vocabulary. One row
    with null features is added per class as a prior, so the model is still defined when the
    training data is empty or contains a single class. Categories whose hashes collide share a
    weight, so set ``num_features`` well above the number of categories.
    """
    prior_df = literal_rows(df.sparkSession, [{"label": 0.0}, {"label": 1.0}])
    labelled_df = df.select(*feature_cols, col(label_col).cast("double").alias("label"))
    training_df = labelled_df.unionByName(prior_df, allowMissingColumns=True)
    row_count = training_df.count()
    hasher = FeatureHasher(
        inputCols=[*feature_cols], outputCol="features", numFeatures=num_features
    )
    # A fixed penalty on the summed loss regularizes rare categories and weakens as the data grows.
    regression = LogisticRegression(
        regParam=2 / row_count, standardization=False, maxIter=40, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(
        training_df.coalesce(row_count // _ROWS_PER_TASK + 1)
    )


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    return model.transform(df).withColumn(
        output_col, vector_to_array(col("probability"))[1]
    )


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a new model version and make it current only after the write completes."""
    path, folder = _model_folder(warehouse, name)
    version = uuid.uuid4().hex
    model.save(f"{path}/{version}")
    folder.publish_next(version)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the most recently saved version of a model."""
    path, folder = _model_folder(warehouse, name)
    pointer_file = folder.last_name("*.txt")
    if pointer_file is None:
        raise FileNotFoundError(f"No model has been stored at {path}")
    return PipelineModel.load(f"{path}/{folder.read_text(pointer_file)}")


def _model_folder(warehouse: Warehouse, name: str) -> tuple[str, Folder]:
    path = warehouse.path("models", name)
    return path, Folder(warehouse.spark, path)
