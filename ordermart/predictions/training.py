"""Shared MLlib helpers for time-based splits, pipeline persistence and prediction columns."""

from __future__ import annotations

from datetime import date
from typing import Protocol

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


class StoredModel(Protocol):
    """A model that is persisted so training and scoring can run separately."""

    def train(self, train_df: DataFrame) -> None:
        """Fit the model on the labelled rows and save it."""

    def score(self, df: DataFrame) -> DataFrame:
        """Score the rows with the saved model."""


def train_then_score(
    model: StoredModel, df: DataFrame, date_column: str, cutoff: date
) -> DataFrame:
    """Train on rows with ``date_column`` before ``cutoff`` and score those on or after it."""
    model.train(df.filter(col(date_column) < cutoff))
    return model.score(df.filter(col(date_column) >= cutoff))


def fit_and_store(pipeline: Pipeline, train_df: DataFrame, path: str) -> None:
    """Fit a pipeline and save it to ``path``, which must not already exist."""
    if train_df.isEmpty():
        raise ValueError("there are no labelled rows to learn from")
    pipeline.fit(train_df).save(path)


def binary_label(target_column: str) -> Column:
    """Cast a boolean column to a classifier's numeric ``label``."""
    return col(target_column).cast("double").alias("label")


def positive_class_probability() -> Column:
    """Return a classifier's predicted probability for the positive class."""
    return vector_to_array(col("probability"))[1]
