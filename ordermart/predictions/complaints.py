"""Classify reviews as complaints based on their text."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, to_date, when

from ordermart.functions.text import distinct_terms
from ordermart.models import Models
from ordermart.predictions.training import (
    fit_and_store,
    positive_class_probability,
    train_then_score,
    binary_label,
)
from ordermart.scratch import cut_lineage

# Feature hashing keeps the vector size fixed, regardless of vocabulary size.
NUM_TERM_FEATURES = 2**16


def review_texts(models: Models) -> DataFrame:
    """Extract ``terms`` and the ``is_complaint`` label from reviews with a date and a message."""
    score = col("review_score")
    return cut_lineage(
        models["stg_reviews"]
        .dropna(subset=["review_id", "created_at", "comment_message"])
        .select(
            "review_id",
            to_date("created_at").alias("created_date"),
            distinct_terms(concat_ws(" ", "comment_title", "comment_message")).alias(
                "terms"
            ),
            when(score.between(1, 5), score <= 2).alias("is_complaint"),
        )
    )


@dataclass(frozen=True)
class ComplaintModel:
    """Bag-of-words logistic regression on review text, saved in ``folder``."""

    folder: str

    def train(self, train_df: DataFrame) -> None:
        """Train on the labelled rows of ``review_texts`` and save the model."""
        stages = [
            HashingTF(
                inputCol="terms",
                outputCol="present",
                numFeatures=NUM_TERM_FEATURES,
                binary=True,
            ),
            Normalizer(inputCol="present", outputCol="features"),
            LogisticRegression(
                regParam=0.0005, standardization=False, maxIter=50, tol=1e-5
            ),
        ]
        labelled_df = train_df.dropna(subset="is_complaint").select(
            "terms", binary_label("is_complaint")
        )
        fit_and_store(Pipeline(stages=stages), labelled_df, self.folder)

    def score(self, reviews_df: DataFrame) -> DataFrame:
        """Score rows of ``review_texts`` with the saved model."""
        scored_df = PipelineModel.load(self.folder).transform(reviews_df)
        probability = positive_class_probability().alias("complaint_probability")
        return scored_df.select("review_id", "is_complaint", probability)


def review_complaint_score(models: Models, cutoff: date, model_dir: str) -> DataFrame:
    """The chance that each review from the cutoff on is a complaint, judged by its text alone."""
    return train_then_score(
        ComplaintModel(model_dir), review_texts(models), "created_date", cutoff
    )
