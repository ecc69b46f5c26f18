"""Predict a rating as the global mean plus a title bias and a reader bias.

This is the baseline predictor of Koren, "Factor in the Neighbors" (2010). The model is two DataFrames,
so it scales with the number of readers and titles without having to fit on one machine.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.models.common import Evaluation
from civitome.operators.skew import profile_key, salted_join
from civitome.plans.scratch import stage
from civitome.schemas import HIGHEST_RATING, LOWEST_RATING
from civitome.sources.tables import read_table

# Pseudo-count that shrinks each bias towards zero, regularising readers and titles with few ratings.
_SHRINKAGE = 2

# Hashes shuffle and sort much faster than long titles. In a rare collision two titles share a bias.
_KEYS = ["xxhash64(title) AS title_key", "xxhash64(name) AS reader_key"]


@dataclass(frozen=True)
class RatingBiasModel:
    """The global mean rating with per-title and per-reader biases."""

    mean: float
    titles: DataFrame
    readers: DataFrame

    @classmethod
    def learn(cls, records: DataFrame) -> Self:
        """Fit title biases, then fit reader biases on the residuals."""
        (mean,) = records.selectExpr(
            f"coalesce(avg(rating), {(LOWEST_RATING + HIGHEST_RATING) / 2}D)"
        ).first()
        ratings = records.selectExpr(*_KEYS, f"rating - {mean}D AS surplus")
        title_biases = _fit_biases(ratings, "title_key", "surplus", "title_effect")
        joined = salted_join(
            ratings, title_biases, profile_key(ratings, "title_key"), "left"
        )
        return cls(
            mean,
            title_biases,
            _fit_biases(
                joined, "reader_key", "surplus - title_effect", "reader_effect"
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` to rows with a ``name`` and a ``title``. Unseen readers and titles get zero bias."""
        keyed = df.selectExpr("*", *_KEYS)
        joined = salted_join(
            keyed, self.titles, profile_key(keyed, "title_key"), "left"
        )
        joined = salted_join(
            joined, self.readers, profile_key(keyed, "reader_key"), "left"
        )
        rating_sql = (
            f"{self.mean}D + coalesce(title_effect, 0) + coalesce(reader_effect, 0)"
        )
        clamped_rating = F.expr(
            f"least(greatest({rating_sql}, {LOWEST_RATING}), {HIGHEST_RATING})"
        )
        return joined.select(*df.columns, clamped_rating.alias("predicted"))

    def evaluate(self, predictions: DataFrame) -> Evaluation:
        """Compute the RMSE over the predictions that have a valid ``rating``."""
        rated = predictions.filter(
            f"rating BETWEEN {LOWEST_RATING} AND {HIGHEST_RATING}"
        )
        return Evaluation.of_numbers(rated, "rating", self.mean)


def _fit_biases(
    ratings: DataFrame, key_col: str, residual_sql: str, bias_col: str
) -> DataFrame:
    return stage(
        ratings.groupBy(key_col).agg(
            F.expr(f"sum({residual_sql}) / (count(*) + {_SHRINKAGE}) AS {bias_col}")
        ),
        bias_col,
    )


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on ``book_records``, score each event in ``rating_feed`` and print the error on the feed."""
    model = RatingBiasModel.learn(read_table(spark, tables_dir, "book_records"))
    feed = read_table(spark, tables_dir, "rating_feed").dropna(subset=["name", "title"])
    # Deduplicate redelivered events after the joins, once the text columns have been dropped.
    predictions = (
        model.predict(feed).select("event_id", "rating", "predicted").distinct()
    )
    predictions = stage(predictions, "predictions")
    print(model.evaluate(predictions))
    return predictions.drop("rating")
