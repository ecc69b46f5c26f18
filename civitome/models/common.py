"""Shared model utilities for feature selection and evaluation."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitome.functions.numbers import finite


def select_features(
    df: DataFrame, features: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` and the SQL ``features``. Undefined or non-finite feature values become null."""
    return df.select(
        *passthrough_cols,
        *(finite(F.expr(sql)).alias(name) for name, sql in features.items()),
    )


@dataclass(frozen=True)
class Evaluation:
    """A model's error on held-out rows, along with the error of a constant baseline."""

    metric: str
    row_ct: int
    error: float | None
    baseline_error: float | None

    @classmethod
    def of_numbers(cls, df: DataFrame, label_col: str, baseline: float) -> Self:
        """Compute the RMSE of the numeric column ``predicted`` against ``label_col``."""
        errors = (
            F.sqrt(F.avg((F.col(label_col) - pred) ** 2))
            for pred in (F.col("predicted"), baseline)
        )
        return cls(
            "root mean squared error", *df.agg(F.count(label_col), *errors).first()
        )

    @classmethod
    def of_labels(cls, df: DataFrame, label_col: str, baseline: str | None) -> Self:
        """Compute the error rate of the string column ``predicted`` against ``label_col``."""
        errors = (
            F.avg((~F.col(label_col).eqNullSafe(pred)).cast("int"))
            for pred in (F.col("predicted"), baseline)
        )
        return cls("error rate", *df.agg(F.count(label_col), *errors).first())

    def __str__(self) -> str:
        if not self.row_ct:
            return f"{self.metric}: no rows to measure it on"
        return f"{self.metric} on {self.row_ct} rows: {self.error:.4f} (baseline {self.baseline_error:.4f})"
