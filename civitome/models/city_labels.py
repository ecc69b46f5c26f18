"""Predict a city's development index and settlement type from its other attributes.

Every fifth row id is held out: it is scored like the rest, but neither its label nor its features
are used in training. Both models are fitted to sums and counts, so they do not depend on how the input is
partitioned.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.models.common import Evaluation, select_features
from civitome.plans.scratch import stage
from civitome.regional.cleaning import with_parsed_gdp_and_area
from civitome.sources.tables import read_table

# The first available population value, in order of preference.
_POPULATION = "coalesce(nullif(pop_gdp, 0), nullif(estimated_pop, 0), ibge_res_pop)"
_PER_CAPITA_COLUMNS = [
    "cars",
    "motorcycles",
    "pay_tv",
    "fixed_phones",
    "comp_tot",
    "mun_expendit",
]

FEATURES = {
    "log_people": f"ln({_POPULATION})",
    "log_density": f"ln(try_divide({_POPULATION}, area))",
    "log_gdp_per_head": "ln(gdp_capita)",
    "urban_share": "coalesce(try_divide(ibge_du_urban, ibge_du), try_divide(ibge_pop, ibge_res_pop))",
    "elderly_share": "try_divide(ibge_60, ibge_pop)",
    **{
        f"log_{name}_per_person": f"ln(try_divide({name} + 1D, {_POPULATION}))"
        for name in _PER_CAPITA_COLUMNS
    },
}

# Features of the settlement type classifier, with the range over which each is binned.
SETTLEMENT_RANGES = {
    "log_people": (6, 14),
    "log_density": (-2, 9),
    "urban_share": (0, 1),
}
_BISECTION_DEPTH = 4

# A cell is used for prediction only if at least this many of its training rows share a label.
_MIN_SUPPORT = 4

_IS_TRAINING = "NOT held_out AND target IS NOT NULL"
_IS_TEST = "held_out AND target IS NOT NULL"


def estimate_development(cities: DataFrame) -> tuple[DataFrame, Evaluation]:
    """Fit a ridge regression and return each city's ``predicted`` index and the held-out error.

    Missing features are imputed with their mean over the training rows.
    """
    examples = _build_examples(cities, "if(idhm BETWEEN 0 AND 1, idhm, NULL)")
    agg_exprs = [
        "coalesce(avg(target), 0.5D)",
        "min(target) < max(target)",
        *(f"avg({name})" for name in FEATURES),
    ]
    target_mean, target_varies, *feature_means = (
        examples.filter(_IS_TRAINING).selectExpr(*agg_exprs).first()
    )
    if target_varies:
        imputed_sql = ", ".join(
            f"coalesce({name}, {value or 0}D)"
            for name, value in zip(FEATURES, feature_means)
        )
        examples = examples.withColumn(
            "features", array_to_vector(F.expr(f"array({imputed_sql})"))
        )
        model = LinearRegression(labelCol="target", regParam=1e-4, solver="normal").fit(
            examples.filter(_IS_TRAINING)
        )
        scored = model.transform(examples).withColumn(
            "predicted", F.expr("least(greatest(prediction, 0D), 1D)")
        )
    else:
        scored = examples.withColumn("predicted", F.lit(target_mean))
    evaluation = Evaluation.of_numbers(scored.filter(_IS_TEST), "target", target_mean)
    return scored.select("row_id", "held_out", "predicted"), evaluation


def estimate_settlement_type(cities: DataFrame) -> tuple[DataFrame, Evaluation]:
    """Return each city's ``predicted`` rural or urban type and the held-out error.

    The feature space is recursively bisected, and one pass counts the training rows per label in the
    leaf cells. A city gets the most frequent label of the smallest enclosing cell with enough support,
    falling back to the root cell. Labels stay in DataFrames, so their cardinality is not limited.
    """
    split_exprs = _build_split_expressions()
    # A cell id is a leading 1 followed by one bit per split, so shifting right gives its ancestors.
    cell_sql = " + ".join(
        f"shiftleft({bit}, {offset})"
        for offset, bit in enumerate(reversed(["1", *split_exprs]))
    )
    examples = _build_examples(cities, "rural_urban").withColumn(
        "cell", F.expr(cell_sql)
    )
    counts = stage(
        examples.groupBy("cell", F.expr("if(held_out, NULL, target) AS label")).count(),
        "cells",
    )
    ancestors = F.expr(
        f"explode(transform(sequence(0, {len(split_exprs)}), steps -> shiftright(cell, steps)))"
    )

    votes = (
        counts.filter("label IS NOT NULL")
        .withColumn("around", ancestors)
        .groupBy("around", "label")
    )
    top_labels = votes.agg(F.expr("sum(count) AS votes")).groupBy("around")
    top_labels = top_labels.agg(
        F.expr("min(struct(-votes, label)).label AS label"),
        F.expr("max(votes) AS votes"),
    )
    supported_cells = stage(
        top_labels.filter(f"votes >= {_MIN_SUPPORT} OR around = 1"), "deciding-cells"
    )
    candidates = (
        counts.select("cell")
        .distinct()
        .withColumn("around", ancestors)
        .join(supported_cells, "around")
    )
    cell_labels = stage(
        candidates.groupBy("cell").agg(F.expr("max_by(label, around) AS predicted")),
        "verdicts",
    )

    # Safe to broadcast: the number of cells is fixed, at under 5,000.
    scored = examples.join(F.broadcast(cell_labels), "cell", "left")
    root_cell = supported_cells.filter("around = 1").first()
    evaluation = Evaluation.of_labels(
        scored.filter(_IS_TEST), "target", root_cell.label if root_cell else None
    )
    return scored.select("row_id", "held_out", "predicted"), evaluation


def _build_split_expressions() -> list[str]:
    """Build a 0/1 SQL expression per split. Nulls go to the middle bin and are separated by the final splits."""
    n_bins = 2**_BISECTION_DEPTH
    buckets = (
        f"width_bucket({name}, {low}, {high}, {n_bins})"
        for name, (low, high) in SETTLEMENT_RANGES.items()
    )
    bins = [
        f"least(greatest(coalesce({bucket} - 1, {n_bins // 2}), 0), {n_bins - 1})"
        for bucket in buckets
    ]
    split_exprs = [
        f"int(getbit({bin_no}, {bit}))"
        for bit in reversed(range(_BISECTION_DEPTH))
        for bin_no in bins
    ]
    return split_exprs + [f"int({name} IS NULL)" for name in SETTLEMENT_RANGES]


def _build_examples(cities: DataFrame, target_sql: str) -> DataFrame:
    labelled = with_parsed_gdp_and_area(cities).withColumns(
        {"held_out": F.expr("row_id % 5 = 0"), "target": F.expr(target_sql)}
    )
    return select_features(labelled, FEATURES, "row_id", "held_out", "target")


def predict_development_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the development index for the ``cities`` table and print the held-out error."""
    predictions, evaluation = estimate_development(
        read_table(spark, tables_dir, "cities")
    )
    print(evaluation)
    return predictions


def classify_settlement_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the settlement type for the ``cities`` table and print the held-out error."""
    predictions, evaluation = estimate_settlement_type(
        read_table(spark, tables_dir, "cities")
    )
    print(evaluation)
    return predictions
