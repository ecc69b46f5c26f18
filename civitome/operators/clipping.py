"""Exact iterative sigma clipping in a few scans, regardless of the number of iterations.

Each iteration removes the rows that lie too many standard deviations from their group's mean.
Rescanning every time is wasteful, because the mean and standard deviation of the remaining rows can be
computed from a histogram, as long as no clipping bound falls between two values of one bin. So the
iterations run on histograms. Where a bound does split a bin, that bin is replaced by finer ones and the
group is reprocessed.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitome.operators.skew import profile_key, salted_join
from civitome.plans.scratch import stage

# Powers of two, so that scaling is exact and finer bins nest in coarser ones.
_BINS_PER_UNIT = 256
_REFINEMENT_FACTOR = 1024


def sigma_clip(
    df: DataFrame, group_col: str, value: Column, n_sigma: float
) -> DataFrame:
    """Add ``removed_in_round``: the 1-based iteration that clipped the row, or null if it is retained.

    ``group_col`` names a string column. Rows with a null value are ignored. A histogram has 256 bins per
    unit of value, which suits logarithms and other values of a limited range; its size does not
    grow with the number of rows.
    """
    keyed = df.withColumns({"_group": F.struct(group_col), "_x": value})
    values = keyed.select("_group", "_x").dropna(subset="_x")
    key_profile = profile_key(keyed, "_group")

    exact_bounds = []
    binned = values.withColumn("level", F.lit(0))
    while True:
        bounds = stage(_clip_histograms(binned, group_col, n_sigma), "cuts")
        exact_bounds.append(bounds.where("size(zoom) = 0").drop("zoom"))
        groups_to_refine = bounds.where("size(zoom) > 0").select("_group", "zoom")
        if groups_to_refine.isEmpty():
            break
        binned = salted_join(values, groups_to_refine, key_profile).withColumn(
            "level", _refinement_level(depth=len(exact_bounds))
        )

    first_round_sql = "array_position(zip_with(floors, ceilings, (low, high) -> _x < low OR _x > high), true)"
    removed_in_round = F.expr(
        f"if(_x < array_max(floors) OR _x > array_min(ceilings), int({first_round_sql}), NULL)"
    )
    joined = salted_join(
        keyed, reduce(DataFrame.unionByName, exact_bounds), key_profile, "left"
    )
    return joined.select(*df.columns, removed_in_round.alias("removed_in_round"))


def _refinement_level(depth: int) -> Column:
    """Return the first level at which ``zoom`` does not list a value's bin for refinement."""
    cases = (
        f"WHEN array_contains(get(zoom, {level}), floor(_x * {_BINS_PER_UNIT * _REFINEMENT_FACTOR**level}D)) IS NOT TRUE"
        f" THEN {level}"
        for level in range(depth)
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE {depth} END")


def _clip_histograms(binned: DataFrame, group_col: str, n_sigma: float) -> DataFrame:
    bin_no = F.expr(
        f"floor(_x * {_BINS_PER_UNIT} * pow({_REFINEMENT_FACTOR}, level)) AS bin_no"
    )
    agg_exprs = [
        "count(*) AS n",
        "avg(_x) AS centre",
        "var_pop(_x) AS spread",
        "min(_x) AS low",
        "max(_x) AS high",
    ]
    bins = binned.groupBy(
        F.col("_group")[group_col].alias("label"), "level", bin_no
    ).agg(*map(F.expr, agg_exprs))
    schema = "label string, floors array<double>, ceilings array<double>, zoom array<array<bigint>>"
    bounds = bins.groupBy("label").applyInPandas(_make_clip_function(n_sigma), schema)
    return bounds.select(
        F.struct(F.col("label").alias(group_col)).alias("_group"),
        "floors",
        "ceilings",
        "zoom",
    )


def _make_clip_function(n_sigma: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    # A closure is pickled by value, so executors do not need this package installed.
    def clip_group(bins: pd.DataFrame) -> pd.DataFrame:
        """Return one group's bounds per iteration and, if they are inexact, the bins to refine per level."""
        bins = bins.sort_values("low")
        counts, bin_means, bin_vars, low, high = (
            bins[name].to_numpy() for name in ("n", "centre", "spread", "low", "high")
        )
        retained = np.ones(len(bins), dtype=bool)
        near_bound = np.zeros_like(retained)
        lower_bounds, upper_bounds, is_exact = [], [], True
        while retained.any() and low[retained].min() < high[retained].max():
            mean = np.average(bin_means[retained], weights=counts[retained])
            margin = n_sigma * np.sqrt(
                np.average(
                    (bin_vars + (bin_means - mean) ** 2)[retained],
                    weights=counts[retained],
                )
            )
            lower, upper = mean - margin, mean + margin
            straddles_bound = ((low < lower) & (lower <= high)) | (
                (low <= upper) & (upper < high)
            )
            is_exact &= not (retained & straddles_bound).any()
            # Finer bins shift the bounds slightly, so the neighbouring bins are refined too.
            for bin_idx in np.searchsorted(high, [lower, upper]):
                near_bound[max(bin_idx - 1, 0) : bin_idx + 2] = True
            removed = retained & ((bin_means < lower) | (bin_means > upper))
            if not removed.any():
                break
            retained &= ~removed
            lower_bounds.append(lower)
            upper_bounds.append(upper)

        depth = bins["level"].to_numpy() + (near_bound & (low < high))
        bins_to_refine = [
            np.unique(
                np.floor(
                    low[depth > level]
                    * float(_BINS_PER_UNIT * _REFINEMENT_FACTOR**level)
                )
            )
            .astype("int64")
            .tolist()
            for level in range(0 if is_exact else depth.max())
        ]
        return pd.DataFrame(
            [
                {
                    "label": bins["label"].iloc[0],
                    "floors": lower_bounds,
                    "ceilings": upper_bounds,
                    "zoom": bins_to_refine,
                }
            ]
        )

    return clip_group
