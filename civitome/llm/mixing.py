"""Sample sources to target weights by thresholding a hash of each document's id.

A source's budget consists of a number of full passes plus a remainder. Sizes are summed by source and hash
bucket, and the bucket where the cumulative size exceeds the remainder is subdivided until one hash is left.
Documents below that threshold get one extra copy. No documents are sorted, and only built-in Spark
expressions are used. Thresholds are nested across budgets, so a smaller mix is a subset of a larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitome.llm.columns import unused_column_name
from civitome.operators.ordered import with_running_totals
from civitome.operators.skew import lookup_join, profile_key
from civitome.plans.scratch import stage

_HASH_BITS = 60
_BUCKET_BITS = 10
_SEARCH_COLUMNS = ("source", "budget", "source_size", "target", "passes")


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan with ``source_size``, ``target``, full ``passes`` and hash ``threshold`` per source and budget."""

    thresholds: DataFrame
    budgets: tuple[float, ...]
    max_passes: int
    source: Column
    draw: Column

    def annotate(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Annotate each row with its source's ``source_size`` and ``target``, and its own number of ``copies``.

        These replace columns of the same name. All three are 0 for a source with zero total size.
        """
        if budget not in self.budgets:
            raise ValueError(f"the plan has the budgets {self.budgets}, not {budget}")
        plan = self.thresholds.filter(F.col("budget") == budget)
        keyed_docs = docs.select(
            F.struct("*").alias("row"),
            self.source.alias("source"),
            self.draw.alias("draw"),
        )
        copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("int")
        new_columns = {
            "source_size": F.coalesce("source_size", F.lit(0)),
            "target": F.coalesce("target", F.lit(0.0)),
            "copies": F.least(
                F.coalesce(copies, F.lit(0)), F.lit(self.max_passes)
            ).cast("int"),
        }
        row = reduce(
            lambda acc, name: acc.withField(name, new_columns[name]),
            new_columns,
            F.col("row"),
        )
        return (
            lookup_join(keyed_docs, plan, ["source"], "left", spread_by="draw")
            .select(row.alias("row"))
            .select("row.*")
        )

    def take(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the sampled mix: each row of ``docs``, unchanged, once per planned copy."""
        row_col = unused_column_name(docs, "row")
        annotated = self.annotate(docs.withColumn(row_col, F.struct("*")), budget)
        return annotated.select(
            row_col, F.explode(F.array_repeat(F.lit(0), "copies"))
        ).select(f"{row_col}.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> MixPlan:
    """Compute the hash thresholds that give each source its weighted share of each budget.

    ``weights`` has ``source`` and ``weight`` columns; ``size`` is a document's token or word count. A budget is
    a multiple of the total corpus size. Targets are capped at ``max_passes`` times the source size, and the
    excess is redistributed to the other sources by weight. Each source's sampled size is within half a
    document of its target.

    Null is treated as a separate source, and sources without a positive weight are not sampled. Null or
    negative sizes count as 0. Rows that share an id, including null, get the same number of copies, and each
    contributes its own size. Other columns are ignored, empty input gives an empty plan, and the result is
    deterministic.
    """
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    if not budgets or min(budgets) < 0 or max_passes < 1:
        raise ValueError(
            "budgets must be given and not negative, and max_passes must be 1 or more"
        )
    source_key = _source_key(source_col)
    id_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 64 - _HASH_BITS)
    raw_sizes = docs.select(
        source_key.alias("source"),
        id_hash.alias("draw"),
        size.cast("bigint").alias("size"),
    )
    sizes = stage(raw_sizes, "mix-sizes").filter("size > 0")

    source_weights = weights.groupBy(_source_key("source").alias("source")).agg(
        F.expr("sum(double(weight)) AS weight")
    )
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source", "left")
    )
    sources = stage(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "mix-sources"
    )
    thresholds = _find_thresholds(sizes, _compute_targets(sources, budgets, max_passes))
    return MixPlan(thresholds, budgets, max_passes, source_key, id_hash)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], *, source_col: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in ascending order, nulls last."""
    sources = stage(
        docs.select(F.col(source_col).alias("source")).distinct(), "sources"
    )
    ranked = _compute_running_totals(
        sources, [F.asc_nulls_last("source")], place=F.lit(1)
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        ((F.col("place_so_far") - 1) % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def _source_key(source_col: str) -> Column:
    """Build a null-safe join key. Joins treat nulls as equal inside a struct."""
    return F.struct(F.col(source_col).cast("string").alias("name"))


def _compute_running_totals(
    sources: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Compute global running totals, splitting the work across tasks when there are many sources."""
    single_group = sources.withColumn("all", F.lit(0))
    return with_running_totals(
        single_group, profile_key(single_group, "all"), order_by, **amounts
    )


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    """Compute targets by water-filling: each is the source's weight times a shared scale factor, up to its cap.

    Sources reach their caps in order of cap / weight. Treating any prefix of that order as capped gives a
    lower bound on the scale factor, so the correct factor is the maximum over all prefixes.
    """
    total_size = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * max_passes
    weight = F.col("weight")
    order_by = [(cap / weight).desc(), "source"]
    cumulative = _compute_running_totals(
        sources.filter(weight > 0), order_by, caps=cap, weights=weight
    )
    capped_size = F.col("caps_total") - F.col("caps_so_far")
    scales = cumulative.agg(
        *(
            F.max((budget * total_size - capped_size) / F.col("weights_so_far"))
            for budget in budgets
        )
    ).first()
    targets = [
        F.struct(
            F.lit(budget).alias("budget"),
            F.least(cap, weight * (scale or 0.0)).alias("target"),
        )
        for budget, scale in zip(budgets, scales)
    ]
    return sources.select("source", "source_size", F.inline(F.array(*targets)))


def _find_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each threshold by narrowing its boundary bucket down to a single hash.

    That hash is included in the sample unless excluding it comes closer to the target.
    """
    target_size = F.round("target").cast("bigint")
    divmod_columns = {
        "passes": F.call_function("div", target_size, "source_size"),
        "left": target_size % F.col("source_size"),
    }
    searches = targets.withColumns(divmod_columns).withColumn(
        "bucket", F.lit(0).cast("bigint")
    )
    converged = []
    for shift in range(_HASH_BITS, 0, -_BUCKET_BITS):
        boundaries = stage(
            _find_boundary_buckets(sizes, searches, shift), "mix-boundaries"
        )
        converged.append(boundaries.filter("lowest = highest"))
        searches = boundaries.filter("lowest < highest").select(
            *_SEARCH_COLUMNS, "left", "bucket"
        )
        if searches.isEmpty():
            break
    threshold = F.col("lowest") + (2 * F.col("left") >= F.col("bucket_size")).cast(
        "int"
    )
    return reduce(DataFrame.unionByName, converged).select(
        *_SEARCH_COLUMNS, threshold.alias("threshold")
    )


def _find_boundary_buckets(
    sizes: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Subdivide each search's bucket and keep the sub-bucket that exhausts the remaining budget (``left``)."""
    bucket_docs = lookup_join(
        sizes.withColumn("bucket", F.shiftright("draw", shift)),
        searches,
        ["source", "bucket"],
    )
    histogram = bucket_docs.groupBy(
        *_SEARCH_COLUMNS,
        "left",
        F.shiftright("draw", shift - _BUCKET_BITS).alias("bucket"),
    ).agg(
        F.sum("size").alias("bucket_size"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    preceding_size = F.sum("bucket_size").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    ) - F.col("bucket_size")
    sub_buckets = histogram.withColumn("left", F.col("left") - preceding_size)
    return sub_buckets.filter(
        (F.col("left") >= 0) & (F.col("left") < F.col("bucket_size"))
    )
