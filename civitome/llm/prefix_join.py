"""Grouped prefix-filter join for Jaccard set similarity (Bouros, Ge and Mamoulis, VLDB 2012).

Shingles are sorted by ascending frequency. Similar sets must share a shingle in their prefixes, the first
few shingles in that order. Sets with the same size and prefix form a group. Filters are applied to group
pairs, and only the pairs that pass are expanded into set pairs and verified. A shingle unique to one set
cannot match anything, so such shingles are treated as interchangeable when comparing prefixes.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitome.operators.components import connected_components
from civitome.operators.sieve import split_by_bloom_filter
from civitome.operators.skew import lookup_join, profile_key, salted_join
from civitome.plans.scratch import stage

_POSTINGS_PER_TILE = 256
_POSTING = ("unit", "label", "size", "remaining", "previous")


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity and its derived bounds, evaluated in exact integer arithmetic."""

    ratio: Fraction

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold from a similarity in the range (0, 1]."""
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(Fraction(similarity).limit_denominator(10**6))

    def reached(self, count: Column, total: Column) -> Column:
        """Check whether ``count / total`` is at least the threshold."""
        return (
            count.cast("bigint") * self.ratio.denominator
            >= total.cast("bigint") * self.ratio.numerator
        )

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets of the given sizes with ``overlap`` shared shingles meet the threshold."""
        return self.reached(overlap, size + other_size - overlap)

    def may_link(self, left: Column, right: Column) -> Column:
        """Apply the size and positional filters to two postings, assuming full overlap from the first match on."""
        return self.links(
            F.least(left["remaining"], right["remaining"]), left["size"], right["size"]
        )


def all_links(sets_df: DataFrame, threshold: Threshold) -> DataFrame:
    """Return all similar pairs ``a`` < ``b`` and their ``similarity`` from staged sets (``set_id``, ``shingles``)."""
    members_df = _build_prefixes(sets_df, threshold).withColumns(
        {"unit": F.col("group"), "label": F.col("group")}
    )
    groups_df = members_df.select(
        "unit", "size", F.col("n_shared").alias("remaining")
    ).distinct()
    posting = F.struct("size", "remaining")
    self_pairs_df = groups_df.filter(threshold.may_link(posting, posting)).selectExpr(
        "unit AS a", "unit AS b"
    )
    return _verify(
        _expand_unit_pairs(
            _find_unit_pairs(members_df, threshold).unionByName(self_pairs_df),
            members_df,
        ),
        sets_df,
        threshold,
    )


def spanning_links(sets_df: DataFrame, threshold: Threshold) -> DataFrame:
    """Return a subset of ``all_links`` with the same connected components, skipping redundant near-duplicate pairs.

    The first pass compares each set only with the leaders of its prefix shingles, which connects most
    near-duplicates. The second pass runs the full join, excluding only pairs that are already connected.
    """
    members_df = _build_prefixes(sets_df, threshold)
    leader_links_df = _verify(
        _find_leader_pairs(members_df, threshold), sets_df, threshold
    )
    components_df = connected_components(
        leader_links_df.select("a", "b")
    ).withColumnRenamed("node", "set_id")
    # Component ids and set ids are unrelated, so the flag prevents collisions between them.
    label = F.struct(
        F.isnull("component").alias("is_alone"),
        F.coalesce("component", "set_id").alias("number"),
    )
    labelled_df = lookup_join(members_df, components_df, ["set_id"], "left").withColumn(
        "label", label
    )
    units_df = labelled_df.withColumn("unit", F.xxhash64("group", "label"))
    return leader_links_df.unionByName(
        _verify(
            _expand_unit_pairs(_find_unit_pairs(units_df, threshold), units_df),
            sets_df,
            threshold,
        )
    )


def _build_prefixes(sets_df: DataFrame, threshold: Threshold) -> DataFrame:
    """Return ``set_id``, ``size``, ``n_shared``, ``prefix`` and ``group`` for sets with a shared prefix shingle.

    The prefix contains only shared shingles. Group hash collisions only cause extra comparisons.
    """
    size = F.size("shingles").alias("size")
    exploded_df = sets_df.select("set_id", size, "shingles").select(
        "set_id", "size", F.explode("shingles").alias("shingle")
    )
    shared_df = stage(
        exploded_df.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )
    with_counts_df = salted_join(
        exploded_df, shared_df, profile_key(exploded_df, "shingle")
    )
    remaining = F.row_number().over(
        Window.partitionBy("set_id").orderBy(F.desc("count"), F.desc("shingle"))
    )
    in_prefix_df = with_counts_df.withColumn("remaining", remaining).filter(
        threshold.reached(F.col("remaining"), F.col("size"))
    )
    prefix = F.sort_array(F.collect_list(F.struct("remaining", "shingle")), asc=False)[
        "shingle"
    ]
    members_df = in_prefix_df.groupBy("set_id", "size").agg(
        F.max("remaining").alias("n_shared"), prefix.alias("prefix")
    )
    return stage(
        members_df.withColumn("group", F.xxhash64("size", "prefix")), "prefixes"
    )


def _build_postings(prefixes_df: DataFrame, *kept: str) -> DataFrame:
    """Explode prefixes to one row per ``shingle``, with the ``previous`` shingle and inclusive ``remaining`` count."""

    def build_posting(shingle: Column, index: Column) -> Column:
        remaining = F.col("n_shared") - index
        previous = F.get("prefix", index - 1)
        return F.struct(
            shingle.alias("shingle"),
            remaining.alias("remaining"),
            previous.alias("previous"),
        )

    return prefixes_df.select(
        *kept, "size", F.inline(F.transform("prefix", build_posting))
    )


def _find_leader_pairs(members_df: DataFrame, threshold: Threshold) -> DataFrame:
    """Pair each set with the leader of each prefix shingle: the set where it has the earliest relative position."""
    groups_df = members_df.groupBy("group", "size", "n_shared", "prefix").agg(
        F.min("set_id").alias("head")
    )
    postings_df = _build_postings(stage(groups_df, "groups"), "group", "head")
    posting = F.struct(
        (F.col("remaining") / F.col("size")).alias("earliness"),
        "size",
        "remaining",
        "head",
    )
    leaders_df = stage(
        postings_df.groupBy("shingle").agg(F.max(posting).alias("leader")), "leaders"
    )
    candidates_df = lookup_join(postings_df, leaders_df, ["shingle"]).filter(
        threshold.may_link(posting, F.col("leader"))
    )
    group_leaders_df = stage(
        candidates_df.select("group", F.col("leader.head").alias("other")).distinct(),
        "group-leaders",
    )
    return _deduplicate_pairs(
        lookup_join(members_df.select("set_id", "group"), group_leaders_df, ["group"]),
        "set_id",
        "other",
    )


def _find_unit_pairs(members_df: DataFrame, threshold: Threshold) -> DataFrame:
    """Return unit pairs with different labels that pass the filters. A unit is the sets sharing a group and label.

    For each shingle, postings with the most frequent label are never paired with each other. The rest are
    joined to the full posting list, which is split into tiles so that long lists do not skew a single task.
    """
    units_df = stage(
        members_df.select("unit", "label", "size", "n_shared", "prefix").distinct(),
        "units",
    )
    postings_df = _build_postings(units_df, "unit", "label").select(
        "shingle", F.struct(*_POSTING).alias("one")
    )
    left, right = F.col("one"), F.col("other")
    # In a similar pair, the smaller set's posting for the first shared shingle passes the filter against itself.
    label_stats_df = postings_df.groupBy("shingle", "one.label").agg(
        F.count("*").alias("n"),
        F.bool_or(threshold.may_link(left, left)).alias("is_early"),
    )
    shingle_stats_df = label_stats_df.groupBy("shingle").agg(
        F.max(F.struct("n", "label"))["label"].alias("commonest"),
        F.ceil(F.sum("n") / _POSTINGS_PER_TILE).alias("n_tiles"),
        ((F.count("*") > 1) & F.bool_or("is_early")).alias("is_contested"),
    )
    eligible_df = lookup_join(
        postings_df,
        stage(shingle_stats_df.filter("is_contested"), "contested-shingles"),
        ["shingle"],
    )

    tiled_df = eligible_df.select(
        "shingle",
        F.pmod(left["unit"], F.col("n_tiles")).alias("tile"),
        left.alias("other"),
    )
    replicated_df = eligible_df.filter("one.label <> commonest").withColumn(
        "tile", F.expr("explode(sequence(0, n_tiles - 1))")
    )
    joined_df = replicated_df.join(tiled_df, ["shingle", "tile"]).filter(
        "other.label = commonest OR one.label < other.label"
    )
    # Skip units that also share the previous shingle, since they were already paired on it.
    is_first_match = F.coalesce(left["previous"] != right["previous"], F.lit(True))
    candidates_df = joined_df.filter(is_first_match & threshold.may_link(left, right))
    return candidates_df.select(
        left["unit"].alias("a"), right["unit"].alias("b")
    ).distinct()


def _expand_unit_pairs(unit_pairs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Expand unit pairs into distinct pairs of their member sets."""
    pairs_df = unit_pairs_df
    for side in ("a", "b"):
        side_members_df = members_df.select(
            F.col("unit").alias(side), F.col("set_id").alias(f"{side}_set")
        )
        pairs_df = lookup_join(
            side_members_df, stage(pairs_df, "unit-pairs"), [side]
        ).drop(side)
    return _deduplicate_pairs(pairs_df, "a_set", "b_set")


def _deduplicate_pairs(pairs_df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    ordered_df = pairs_df.select(
        F.least(left_col, right_col).alias("a"),
        F.greatest(left_col, right_col).alias("b"),
    )
    return ordered_df.filter("a < b").distinct()


def _verify(pairs_df: DataFrame, sets_df: DataFrame, threshold: Threshold) -> DataFrame:
    """Compute the exact ``similarity`` of each candidate pair and stage those that meet the threshold."""
    joined_df = pairs_df = stage(pairs_df, "candidates")
    for side in ("a", "b"):
        candidate_sets_df, _ = split_by_bloom_filter(
            sets_df.selectExpr(f"set_id AS {side}", f"shingles AS {side}_shingles"),
            pairs_df,
            [side],
        )
        joined_df = salted_join(
            joined_df, candidate_sets_df, profile_key(pairs_df, side), spread_by="a, b"
        )
    # Wrapping in explode stops the optimizer from recomputing the intersection for each reference.
    overlap = F.explode(F.array(F.size(F.array_intersect("a_shingles", "b_shingles"))))
    total_size = F.size("a_shingles") + F.size("b_shingles")
    overlaps_df = joined_df.select(
        "a", "b", total_size.alias("sizes"), overlap.alias("overlap")
    )
    union_size = F.col("sizes") - F.col("overlap")
    similar_df = overlaps_df.filter(threshold.reached(F.col("overlap"), union_size))
    return stage(
        similar_df.select(
            "a", "b", (F.col("overlap") / union_size).alias("similarity")
        ),
        "links",
    )
