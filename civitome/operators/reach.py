"""Two-hop reachability through shared sets, without a many-to-many join explosion.

Owners hold sets and sets have members: for example, authors hold titles that have readers, or books that
have co-authors. A direct join explodes on high-fanout sets, which have many owners and many members.
Instead, the members reachable from an owner are decomposed into

    the members of its anchor, the largest high-fanout set that it holds
    + the members of its other high-fanout sets that are not in the anchor
    + the members of its low-fanout sets that are in neither.

The first term is shared by all owners with the same anchor, and the second by all owners with the same
combination of high-fanout sets. Each shared member group has a ``crowd`` ID and is materialised only once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitome.operators.skew import (
    get_hot_key_threshold,
    lookup_join,
    profile_key,
    salted_join,
)
from civitome.plans.scratch import stage

# Up to this many owners, the join multiplies a set's member rows by only a small factor.
_OWNER_COUNT_THRESHOLD = 8


@dataclass(frozen=True)
class Reachability:
    """Members reachable from each owner. ``is_covered`` flags members already included in an earlier term."""

    paths: DataFrame
    """``owner``, ``member`` and ``is_covered``: one row per member row of each of the owner's low-fanout
    sets. ``owner`` is null for members of unowned sets."""

    crowds: DataFrame | None = None
    """``owner`` and ``crowd`` (bigint), at most two rows per owner; ``None`` if there are no high-fanout sets."""

    crowd_members: DataFrame | None = None
    """``crowd``, ``member`` and ``is_covered``: one row per member row of each set in the crowd."""


def compute_reachability(
    ownership_df: DataFrame, members_df: DataFrame
) -> Reachability:
    """Compute the exact reachability decomposition from distinct (``owner``, ``set``) to (``set``, ``member``) rows."""
    set_profile = profile_key(members_df, "set")
    high_fanout_df = _find_high_fanout_sets(ownership_df, members_df)
    if high_fanout_df.isEmpty():
        paths_df = salted_join(members_df, ownership_df, set_profile, "left")
        return Reachability(
            paths_df.selectExpr("owner", "member", "false AS is_covered")
        )

    high_fanout_df = stage(
        high_fanout_df.withColumn("number", F.monotonically_increasing_id()),
        "crowded-sets",
    )
    owner_sets_df = lookup_join(ownership_df, high_fanout_df, ["set"], "left")
    # An anchor's crowd ID is its set number; a combination's is a negative hash of its set numbers.
    owner_crowds_df = (
        owner_sets_df.filter("number IS NOT NULL")
        .groupBy("owner")
        .agg(
            F.expr("max(struct(size, number)).number AS anchor"),
            F.expr("bit_xor(xxhash64(number)) | shiftleft(1L, 63) AS combination"),
        )
    )
    routes_df = lookup_join(
        owner_sets_df, stage(owner_crowds_df, "crowds"), ["owner"], "left"
    )
    crowd_id = F.expr(
        "CASE WHEN number = anchor THEN anchor WHEN number IS NOT NULL THEN combination END"
    )
    routes_df = stage(routes_df.withColumn("crowd", crowd_id), "routes")

    shared_routes_df = routes_df.filter("crowd IS NOT NULL")
    crowd_sets_df = shared_routes_df.selectExpr(
        "set", "crowd", "nullif(anchor, crowd) AS anchor"
    ).distinct()
    all_routes_df = routes_df.filter("crowd IS NULL").unionByName(
        crowd_sets_df, allowMissingColumns=True
    )
    reachable_df = salted_join(members_df, all_routes_df, set_profile, "left")
    reachable_df = stage(
        reachable_df.select("owner", "crowd", "anchor", "combination", "member"),
        "paths",
    )

    crowd_members_df = (
        reachable_df.filter("crowd IS NOT NULL").select("crowd", "member").distinct()
    )
    flagged_df = reachable_df
    for term in ("anchor", "combination"):
        coverage_df = crowd_members_df.selectExpr(
            f"crowd AS {term}", "member", f"true AS in_{term}"
        )
        flagged_df = salted_join(
            flagged_df, coverage_df, profile_key(reachable_df, term, "member"), "left"
        )
    flagged_df = flagged_df.withColumn(
        "is_covered", F.expr("coalesce(in_anchor, in_combination, false)")
    )
    return Reachability(
        flagged_df.filter("crowd IS NULL").select("owner", "member", "is_covered"),
        shared_routes_df.select("owner", "crowd").distinct(),
        flagged_df.filter("crowd IS NOT NULL").select("crowd", "member", "is_covered"),
    )


def _find_high_fanout_sets(ownership_df: DataFrame, members_df: DataFrame) -> DataFrame:
    union_df = ownership_df.selectExpr("set", "true AS is_owner").unionByName(
        members_df.selectExpr("set", "false AS is_owner")
    )
    sizes_df = union_df.groupBy("set").agg(
        F.expr("count_if(is_owner) AS owners"), F.expr("count_if(NOT is_owner) AS size")
    )
    threshold = get_hot_key_threshold(ownership_df.sparkSession)
    return sizes_df.filter(
        f"owners > {_OWNER_COUNT_THRESHOLD} AND double(owners) * size > {threshold}"
    ).drop("owners")
