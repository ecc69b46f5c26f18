"""PageRank on an undirected graph in which members of the same set are connected."""

import math
from collections.abc import Iterator
from itertools import batched, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitome.operators.reach import compute_reachability
from civitome.operators.skew import profile_key, salted_join, get_shuffle_partitions
from civitome.plans.scratch import stage
from civitome.plans.settings import session_settings

NEIGHBOURS_PER_ROW = 2000

# Iterations between writes to shared storage. They reuse a single shuffle of the adjacency lists.
_CHECKPOINT_INTERVAL = 8
_EDGES_PER_TASK = 50_000

_STATE_COLUMNS = ("degree", "parts", "score", "previous")


def pagerank(
    members_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``member``, ``degree`` and ``score`` for every member with at least one neighbour.

    ``members_df`` has distinct rows of ``set`` and ``member`` (bigint). Two members have a single edge however
    many sets they share. Scores solve ``score = 1 - damping + damping * sum(score / degree)`` over a
    member's neighbours, each to within the relative ``tolerance``.

    An undirected graph has real eigenvalues, so Chebyshev acceleration applies and needs about a
    third as many iterations as plain power iteration.
    """
    graph = _Graph(members_df)
    scores_df = graph.nodes.selectExpr("*", "1D AS score", "1D AS previous")
    weights = _chebyshev_weights(damping)
    convergence_rate = (1 + math.sqrt(1 - damping**2)) / damping
    error = 1 / (1 - damping)
    while error > tolerance:
        num_iterations = math.ceil(math.log(error / tolerance, convergence_rate))
        for weight_batch in batched(
            islice(weights, num_iterations), _CHECKPOINT_INTERVAL
        ):
            for weight in weight_batch:
                scores_df = _update_scores(
                    graph.with_inflow(scores_df), damping, weight
                )
            with session_settings(members_df.sparkSession, graph.step_settings):
                scores_df = stage(scores_df, "scores")
        error = _error_bound(scores_df, damping)
    return scores_df.selectExpr("member", "degree", "previous + residual AS score")


def _update_scores(inflow_df: DataFrame, damping: float, weight: float) -> DataFrame:
    residual = f"({1 - damping}D + {damping}D * inflow - score)"
    return inflow_df.selectExpr(
        "owner AS member",
        "degree",
        "parts",
        f"{residual} AS residual",
        f"previous + {weight}D * (score + {residual} - previous) AS score",
        "score AS previous",
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _error_bound(scores_df: DataFrame, damping: float) -> float:
    """Return an upper bound on the relative error of the scores whose residuals the last iteration computed.

    Uniform residuals of 1 give each score an error of ``score / (1 - damping)``, and residuals equal
    to the degrees give ``degree / (1 - damping)``. Normalising by a combination of both allows
    high-degree nodes larger residuals, in line with their larger scores.
    """
    min_ratio = scores_df.selectExpr("greatest(min(previous / degree), 0D)").scalar()
    (max_residual,) = (
        scores_df.withColumn("lowest", min_ratio)
        .selectExpr("max(abs(residual) / (1 + lowest * degree))")
        .first()
    )
    error_per_term = (max_residual or 0.0) / (1 - damping)
    return 2 * error_per_term / max(1 - error_per_term, 0.5)


class _Graph:
    """Adjacency lists of receivers: neighbours, or shared member groups (crowds) whose totals go to their owners.

    A high-degree node's list is split into chunks that are joined separately. Every member also has a self-loop
    that propagates its state, so each iteration reads the scores once and iterations can be chained.
    """

    def __init__(self, members_df: DataFrame):
        reachability = compute_reachability(
            members_df.withColumnRenamed("member", "owner"), members_df
        )
        direct_df = reachability.paths.filter("NOT is_covered")
        edges_df = direct_df.selectExpr(
            "owner", "false AS is_crowd", "member", "int(owner <> member) AS sign"
        )
        if reachability.crowds is not None:
            # Crowd totals include the owner's own contribution; a self-loop with sign -1 cancels it.
            edges_df = edges_df.union(
                reachability.crowds.selectExpr("owner", "false", "owner", "-1")
            )
            crowd_members_df = reachability.crowd_members.filter("NOT is_covered")
            edges_df = edges_df.union(
                crowd_members_df.selectExpr("crowd", "true", "member", "1")
            )
        edges_df = stage(edges_df.distinct(), "links")

        self._audience = None
        if reachability.crowds is not None:
            self_loops_df = edges_df.filter("sign < 1").selectExpr(
                "owner", "owner AS receiver", "false AS is_crowd"
            )
            self._audience = stage(
                self_loops_df.union(
                    reachability.crowds.selectExpr("owner", "crowd", "true")
                ),
                "audience",
            )
            self._audience_key = profile_key(self._audience, "receiver", "is_crowd")

        degrees_df = self._deliver(edges_df.withColumn("inflow", F.col("sign"))).toDF(
            "member", "degree"
        )
        chunk_counts_df = edges_df.groupBy("member").agg(
            F.expr(f"ceil(count(*) / {NEIGHBOURS_PER_ROW}) AS parts")
        )
        self.nodes = stage(
            degrees_df.filter("degree > 0").join(chunk_counts_df, "member"), "nodes"
        )

        joined_df = salted_join(
            edges_df, self.nodes.drop("degree"), profile_key(edges_df, "member")
        )
        edges_by_chunk = joined_df.groupBy(
            "member", F.expr("pmod(xxhash64(owner), parts) AS part")
        )
        receivers = F.expr("collect_list(struct(owner, is_crowd)) AS receivers")
        self._lists = stage(
            edges_by_chunk.agg(receivers, F.expr("min(sign) AS own_sign")), "lists"
        )

        # Every iteration has the same plan and a known size, so AQE would only add a job per shuffle.
        num_tasks = min(
            edges_df.count() // _EDGES_PER_TASK + 1,
            get_shuffle_partitions(members_df.sparkSession),
        )
        self.step_settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_tasks),
        }

    def with_inflow(self, scores_df: DataFrame) -> DataFrame:
        """Return each owner's state and the sum of ``score / degree`` over its neighbours."""
        chunks_df = scores_df.selectExpr(
            "*", "explode(sequence(0L, parts - 1)) AS part"
        )
        is_self_loop = "owner = member AND NOT is_crowd"
        messages_df = (
            chunks_df.join(self._lists, ["member", "part"])
            .selectExpr("*", "inline(receivers)")
            .selectExpr(
                "owner",
                "is_crowd",
                f"if({is_self_loop}, own_sign, 1) * score / degree AS inflow",
                *(
                    f"if({is_self_loop}, {name}, NULL) AS {name}"
                    for name in _STATE_COLUMNS
                ),
            )
        )
        return self._deliver(messages_df, *_STATE_COLUMNS)

    def _deliver(self, messages_df: DataFrame, *state_cols: str) -> DataFrame:
        """Sum ``inflow`` per owner, adding each crowd's total to all of its owners."""
        agg_exprs = [
            F.expr("sum(inflow) AS inflow"),
            *(F.expr(f"max({name}) AS {name}") for name in state_cols),
        ]
        if self._audience is not None:
            receiver_totals_df = messages_df.groupBy(
                F.expr("owner AS receiver"), "is_crowd"
            ).agg(*agg_exprs)
            messages_df = salted_join(
                self._audience, receiver_totals_df, self._audience_key
            )
        return messages_df.groupBy("owner").agg(*agg_exprs)
