"""Approximate nearest neighbour search by maximum inner product.

Vectors and queries are hash-partitioned by id into blocks of bounded size, so even large numbers of identical
vectors cause no skew. Each pair of query block and vector block is processed in one task, which sorts the
projections and counts collisions (see ``collisions``). Nothing is broadcast or collected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitome.llm.collisions import CollisionIndex, LshConfig
from civitome.operators.skew import get_shuffle_partitions
from civitome.plans.scratch import stage
from civitome.plans.shipping import ship_package

_BLOCK_PAIR_KEY = ("vector_block", "query_block", "dimensions")


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    hashing: LshConfig | None = LshConfig(),
    *,
    block_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` neighbours found per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the exact inner product in double precision, and ties go to the smaller id. A query never
    matches its own id, and gets all other vectors if there are at most ``k``. With ``hashing=None`` the search
    is brute force, which gives the ground truth for ``compute_recall``.

    Rows are dropped if their id is null or their vector is null, empty, all zeros or has a null or non-finite
    component. Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    spark = vectors.sparkSession
    ship_package(spark)
    queries, vectors = (
        stage(_select_valid_vectors(df, id_col, vector_col), "vectors")
        for df in (queries, vectors)
    )
    n_query_blocks, n_vector_blocks = (
        df.count() // block_rows + 1 for df in (queries, vectors)
    )
    # Set the task count explicitly, or Spark would coalesce these small but compute-heavy partitions by size.
    n_tasks = min(
        4 * n_query_blocks * n_vector_blocks, 4 * get_shuffle_partitions(spark)
    )

    def group_by_block_pair(df: DataFrame, vector_block: Column, query_block: Column):
        key_columns = dict(
            zip(_BLOCK_PAIR_KEY, (vector_block, query_block, F.size("vector")))
        )
        return (
            df.withColumns(key_columns)
            .repartition(n_tasks, *_BLOCK_PAIR_KEY)
            .groupBy(*_BLOCK_PAIR_KEY)
        )

    def search(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _search_block(query_table, vector_table, k, hashing)

    query_groups = group_by_block_pair(
        queries, _explode_blocks(n_vector_blocks), _assign_block(n_query_blocks)
    )
    vector_groups = group_by_block_pair(
        vectors, _assign_block(n_vector_blocks), _explode_blocks(n_query_blocks)
    )
    candidates = query_groups.cogroup(vector_groups).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were retrieved, or 1.0 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit"))
    recall = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .selectExpr("avg(coalesce(hit, 0))")
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    valid_vectors = vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), n_blocks).cast("int")


def _explode_blocks(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _search_block(
    query_table: pa.Table, vector_table: pa.Table, k: int, hashing: LshConfig | None
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(query_table) and len(vector_table):
        ids, vectors = _to_ids_and_matrix(vector_table.sort_by("id"))
        index = CollisionIndex(vectors, hashing) if hashing else None
        for query_id, query in zip(*_to_ids_and_matrix(query_table)):
            # Request one extra neighbour because the query may match itself.
            candidate_indices = (
                index.search(query, k + 1) if index else np.arange(len(ids))
            )
            candidate_indices = candidate_indices[ids[candidate_indices] != query_id]
            # Sum row by row so that identical vectors get identical scores regardless of their position.
            scores = (vectors[candidate_indices] * query).sum(axis=1)
            top_k = np.argsort(-scores, kind="stable")[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidate_indices[top_k]],
                    scores[top_k],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = (
        table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    return table["id"].to_numpy(), components.astype(np.float64).reshape(len(table), -1)
