"""Exact Jaccard similarity join over the word n-grams (shingles) of documents.

Most documents have no near-duplicates, and a cheap count prunes them: they have so many unique shingles
that their prefix contains no shared ones. The remaining candidates are deduplicated by shingle set, so
exact duplicates are never paired, and passed to the grouped prefix join (see ``prefix_join``).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitome.llm.columns import with_computed
from civitome.llm.prefix_join import Threshold, all_links, spanning_links
from civitome.llm.shingles import shingle_set
from civitome.llm.workers import stage_in_small_batches
from civitome.operators.components import connected_components
from civitome.operators.sieve import wide_lookup_join
from civitome.operators.skew import lookup_join
from civitome.plans.scratch import stage
from civitome.plans.shipping import ship_package

# The pruning pass counts only shingles whose hash is a multiple of this value, across all documents. It can
# rule documents out but never link them, so a larger value shifts work to the join without changing results.
_FIRST_COUNT_STRIDE = 4


@dataclass(frozen=True)
class SimilarDocuments:
    """The result of a Jaccard similarity join.

    ``documents`` has one row per input row: ``doc_id``, ``n_shingles``, ``representative_id`` (the smallest id
    with the same shingle set) and ``component_id`` (the smallest id in the connected component). ``links``
    holds the ``similarity`` of pairs of representatives, identified by ``doc_id`` and ``other_id``.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    df: DataFrame,
    *,
    width: int = 5,
    similarity: float = 0.8,
    every_link: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarDocuments:
    """Link documents whose sets of ``width``-word shingles meet the Jaccard ``similarity`` threshold.

    Connected components are always complete. By default, only enough links to connect them are returned.
    ``every_link`` returns all links, whose count is quadratic in the size of the largest near-duplicate cluster.

    A text with fewer than ``width`` words is a single shingle. Texts that are null or have no words produce
    no shingles and never match. The threshold is inclusive. Each row is a separate document, so duplicate
    rows match like any other duplicates. Null ids are included but never selected as the smallest id.
    Other columns are ignored, and empty input returns no rows.
    """
    if width < 1:
        raise ValueError("width must be 1 or more")
    threshold = Threshold.of(similarity)
    ship_package(df.sparkSession)
    texts_df = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    summary_df = stage_in_small_batches(
        _summarise_shingle_sets(texts_df, width), "shingle-summaries"
    )
    candidates_df = stage(_find_candidate_sets(summary_df, threshold), "contenders")
    sets_df = stage_in_small_batches(
        _rebuild_shingle_sets(candidates_df, texts_df, width), "shingle-sets"
    )
    links_df = (all_links if every_link else spanning_links)(sets_df, threshold)

    components_df = connected_components(links_df.select("a", "b")).withColumnRenamed(
        "node", "set_id"
    )
    members_df = lookup_join(candidates_df, components_df, ["set_id"], "left")
    min_ids_df = (
        members_df.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("first_id").alias("least_id"))
    )
    id_map_df = lookup_join(
        members_df, stage(min_ids_df, "least-ids"), ["component"], "left"
    )
    id_map_df = stage(
        id_map_df.select("fingerprint", "first_id", "least_id"), "classes"
    )
    docs_df = lookup_join(
        summary_df.select("doc_id", "n_shingles", "fingerprint"),
        id_map_df,
        ["fingerprint"],
        "left",
    )

    for side in ("a", "b"):
        links_df = links_df.join(
            candidates_df.select(
                F.col("set_id").alias(side), F.col("first_id").alias(f"{side}_id")
            ),
            side,
        )
    return SimilarDocuments(
        docs_df.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(first_id, doc_id) AS representative_id",
            "coalesce(least_id, first_id, doc_id) AS component_id",
        ),
        links_df.selectExpr(
            "least(a_id, b_id) AS doc_id",
            "greatest(a_id, b_id) AS other_id",
            "similarity",
        ),
    )


def drop_near_duplicates(
    df: DataFrame,
    *,
    width: int = 5,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows whose id is linked, directly or transitively, to a smaller id.

    Rows are filtered by id, so rows sharing an id are kept or dropped together. Rows with a null id are kept.
    """
    components_df = jaccard_join(
        df, width=width, similarity=similarity, id_col=id_col, text_col=text_col
    ).documents
    duplicates_df = stage(
        components_df.filter("doc_id <> component_id").select("doc_id"),
        "near-duplicates",
    )
    packed_df = df.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"))
    return wide_lookup_join(
        packed_df, duplicates_df, ["doc_id"], "left_anti", spread_by="doc_id"
    ).select("row.*")


def _fingerprint(shingles: Column) -> Column:
    """Return a 128-bit fingerprint of a shingle set."""
    return F.struct(
        F.xxhash64(shingles).alias("high"), F.xxhash64(F.lit(1), shingles).alias("low")
    )


def _summarise_shingle_sets(texts_df: DataFrame, width: int) -> DataFrame:
    def build_summary_cols(shingles: Column) -> dict[str, Column]:
        return {
            "row": F.monotonically_increasing_id(),
            "n_shingles": F.size(shingles).cast("bigint"),
            "fingerprint": _fingerprint(shingles),
            "counted": F.filter(
                shingles, lambda shingle: shingle % _FIRST_COUNT_STRIDE == 0
            ),
        }

    return with_computed(texts_df, shingle_set("text", width), build_summary_cols).drop(
        "text"
    )


def _find_candidate_sets(summary_df: DataFrame, threshold: Threshold) -> DataFrame:
    """Return ``fingerprint``, ``set_id`` and ``first_id`` for each distinct set that could match another row."""
    exploded_df = summary_df.select("row", F.explode("counted").alias("shingle"))
    unique_df = (
        exploded_df.groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("row").alias("row"))
        .filter("n = 1")
    )
    counts_df = summary_df.drop("counted").join(
        unique_df.groupBy("row").agg(F.count("*").alias("n_unique")), "row", "left"
    )
    size = F.col("n_shingles")
    candidates_df = counts_df.filter(
        (size > 0) & threshold.reached(size - F.coalesce("n_unique", F.lit(0)), size)
    )
    return candidates_df.groupBy("fingerprint").agg(
        F.min("row").alias("set_id"), F.min("doc_id").alias("first_id")
    )


def _rebuild_shingle_sets(
    candidates_df: DataFrame, texts_df: DataFrame, width: int
) -> DataFrame:
    """Recompute ``shingles`` for each ``set_id`` from one text. Ids are wrapped in a struct for a null-safe join."""
    lookup_df = candidates_df.select(
        F.struct(F.col("first_id").alias("doc_id")).alias("key"),
        "set_id",
        "fingerprint",
    )
    joined_df = wide_lookup_join(
        texts_df.select(F.struct("doc_id").alias("key"), "text"), lookup_df, ["key"]
    )
    shingled_df = with_computed(
        joined_df, shingle_set("text", width), lambda shingles: {"shingles": shingles}
    )
    matched_df = shingled_df.filter(
        _fingerprint(F.col("shingles")) == F.col("fingerprint")
    )
    return matched_df.select("set_id", "shingles").dropDuplicates(["set_id"])
