"""Fuzzy-match rated titles to catalogue titles, tolerating differences in case, spacing and spelling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.functions.text import compose_accents, normalise_text
from civitome.operators.edit_distance import match_within_two_edits
from civitome.operators.skew import profile_key, salted_join
from civitome.plans.scratch import stage
from civitome.sources.tables import read_table

_MATCH_KIND = """CASE
    WHEN is_listed THEN 'exact'
    WHEN respelling IS NOT NULL THEN 'respelled'
    WHEN nearest IS NOT NULL THEN 'near'
    ELSE 'none' END"""


def normalise_title(title: Column) -> Column:
    """Normalise a title by composing accents, lowercasing, trimming and collapsing repeated spaces."""
    return F.regexp_replace(normalise_text(compose_accents(title)), " +", " ")


def link_titles(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each distinct title in ``records`` with its ``record_ct`` and matching catalogue title.

    ``match_kind`` is ``exact`` for an identical title, ``respelled`` if the normalised titles are equal,
    ``near`` if their edit distance is one or two, and otherwise ``none``, with a null ``matched_title``
    and ``distance``. Ties go to the smallest title in code point order. Null titles never match, and
    duplicate catalogue rows do not affect the result.
    """
    normalised = normalise_title(F.col("title"))
    rated = stage(
        records.groupBy("title")
        .agg(F.expr("count(*) AS record_ct"))
        .withColumn("text", normalised),
        "rated",
    )
    catalogue_titles = stage(
        catalogue.select("title").dropna().distinct().withColumn("text", normalised),
        "listed",
    )
    canonical_titles = stage(
        catalogue_titles.groupBy("text").agg(F.min("title").alias("respelling")),
        "plain-forms",
    )

    key_profile = profile_key(rated, "text")
    linked = rated.join(
        catalogue_titles.selectExpr("title", "true AS is_listed"), "title", "left"
    )
    linked = stage(salted_join(linked, canonical_titles, key_profile, "left"), "linked")
    fuzzy_pairs = match_within_two_edits(
        linked.filter("respelling IS NULL"), canonical_titles
    )
    fuzzy_pairs = stage(fuzzy_pairs.withColumnRenamed("listed", "text"), "near-forms")
    matches = salted_join(
        fuzzy_pairs, canonical_titles, profile_key(fuzzy_pairs, "text")
    )
    nearest = matches.groupBy(F.col("sought").alias("text")).agg(
        F.expr("min(struct(distance, respelling)) AS nearest")
    )
    return salted_join(linked, nearest, key_profile, "left").selectExpr(
        "title",
        "record_ct",
        f"{_MATCH_KIND} AS match_kind",
        "if(is_listed, title, coalesce(respelling, nearest.respelling)) AS matched_title",
        "if(respelling IS NULL, nearest.distance, 0) AS distance",
    )


def link_rated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each title in ``book_records`` to ``book_catalogue``, keeping unmatched titles."""
    return link_titles(
        read_table(spark, tables_dir, "book_records"),
        read_table(spark, tables_dir, "book_catalogue"),
    )
