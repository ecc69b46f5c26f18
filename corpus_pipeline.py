"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve their input columns. See each stage's operator for how it handles nulls, empty texts and
duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.llm.columns import unused_column_name
from civitome.llm.jaccard import drop_near_duplicates
from civitome.llm.line_dedup import drop_repeated_lines
from civitome.llm.mixing import assign_cyclic_weights, plan_mix
from civitome.llm.quality import apply_quality_rules
from civitome.llm.queries import SOURCE_WEIGHTS, build_packing_layout, read_documents
from civitome.llm.text import word_count
from civitome.plans.scratch import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that are too short, repetitive or lose too much text."""
    original_col = unused_column_name(docs, "original")
    flagged_df = apply_quality_rules(docs.withColumn(original_col, F.struct("*")))
    return _restore_original_columns(flagged_df.filter("kept"), original_col)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the newest. No documents are dropped."""
    original_col = unused_column_name(docs, "original")
    return _restore_original_columns(
        drop_repeated_lines(docs.withColumn(original_col, F.struct("*")), keep="last"),
        original_col,
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights by word count. A document appears up to three times, with the same id."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), word_count("text")
    ).take(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return one row per document chunk."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the session's shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs


def _restore_original_columns(df: DataFrame, original_col: str) -> DataFrame:
    """Expand the struct ``original_col``, using the current ``text`` and recomputing ``n_chars`` if present."""
    row_struct = F.col(original_col).withField("text", F.col("text"))
    original_schema = df.schema[original_col].dataType
    if "n_chars" in original_schema.names:
        row_struct = row_struct.withField(
            "n_chars", F.length("text").cast(original_schema["n_chars"].dataType)
        )
    return df.select(row_struct.alias("row")).select("row.*")
