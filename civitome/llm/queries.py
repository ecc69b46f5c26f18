"""Report queries that run each operator with production settings on a full table from a tables directory.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``embeddings`` has ``vec_id`` and
``embedding``. The reports contain digests instead of raw text and token ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.llm import (
    jaccard,
    language,
    licences,
    line_dedup,
    mixing,
    neighbours,
    packing,
    quality,
    sharding,
)
from civitome.llm.text import null_to_empty, word_count
from civitome.llm.token_files import read_token_files, write_token_files
from civitome.llm.tokens import Vocabulary
from civitome.plans.scratch import new_folder, stage
from civitome.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
SEQUENCE_END_ID = 0
FILE_END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's quality signals, removed boilerplate counts and whether it is kept."""
    quality_df = quality.apply_quality_rules(read_documents(spark, tables_dir))
    boilerplate_cols = ("depleted", "n_boilerplate_lines", "n_boilerplate_words")
    return quality_df.select(
        "doc_id", *quality.SIGNALS, "base_failed", "kept", *boilerplate_cols
    )


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count dropped lines per document when lines shared by three or more documents are kept only in the latest."""
    deduplicated_df = line_dedup.drop_repeated_lines(
        read_documents(spark, tables_dir), keep="last"
    )
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def build_packing_layout(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    vocabulary = Vocabulary.named(VOCABULARY_FILE, SEQUENCE_END_ID, tokenizer_dir)
    pieces_df = packing.split_into_pieces(docs_df, vocabulary, SEQUENCE_TOKENS)
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the layout of all documents packed into 2,048-token sequences."""
    return build_packing_layout(read_documents(spark, tables_dir))


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's licences, their most restrictive terms and the positions of its licence notices."""
    licences_df = licences.scan_licences(read_documents(spark, tables_dir))
    return licences_df.select("doc_id", "licences", "terms", "notices", "sentence_ids")


def token_file_report(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back and report each document's offset, length and checksum."""
    output_dir = output_dir or new_folder(spark, "token-files")
    vocabulary = Vocabulary.named(VOCABULARY_FILE, FILE_END_ID, tokenizer_dir)
    write_token_files(read_documents(spark, tables_dir), output_dir, vocabulary)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's predicted language, holding out a third from training to measure accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs_df = read_documents(spark, tables_dir).withColumn("held_out", is_held_out)
    profiles = language.train_profiles(docs_df.filter("NOT held_out"))
    return language.identify_language(docs_df, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def neighbour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the 20 nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings_df = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return neighbours.find_nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, k=20
    )


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's shard and slot with 40 shards, and its shard after resharding to 41."""
    text_bytes = null_to_empty("text").cast("binary")
    size = F.length(text_bytes).cast("bigint") + ROW_OVERHEAD_BYTES
    docs_df = read_documents(spark, tables_dir).select(
        "doc_id",
        size.alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.with_shard(
        sharding.assign_shards(docs_df, SHARDS), SHARDS + 1, output="grown_shard"
    )


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the number of words sampled per document for a corpus-sized mix with source weights 5, 2, 1."""
    docs_df = read_documents(spark, tables_dir)
    word_counts_df = stage(
        docs_df.select("doc_id", "source", word_count("text").alias("size")),
        "word-counts",
    )
    plan = mixing.plan_mix(
        word_counts_df,
        mixing.assign_cyclic_weights(word_counts_df, SOURCE_WEIGHTS),
        F.col("size"),
    )
    mixed_df = plan.annotate(word_counts_df)
    return mixed_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def similarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's connected component, using Jaccard similarity >= 0.85 on four-word shingles."""
    result = jaccard.jaccard_join(
        read_documents(spark, tables_dir), width=4, similarity=0.85
    )
    return result.documents.select(
        "doc_id", "n_shingles", "component_id", "representative_id"
    )
