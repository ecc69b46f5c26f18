"""Tests for the corpus pipeline: per stage on the edge-case corpus and end to end on an empty corpus."""

from collections import Counter

import corpus_pipeline
from civitome.llm.queries import read_documents
from civitome.plans.scratch import stage
from tests.llm.corpus import WHITESPACE, lower_ascii, with_clashing_columns, split_words
from tests.llm.test_jaccard import reference_jaccard_pairs
from tests.llm.test_packing import count_contiguous_sequences


def test_each_stage_transforms_previous_stage_output(spark, odd_corpus, plain_ids):
    raw_df = read_documents(spark, odd_corpus.dir)
    docs = input_df = with_clashing_columns(raw_df, "kept", "n_lines", "copies")
    results = []
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(transform(spark, docs, odd_corpus.dir), name)
        results.append(docs.collect())
    filtered, line_deduplicated, deduplicated, mixed, pieces = results

    original_texts = odd_corpus.texts()
    clean_texts = {
        doc_id: text
        for doc_id, text in original_texts.items()
        if len(split_words(text)) > 100
    }
    assert clean_texts.items() <= {row.doc_id: row.text for row in deduplicated}.items()
    assert all(len(split_words(row.text)) >= 10 for row in filtered)
    assert not any("Welcome" in row.text for row in filtered if row.source == "big")

    assert len(line_deduplicated) == len(filtered) and all(
        row.n_chars == len(row.text) for row in line_deduplicated
    )
    line_keys = [
        {lower_ascii(line.strip(WHITESPACE)) for line in row.text.split("\n")}
        for row in line_deduplicated
    ]
    assert (
        max(
            Counter(
                key for doc_keys in line_keys for key in doc_keys if len(key) >= 20
            ).values()
        )
        < 3
    )

    assert len(deduplicated) < len(line_deduplicated)
    assert not reference_jaccard_pairs(
        [row.text for row in deduplicated if row.text], 5, 80
    )

    copies = Counter(row.doc_id for row in mixed)
    assert (
        copies.keys() < {row.doc_id for row in deduplicated}
        and 1 < max(copies.values()) <= 3
    )
    assert sum(piece.length for piece in pieces) == sum(
        len(plain_ids(row.text)) + 1 for row in mixed
    )
    assert count_contiguous_sequences(pieces, 2048) > 0


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus.dir).collect() == []
