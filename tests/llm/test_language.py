"""Test language identification on held-out accuracy and against a reference out-of-place distance."""

import zlib
from collections import Counter

import pytest

from civitome.llm import language
from civitome.llm.language import identify_language, train_profiles
from civitome.llm.queries import language_report
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)
from tests.support import make_df, collect_tuples


def reference_ngram_profile(text: str, profile_size: int) -> list[str]:
    words = "".join(char.lower() if char.isalpha() else " " for char in text).split()
    padded = [f" {word} " for word in words]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :profile_size
    ]


def reference_language_score(text: str, training_text: str, profile_size: int) -> float:
    doc_profile = reference_ngram_profile(text, profile_size)
    lang_profile = reference_ngram_profile(training_text, profile_size)
    distance = sum(
        abs(rank - lang_profile.index(ngram)) if ngram in lang_profile else profile_size
        for rank, ngram in enumerate(doc_profile)
    )
    return 1 - distance / (profile_size * len(doc_profile))


def test_predicts_trained_language_or_undetermined_for_every_document(spark, corpus):
    predictions = {
        row.doc_id: row for row in language_report(spark, corpus.dir).collect()
    }
    known_langs = {
        lang
        for (lang,) in corpus.rows("SELECT lang FROM documents WHERE lang IS NOT NULL")
    }
    assert predictions.keys() == corpus.texts().keys()
    for doc_id, text in corpus.texts().items():
        assert predictions[doc_id].held_out == (
            zlib.crc32(str(doc_id).encode()) % 3 == 1
        )
        assert predictions[doc_id].lang_pred in (
            known_langs if any(map(str.isalpha, text)) else {"und"}
        )
        assert 0 <= predictions[doc_id].score <= 1


def test_held_out_accuracy(spark, sample_corpus):
    labels = dict(sample_corpus.rows("SELECT doc_id, lang FROM documents"))
    held_out = language_report(spark, sample_corpus.dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.98 * len(held_out)
        > 0
    )


def test_scores_use_out_of_place_distance_and_ties_break_alphabetically(spark):
    training_texts = {
        "en": "The cat and the hat sat on that mat.",
        "el": "Καλημέρα κόσμε, καλή μέρα",
    }
    rows = [
        *training_texts.items(),
        *training_texts.items(),
        ("twin", training_texts["en"]),
        (None, "zzz"),
        ("xx", None),
        ("xx", "123"),
    ]
    profiles = train_profiles(
        with_clashing_columns(make_df(spark, "lang string, text string", rows)),
        profile_size=25,
    )
    texts = [
        "That THIN cat!",
        "That THIN cat!",
        "καλή 42 μέρα",
        "qqq",
        "",
        None,
        "4 + 4",
    ]
    result_df = identify_language(
        with_clashing_columns(documents(spark, list(enumerate(texts))), "score"),
        profiles,
    )
    assert_clashing_columns_kept(result_df)
    assert collect_tuples(result_df.orderBy("doc_id").select("lang_pred", "score")) == [
        *[
            (
                "en",
                pytest.approx(
                    reference_language_score(texts[0], training_texts["en"], 25)
                ),
            )
        ]
        * 2,
        (
            "el",
            pytest.approx(reference_language_score(texts[2], training_texts["el"], 25)),
        ),
        ("el", 0.0),
        *[("und", 0.0)] * 3,
    ]
    untrained_result_df = identify_language(
        documents(spark, [(None, "some text")]), profiles.limit(0)
    )
    assert collect_tuples(untrained_result_df.select("lang_pred", "score")) == [
        ("und", 0.0)
    ]


@pytest.mark.parametrize("window", [1, 7, 43, 44])
def test_ngram_counts_are_independent_of_window_size(monkeypatch, window):
    text = "The quick brown fox jumps over the lazy dog"
    expected = [values.tolist() for values in language._count_ngrams(text)]
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", window)
    assert [values.tolist() for values in language._count_ngrams(text)] == expected
