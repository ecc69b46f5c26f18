"""Tests for the edit-distance join and title linking against brute-force pairwise comparison."""

import re
import unicodedata
from random import Random

import pytest

from civitome.books.linking import link_rated_titles, link_titles
from civitome.operators.edit_distance import match_within_two_edits
from tests.support import assert_same_rows, make_df, collect_tuples


def reference_edit_distance(left: str, right: str, limit: int = 2) -> int:
    """Return the Levenshtein distance if it is at most ``limit``, otherwise a value greater than ``limit``."""
    if left == right:
        return 0
    if not limit or abs(len(left) - len(right)) > limit:
        return limit + 1
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return 1 + min(
        reference_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], limit - 1
        )
        for a, b in [(0, 1), (1, 0), (1, 1)]
    )


def normalise_title(title: str) -> str:
    return re.sub(" +", " ", unicodedata.normalize("NFC", title).lower().strip(" "))


@pytest.mark.parametrize("segments", [2, 5, 12])
def test_finds_all_pairs_within_two_edits(spark, as_if_large, segments):
    rng, alphabet = Random(segments), "abé𝄞"
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 1, 3, 7, 12, 13, 30, 500)
    ]
    while len(texts) < 300:
        text = rng.choice(texts)
        pos = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        texts.append(
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    queries, candidates = texts[::2], texts[1::2]
    dfs = (
        make_df(spark, "text string", [(text,) for text in [*side, None]])
        for side in (queries, candidates)
    )
    pairs = (
        (left, right, reference_edit_distance(left, right))
        for left in set(queries)
        for right in set(candidates)
    )
    assert_same_rows(
        collect_tuples(match_within_two_edits(*dfs, segments)),
        [pair for pair in pairs if pair[2] <= 2],
    )


def test_links_match_hand_computed_values(spark):
    rated_titles = [
        "the kiln",
        "the kiln",
        " THE  KILN",
        "Café",
        "The Kilt",
        "The Kelp",
        "The Help",
        "",
        None,
    ]
    catalogue_titles = [
        "The Kiln",
        "the kiln",
        "the kiln",
        "CAFÉ",
        "The Kilo",
        "ab",
        None,
    ]
    records = make_df(
        spark, "book_records", [{"title": title} for title in rated_titles]
    )
    linked_df = link_titles(
        records,
        make_df(
            spark, "book_catalogue", [{"title": title} for title in catalogue_titles]
        ),
    )
    expected = [
        ("the kiln", 2, "exact", "the kiln", 0),
        (" THE  KILN", 1, "respelled", "The Kiln", 0),
        ("Café", 1, "respelled", "CAFÉ", 0),
        ("The Kilt", 1, "near", "The Kiln", 1),
        ("The Kelp", 1, "near", "The Kiln", 2),
        ("The Help", 1, "none", None, None),
        ("", 1, "near", "ab", 2),
        (None, 1, "none", None, None),
    ]
    assert_same_rows(collect_tuples(linked_df), expected)


def test_links_match_brute_force_reference(spark, tables):
    catalogue = {
        title: normalise_title(title)
        for (title,) in tables.rows(
            "SELECT title FROM book_catalogue WHERE title NOT NULL"
        )
    }

    def find_match(title: str) -> tuple:
        if title in catalogue:
            return "exact", title, 0
        normalised = normalise_title(title)
        distance, nearest = min(
            (reference_edit_distance(normalised, other), raw_title)
            for raw_title, other in catalogue.items()
        )
        return (
            ("near" if distance else "respelled", nearest, distance)
            if distance <= 2
            else ("none", None, None)
        )

    title_counts = tables.rows(
        "SELECT title, count(*) FROM book_records GROUP BY title"
    )
    assert_same_rows(
        collect_tuples(link_rated_titles(spark, tables.dir)),
        [(*row, *find_match(row[0])) for row in title_counts],
    )


def test_empty_tables_produce_no_links(spark, empty_tables):
    assert link_rated_titles(spark, empty_tables.dir).collect() == []
