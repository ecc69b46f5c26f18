"""A small edge-case corpus and related test helpers. All text is synthetic."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from tests.support import make_df

FIELDS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
WHITESPACE = " \t\n\x0b\x0c\r"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b",
    "\n\n",
    "One",
    "one",
    "two words",
    "12 34 !!",
    "no break space \x85 next　 line \x1c end\x00 nul",
    "ÉCOLE École école Σίσυφος İstanbul 東京タワー 😀 and some more words to read",
    "it's <|endoftext|>  they'll  \n\n  go.  Now,then ...'s a<|endoftext|>.b",
    "spam and eggs and ham " * 9,
    "a a a a a a",
    "#*$%&|<> same line\n\nsame line\nsame line\n \n \nSame line",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def make_random_text(rng: Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("abdeiklmnorstué", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["the"], [make_random_text(rng, 1)]])
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build rows with unique ids: edge-case texts, a very long text, shared lines, and exact and near-duplicates."""
    rng = Random(7)
    banner = "Welcome to page 17 of our very fine site"
    notice = "This Notice Is Long Enough To Count"
    duplicate_text = make_random_text(rng, 40)
    near_duplicate_base = make_random_text(rng, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:2],
        "\n".join(make_random_text(rng, 50) for _ in range(200)),
        banner,
    ]
    texts += [
        f"{banner.replace('17', str(n))}\n{make_random_text(rng, rng.randint(1, 60))}"
        for n in range(60)
    ]
    texts += [
        f"{make_random_text(rng, 30)}\n{line}\n{line}"
        for line in (notice, notice.upper(), f"\t{notice} \r")
    ]
    texts += [duplicate_text] * 45 + [
        apply_random_edits(rng, near_duplicate_base, n % 5) for n in range(40)
    ]
    texts += [make_random_text(rng, rng.randint(5, 900)) for _ in range(40)]
    sources = ["big", "big", "big", "small", "Ünï", None, ""]
    return [
        (
            3 * n - 20,
            text,
            rng.choice(["aa", "bb", None]),
            rng.choice(sources),
            len(text or ""),
        )
        for n, text in enumerate(texts)
    ]


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from rows of ``doc_id``, ``text`` and an optional ``source``."""
    return make_df(spark, "doc_id bigint, text string, source string", rows)


def with_clashing_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with an operator's temporary and output columns, plus one that needs quoting."""
    names = [
        "row",
        "key",
        "note",
        "count",
        "hash",
        "draw",
        "_key",
        "_note",
        "_value",
        "_row",
        "_salt",
        "a.b",
        *output_cols,
    ]
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in names), "map(1, 2) AS lookup"
    )


def assert_clashing_columns_kept(df: DataFrame) -> None:
    passthrough_df = df.selectExpr(
        "concat(row, key, count, hash, _key, _note, _value, _row, _salt, `a.b`)",
        "lookup[1]",
    )
    assert {tuple(row) for row in passthrough_df.collect()} == {("mine" * 10, 2)}
