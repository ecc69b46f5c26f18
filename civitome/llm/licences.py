"""Detect licence notices by sentence matching (based on German, Manabe and Inoue, ASE 2010).

Each text is split into sentences, and those containing a legal keyword are normalised and mapped to known
licence sentence ids. Ordered rules then match consecutive ids, so a notice is identified by its full
sequence of clauses: a BSD text with an extra clause is a different licence. The scan is a single projection
of built-in expressions, with no shuffle.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitome.llm.columns import let, with_computed
from civitome.llm.licence_catalogue import (
    RESERVED,
    STANDARD_CATALOGUE,
    TERMS,
    UNKNOWN,
    Catalogue,
)
from civitome.llm.text import null_to_empty

# Case-insensitive prefilter: a licence sentence must contain at least one of these keywords.
_KEYWORDS = (
    *(
        "licen",
        "copyright",
        "©",
        "rights reserved",
        "permission",
        "redistribut",
        "public domain",
        "unauthori",
    ),
    *(
        "warrant",
        "liable",
        "endorse",
        "advertising",
        "gpl",
        "creative commons",
        "ed under",
        "available under",
    ),
)
_SENTENCE_END = "|".join(
    (
        r"(?<=[.!?])(?<!\b(?:[A-Za-z]|Inc|Ltd|Corp|Co|No)\.)(?=\s)",
        r"(?<=\n)(?=[\t #*/;-]{0,80}\r?\n)",
        r"(?<=\n)(?=[\t #*/;-]{0,80}(?:Copyright|SPDX-|Licen[cs](?:ed |e:)|Released |This |All |Permission |Neither ))",
        r"(?=Redistributions? )",
    )
)
_SPDX_TAG_ID = "spdx-tag"
_SPDX_TAG_PATTERN = r"SPDX-License-Identifier:[ \t]*([\w.+()-]*[\w+)](?: (?:AND|OR|WITH) [\w.+()-]*[\w+)]){0,20})"


def scan_licences(
    docs: DataFrame,
    catalogue: Catalogue = STANDARD_CATALOGUE,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Scan the full text of each row of ``docs`` for licence notices, adding or replacing these columns:

    - ``sentence_ids``: the ids of the legal sentences in order, with ``unknown`` for unrecognised ones.
    - ``notices``: ``licence``, ``terms``, ``start`` and ``end`` for each rule match. Offsets are zero-based code
      points, with ``end`` exclusive. Matches do not overlap; the earliest match wins, then the first rule.
      An SPDX tag counts as a notice for the licence expression it contains.
    - ``licences``: the distinct licences, sorted.
    - ``terms``: the most restrictive terms of any notice, or null if there are no notices. Any known licence
      takes precedence over a bare "all rights reserved".

    Null or empty text has no notices. Duplicate rows get the same result, and empty input returns no rows.
    """
    text = null_to_empty(text_col)
    sentences = F.when(_has_keyword(text), F.split(text, _SENTENCE_END)).otherwise(
        F.array()
    )
    legal_sentences = let(
        sentences, lambda arr: _extract_legal_sentences(arr, catalogue)
    )
    scan = let(
        legal_sentences,
        lambda arr: F.struct(
            arr["id"].alias("ids"), _match_notices(arr, catalogue).alias("notices")
        ),
    )

    def build_output_columns(scan_result: Column) -> dict[str, Column]:
        terms_by_strictness = F.lit([UNKNOWN, RESERVED, *TERMS])
        return {
            "sentence_ids": scan_result["ids"],
            "notices": scan_result["notices"],
            "licences": F.array_sort(
                F.array_distinct(scan_result["notices"]["licence"])
            ),
            "terms": F.try_element_at(
                F.array_intersect(terms_by_strictness, scan_result["notices"]["terms"]),
                F.lit(-1),
            ),
        }

    return with_computed(docs, scan, build_output_columns)


def _has_keyword(text: Column) -> Column:
    return let(
        F.lower(text),
        lambda lowercased: reduce(
            or_, (lowercased.contains(keyword) for keyword in _KEYWORDS)
        ),
    )


def _normalise(sentence: Column) -> Column:
    respelled = F.regexp_replace(
        F.regexp_replace(F.lower(sentence), "licenc", "licens"), "©", " copyright "
    )
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(respelled, r"(?<![0-9])\.|\.(?![0-9])", " "),
            "[^a-z0-9.]+",
            " ",
        )
    )


def _extract_legal_sentences(sentences: Column, catalogue: Catalogue) -> Column:
    """Return ``id``, ``tag``, ``start`` and ``end`` for each sentence that contains a legal keyword.

    The offsets assume that ``sentences`` concatenate to the original text.
    """

    def classify_sentence(normalised: Column) -> Column:
        matches = (
            F.when(normalised.rlike(pattern), sentence_id)
            for sentence_id, pattern in catalogue.sentences.items()
        )
        return F.coalesce(*matches, F.lit(UNKNOWN))

    def parse_sentence(sentence: Column, offset: Column) -> Column:
        tag = F.regexp_extract(sentence, _SPDX_TAG_PATTERN, 1)
        return F.struct(
            F.when(tag != "", _SPDX_TAG_ID)
            .otherwise(let(_normalise(sentence), classify_sentence))
            .alias("id"),
            tag.alias("tag"),
            (offset + F.regexp_instr(sentence, F.lit(r"\S")) - 1).alias("start"),
            (offset + F.length(F.rtrim(sentence, F.lit(" \t\r\n")))).alias("end"),
        )

    def accumulate(acc: Column, sentence: Column) -> Column:
        appended = F.array_append(acc["found"], parse_sentence(sentence, acc["offset"]))
        legal_sentences = F.when(_has_keyword(sentence), appended).otherwise(
            acc["found"]
        )
        return F.struct(
            (acc["offset"] + F.length(sentence)).alias("offset"),
            legal_sentences.alias("found"),
        )

    empty_array = F.array().cast(
        "array<struct<id: string, tag: string, start: int, end: int>>"
    )
    return F.aggregate(
        sentences,
        F.struct(F.lit(0).alias("offset"), empty_array.alias("found")),
        accumulate,
    )["found"]


def _match_notices(legal_sentences: Column, catalogue: Catalogue) -> Column:
    """Find non-overlapping notices by applying the first matching rule at each unconsumed sentence, in order."""
    licences, terms, rule_prefixes = (
        F.lit(list(values)) for values in zip(*_flatten_rules(catalogue))
    )

    def build_notice(idx: Column, n_sentences: Column, licence: Column) -> Column:
        known_terms = F.get(terms, F.array_position(licences, licence).cast("int") - 1)
        return F.struct(
            licence.alias("licence"),
            F.coalesce(known_terms, F.lit(UNKNOWN)).alias("terms"),
            legal_sentences[idx]["start"].alias("start"),
            legal_sentences[idx + n_sentences - 1]["end"].alias("end"),
        )

    def accumulate(acc: Column, idx: Column) -> Column:
        def append_notice(n_sentences: Column, licence: Column) -> Column:
            notices = F.array_append(
                acc["found"], build_notice(idx, n_sentences, licence)
            )
            return F.struct((idx + n_sentences).alias("next"), notices.alias("found"))

        def apply_rule(rule_idx: Column) -> Column:
            n_sentences = F.regexp_count(rule_prefixes[rule_idx], F.lit(" "))
            return F.when(rule_idx < 0, acc).otherwise(
                append_notice(n_sentences, licences[rule_idx])
            )

        max_rule_length = max(len(rule.sentences) for rule in catalogue.rules)
        lookahead = F.concat(
            F.array_join(F.slice(legal_sentences, idx + 1, max_rule_length)["id"], " "),
            F.lit(" "),
        )
        matches = let(
            lookahead,
            lambda ids: F.transform(
                rule_prefixes, lambda prefix: ids.startswith(prefix)
            ),
        )
        return (
            F.when(idx < acc["next"], acc)
            .when(
                legal_sentences[idx]["id"] == _SPDX_TAG_ID,
                append_notice(F.lit(1), legal_sentences[idx]["tag"]),
            )
            .otherwise(let(F.array_position(matches, True).cast("int") - 1, apply_rule))
        )

    empty_array = F.array().cast(
        "array<struct<licence: string, terms: string, start: int, end: int>>"
    )
    indices = F.transform(legal_sentences, lambda _, idx: idx)
    return F.aggregate(
        indices,
        F.struct(F.lit(0).alias("next"), empty_array.alias("found")),
        accumulate,
    )["found"]


def _flatten_rules(catalogue: Catalogue) -> list[tuple[str, str, str]]:
    return [
        (rule.licence, rule.terms, "".join(f"{name} " for name in rule.sentences))
        for rule in catalogue.rules
    ]
