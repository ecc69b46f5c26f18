"""Find all pairs of strings within Levenshtein distance 2, without a cross join.

Each reference string is split into equal-length segments. Two edits affect at most two of them, so the substrings
before, between and after those two appear unchanged in the query string, the middle shifted by at most one position.
Both sides are joined on hashes of these three parts, for every pair of segments, and the candidates are verified.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitome.operators.skew import profile_key, salted_join
from civitome.plans.scratch import stage

MAX_EDITS = 2

# All combinations of length changes that the two edits can cause.
_LENGTH_DELTAS = list(product((-1, 0, 1), repeat=MAX_EDITS))


def match_within_two_edits(
    queries: DataFrame, references: DataFrame, n_segments: int = 12
) -> DataFrame:
    """Fuzzy-match distinct ``text`` values, returning ``sought`` (query), ``listed`` (reference) and ``distance``.

    An edit inserts, deletes or replaces one code point. Strings are never truncated, and null matches
    nothing. Only strings that agree outside two segments are compared, so a larger ``n_segments`` means more
    hashes per string and fewer comparisons, but the same result.
    """
    if n_segments < MAX_EDITS:
        raise ValueError(f"segments must be {MAX_EDITS} or more")
    texts = {
        "sought": _assign_text_ids(queries),
        "listed": _assign_text_ids(references),
    }
    probes = stage(
        _segment_signatures(texts["sought"], n_segments, _LENGTH_DELTAS).toDF(
            "sought_id", "signature"
        ),
        "probes",
    )
    index = stage(
        _segment_signatures(texts["listed"], n_segments, [(0, 0)]).toDF(
            "listed_id", "signature"
        ),
        "signatures",
    )
    signature_matches = salted_join(index, probes, profile_key(index, "signature"))
    joined = candidates = stage(
        signature_matches.select("sought_id", "listed_id").distinct(), "candidates"
    )
    for side, text_lookup in texts.items():
        joined = salted_join(
            joined,
            text_lookup.toDF(f"{side}_id", side),
            profile_key(candidates, f"{side}_id"),
        )
    distance = F.levenshtein("sought", "listed", MAX_EDITS)
    return joined.select("sought", "listed", distance.alias("distance")).filter(
        "distance >= 0"
    )


def _assign_text_ids(texts: DataFrame) -> DataFrame:
    distinct = texts.select("text").dropna().distinct()
    return stage(
        distinct.select(F.monotonically_increasing_id().alias("id"), "text"), "texts"
    )


def _segment_signatures(
    texts: DataFrame, n_segments: int, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Return ``id`` and each string's pre-edit signatures, assuming two segments changed by ``length_deltas``."""

    def build_inline_sql(aliases: str, values) -> str:
        return f"inline(array({', '.join(f'struct{value}' for value in values)})) AS ({aliases})"

    def build_offset_sql(segment: str) -> str:
        return f"int(({segment}) * bigint(size) DIV {n_segments})"

    with_deltas = texts.selectExpr(
        "*", build_inline_sql("shift, growth", length_deltas)
    )
    with_size = with_deltas.selectExpr(
        "*", "length(text) - shift - growth AS size"
    ).filter("size >= 0")
    segment_pairs = with_size.selectExpr(
        "*", build_inline_sql("one, other", combinations(range(n_segments), MAX_EDITS))
    )
    prefix = f"left(text, {build_offset_sql('one')})"
    middle = f"substring(text, {build_offset_sql('one + 1')} + shift + 1, {build_offset_sql('other')} - {build_offset_sql('one + 1')})"
    suffix = f"right(text, size - {build_offset_sql('other + 1')})"
    return segment_pairs.selectExpr(
        "id", f"xxhash64(size, one, other, {prefix}, {middle}, {suffix})"
    )
