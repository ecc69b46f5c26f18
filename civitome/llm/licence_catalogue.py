"""Known licence sentence patterns and the rules that map sentence sequences to licences.

Patterns are Java regular expressions searched for in a normalised sentence: lowercased, "licence" spelled
"license", punctuation collapsed to single spaces, and dots kept only within version numbers.
"""

from typing import NamedTuple

# Categories of licence terms, from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)
# Fallback categories for notices that state no terms. Any other notice takes precedence.
UNKNOWN, RESERVED = "unknown", "reserved"


class Rule(NamedTuple):
    """A licence (its SPDX identifier, if it has one) and the consecutive sentence ids that identify it."""

    licence: str
    terms: str
    sentences: tuple[str, ...]


class Catalogue(NamedTuple):
    """Sentence patterns keyed by id, and licence rules. Both are ordered, and the first match wins."""

    sentences: dict[str, str]
    rules: tuple[Rule, ...]


_GRANT_PATTERN = r"\b(licensed|released|distributed|available|published|provided|modify it) under|\b(governed by|subject to)"
_OR_LATER_PATTERN = r".{0,60}\b(any later version|or later)"

# Licences granted by name in a single sentence, as (identifier, terms, name pattern).
_NAMED_LICENCES = (
    ("Apache-2.0", "permissive", r"apache (software )?(license )?(version |v ?)?2"),
    ("MIT", "permissive", r"mit"),
    ("ISC", "permissive", r"isc"),
    (
        "BSD-3-Clause",
        "permissive",
        r"(bsd 3 clause|(3 clause|new|modified|revised) bsd)",
    ),
    ("BSD-2-Clause", "permissive", r"(bsd 2 clause|(2 clause|simplified) bsd)"),
    ("BSL-1.0", "permissive", r"boost software license"),
    ("Zlib", "permissive", r"zlib"),
    ("MPL-2.0", "weak-copyleft", r"(mozilla public license|mpl) (version |v ?)?2"),
    ("EPL-2.0", "weak-copyleft", r"(eclipse public license|epl) (version |v ?)?2"),
    ("EPL-1.0", "weak-copyleft", r"(eclipse public license|epl) (version |v ?)?1"),
    ("CC0-1.0", "public-domain", r"(cc0|creative commons zero)"),
    ("Unlicense", "public-domain", r"unlicense"),
)
_GNU_LICENCES = (
    ("AGPL", "copyleft", r"(affero general public license|agpl)", ("3.0",)),
    (
        "LGPL",
        "weak-copyleft",
        r"((lesser|library) general public license|lgpl)",
        ("3.0", "2.1", "2.0"),
    ),
    ("GFDL", "copyleft", r"(free documentation license|gfdl)", ("1.3", "1.2")),
    ("GPL", "copyleft", r"(general public license|gpl)", ("3.0", "2.0")),
)
_NC = "(nc|non ?commercial)"
_ND = "(nd|no ?deriv(ative)?s)"
_SA = "(sa|share ?alike)"
_CREATIVE_COMMONS = (
    ("CC-BY-NC-ND", "non-commercial", f" {_NC} {_ND}"),
    ("CC-BY-NC-SA", "non-commercial", f" {_NC} {_SA}"),
    ("CC-BY-NC", "non-commercial", f" {_NC}"),
    ("CC-BY-ND", "no-derivatives", f" {_ND}"),
    ("CC-BY-SA", "copyleft", f" {_SA}"),
    ("CC-BY", "permissive", ""),
)
_CREATIVE_COMMONS_VERSIONS = ("4.0", "3.0", "2.5", "2.0")

# Distinctive phrases that identify the sentences of full licence texts and standard headers.
_CLAUSES = {
    "denial": r"\b(not|never|no longer) (be )?(licensed|released|distributed|available|published) under",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-condition": r"copyright notice and this permission notice shall be included",
    "isc-permission": r"permission to use copy modify and (or )?distribute this software for any purpose with or",
    "bsd-permission": r"redistribution and use in source and binary forms",
    "bsd-source": r"redistributions of source code must retain",
    "bsd-binary": r"redistributions in binary form must reproduce",
    "bsd-advertising": r"all advertising materials mentioning features or use",
    "bsd-endorsement": r"be used to endorse or promote products",
    "apache-compliance": r"except in compliance with the license",
    "gnu-warranty": r"distributed in the hope that it will be useful",
    "gnu-copy": r"should have received a copy of the gnu",
    "unlicense-dedication": r"free and unencumbered software released into the public domain",
    "dedication": r"\b(released|placed|dedicated) (in|into|to) the public domain",
    "as-is": r"\b(provided|distributed) .{0,70}\bas is\b.{0,60}warrant",
    "no-liability": r"in no event shall .{0,80}be liable",
    "no-copying": r"unauthori[sz]ed (copying|reproduction|distribution|use) .{0,80}prohibited",
    "rights-reserved": r"\ball rights reserved",
    "copyright": r"\bcopyright (c|(19|20)[0-9]{2})\b",
}
_BSD_CLAUSES = ("bsd-permission", "bsd-source", "bsd-binary")
_TEXT_RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd-advertising", "bsd-endorsement"),
    ),
    Rule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd-endorsement")),
    Rule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    Rule("MIT", "permissive", ("mit-permission", "mit-condition")),
    Rule("MIT-0", "permissive", ("mit-permission", "as-is")),
    Rule("ISC", "permissive", ("isc-permission", "as-is")),
    Rule("Unlicense", "public-domain", ("unlicense-dedication",)),
    Rule("LicenseRef-Public-Domain", "public-domain", ("dedication",)),
    Rule("LicenseRef-Proprietary", "proprietary", ("rights-reserved", "no-copying")),
    Rule("LicenseRef-Proprietary", "proprietary", ("no-copying",)),
    Rule("LicenseRef-All-Rights-Reserved", RESERVED, ("rights-reserved",)),
)


def _expand_named_licences() -> list[tuple[str, str, str]]:
    """Return the named licences plus every GNU and Creative Commons version, most specific patterns first."""
    named_licences = list(_NAMED_LICENCES)
    for family, terms, name_pattern, versions in _GNU_LICENCES:
        for version in versions:
            version_pattern = version.replace(".0", "(.0)?").replace(".", r"\.")
            full_pattern = rf"{name_pattern}( ?v? ?|\b.{{0,70}}?\b(version |v ?)){version_pattern}(?![.0-9])"
            named_licences.append(
                (
                    f"{family}-{version}-or-later",
                    terms,
                    full_pattern + _OR_LATER_PATTERN,
                )
            )
            named_licences.append((f"{family}-{version}-only", terms, full_pattern))
        named_licences.append((f"LicenseRef-{family}", terms, name_pattern))
    for family, terms, elements in _CREATIVE_COMMONS:
        name_pattern = f"(cc by|creative commons attribution){elements}"
        for version in _CREATIVE_COMMONS_VERSIONS:
            named_licences.append(
                (
                    f"{family}-{version}",
                    terms,
                    rf"{name_pattern} (license )?(version |v ?)?\Q{version}\E",
                )
            )
        named_licences.append((f"LicenseRef-{family}", terms, name_pattern))
    return named_licences


def _build_standard_catalogue() -> Catalogue:
    named_licences = _expand_named_licences()
    grant_prefix = (
        rf"({_GRANT_PATTERN}|^license) ((the|an?|terms|and|conditions|of|gnu) ){{0,8}}"
    )
    grant_patterns = {
        f"grant:{licence}": rf"{grant_prefix}{pattern}\b"
        for licence, _, pattern in named_licences
    }
    grant_rules = tuple(
        Rule(licence, terms, (f"grant:{licence}",))
        for licence, terms, _ in named_licences
    )
    return Catalogue(
        {"denial": _CLAUSES["denial"]} | grant_patterns | _CLAUSES,
        _TEXT_RULES + grant_rules,
    )


STANDARD_CATALOGUE = _build_standard_catalogue()
