"""Small input tables covering the edge cases that their schemas allow.

All names and values are synthetic, and the malformed data is intentional.
"""

import math
from datetime import datetime, timedelta
from random import Random

from civitome.schemas import CATALOGUE_FIELDS, CITY_FIELDS, LANGUAGES

_HEADER_OVERRIDES = {
    "wal_mart": "WAL-MART",
    "gva_total": " GVA_TOTAL ",
    "ibge_60": "IBGE_60+",
}
CITY_HEADER = ";".join(
    _HEADER_OVERRIDES.get(name, name.upper()) for name in CITY_FIELDS
)
CATALOGUE_HEADER = ",".join(CATALOGUE_FIELDS)

_STATES = ["AA"] * 6 + [
    "BB",
    "BB",
    "CC",
    "DD",
    "EE",
    "aa",
    "AA ",
    "",
    "01",
    "a/b=%",
    None,
]
_CITY_NAMES = ["Hub"] * 20 + [
    "Óra",
    "O\u0301ra",
    " ÓRA ",
    "Ora",
    'Semi;"colon"',
    "\U0001f3d9",
    "～",
    "",
    None,
]
_CITY_NAMES += [f"Town {i}" for i in range(30)]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "-",
    "1.234,56",
    " 7.25 ",
    "1e3",
    "2,5E+2",
    "0",
    "-4",
]
_EDGE_CASE_NUMBERS += ["NaN", "inf", "1e999", "12d"]
_AUTHORS = [f"Writer {i}" for i in range(70)] + [
    "Ka-Lu Bo",
    " padded ",
    "ΑΛΦΑ",
    "É",
    "E\u0301",
]
_TITLES = ["Hit"] * 12 + ["Runner-up"] * 6 + ["hit", "Hit ", "", 'The "Quoted", Tale']
_TITLES += [f"Title {i}" for i in range(15)]
_START_TIME = datetime(2024, 3, 30)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list]:
    """Generate rows for all nine input tables, keyed by table name."""
    rng = Random(seed)
    books = [_make_book(rng) for _ in range(150)]
    return {
        "cities": [
            {"row_id": 3 * i - 20, **city}
            for i, city in enumerate(_make_cities(rng, 400))
        ],
        "city_lines": _lines(
            rng, CITY_HEADER, [city_line(city) for city in _make_cities(rng, 120)], ";"
        ),
        "city_updates": _with_duplicates(
            rng, [_make_update(rng, i) for i in range(250)]
        ),
        "book_records": [_make_record(rng) for _ in range(900)],
        "rating_feed": _with_duplicates(rng, [_make_event(rng, i) for i in range(250)]),
        "book_catalogue": _with_duplicates(rng, books),
        "catalogue_lines": _lines(
            rng,
            CATALOGUE_HEADER,
            [format_catalogue_line(_make_book(rng)) for _ in range(90)],
            ",",
        ),
        "word_lists": [
            (name, 5 * i, word)
            for name in (
                "first_name",
                "last_name",
                "article",
                "adjective",
                "noun",
                "lang",
            )
            for i, word in enumerate(["one", "two", "two", "it's"])
        ],
        "field_dictionary": [
            {"entry_no": i, "field_name": name, "unit": unit}
            for i, (name, unit) in enumerate(
                [
                    ("AREA", None),
                    (" area", "km²"),
                    ("GVA_TOTAL", "money"),
                    ("GONE", "-"),
                    (" ", "-"),
                    (None, None),
                ]
            )
        ],
    }


def city_line(city: dict) -> str:
    return ";".join(_format_field(city.get(name), ";", "null") for name in CITY_FIELDS)


def format_catalogue_line(book: dict) -> str:
    return ",".join(_format_field(book.get(name), ",", "") for name in CATALOGUE_FIELDS)


def _format_field(value, separator: str, null_value: str) -> str:
    text = null_value if value is None else str(value)
    return (
        '"' + text.replace('"', '\\"') + '"'
        if separator in text or '"' in text
        else text
    )


def _maybe_edge_case(rng: Random, default, edge_cases: list, probability: float = 0.15):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 25
    rng.shuffle(rows)
    return rows


def _make_gdp(rng: Random) -> str | None:
    amount = rng.lognormvariate(9, 1) / _maybe_edge_case(rng, 1, [1000])
    return _maybe_edge_case(
        rng, f"{amount:.2f}".replace(".", rng.choice(".,")), _EDGE_CASE_NUMBERS
    )


def _make_cities(rng: Random, count: int) -> list[dict]:
    cities = []
    for _ in range(count):
        city = {}
        for name, data_type in CITY_FIELDS.items():
            if data_type == "double":
                city[name] = _maybe_edge_case(
                    rng, round(rng.random(), 2), [None, math.nan, math.inf, -0.0], 0.02
                )
            elif data_type != "string":
                city[name] = _maybe_edge_case(
                    rng, rng.randrange(40), [None, None, -3, 2**31 - 1], 0.05
                )
        city |= {
            "state": rng.choice(_STATES),
            "city": rng.choice(_CITY_NAMES),
            "capital": _maybe_edge_case(rng, 0, [1, None, -(2**31)]),
            "pop_gdp": _maybe_edge_case(
                rng, rng.choice([700, 700, rng.randrange(100, 9000)]), [None, 0, -5]
            ),
            "gdp": _make_gdp(rng),
            "gdp_capita": city["gdp_capita"] and city["gdp_capita"] * 20_000,
            "area": _maybe_edge_case(
                rng, f"{rng.uniform(1, 4000):,.3f}", _EDGE_CASE_NUMBERS
            ),
            "rural_urban": rng.choice(["urban", "rural", "Urban", "", None]),
            "mac": _maybe_edge_case(rng, None, [0, 1, 2, -1], 0.5),
            "pr_assets": 2**53 + rng.randrange(3),
            "comp_u": None,
        }
        random_point = (rng.uniform(-90, 90), rng.uniform(-180, 180))
        points = [
            random_point,
            (rng.gauss(5, 0.01), rng.gauss(179.9, 0.01)),
            (12.5, 40.0),
        ]
        edge_case_points = [
            (0.0, 0.0),
            (None, 3.0),
            (91.0, 0.0),
            (math.nan, 1.0),
            (90.0, 10.0),
            (0.0, -180.0),
        ]
        city["lat"], city["long"] = _maybe_edge_case(
            rng, rng.choice(points), edge_case_points
        )
        cities.append(city)
    return [
        *cities,
        {"state": "ZZ"},
        {"state": "YY", "city": "Void", "pop_gdp": 0, "area": "0", "post_offices": 1},
    ]


def _lines(rng: Random, header: str, lines: list[str], separator: str) -> list[tuple]:
    def maybe_corrupt(line: str) -> str:
        fields = line.split(separator)
        truncated = (
            separator.join(fields[: rng.randrange(1, len(fields))])
            if '"' not in line
            else line
        )
        malformed = separator.join(
            [*fields[:-1], rng.choice(["?", "2.5", " 3 ", "99999999999"])]
        )
        return _maybe_edge_case(
            rng,
            line,
            [
                "",
                "  ",
                line + separator,
                f"{line}{separator}extra",
                truncated,
                malformed,
            ],
            0.3,
        )

    files = {"b.csv": lines[:-10], "a.csv": lines[-10:], "only-header.csv": []}
    rows = [
        (file_name, line_no, text)
        for file_name, file_lines in files.items()
        for line_no, text in enumerate(
            [header, *map(maybe_corrupt, file_lines)], start=1
        )
    ]
    rng.shuffle(rows)
    return rows


def _make_update(rng: Random, update_id: int) -> dict:
    changed_at = _START_TIME + timedelta(days=rng.randrange(12))
    update = {
        "update_id": update_id,
        "state": rng.choice([*_STATES, "NEW", "ZZ"]),
        "city": rng.choice(_CITY_NAMES),
        "is_removal": rng.random() < 0.25,
        "changed_at": changed_at,
        "sent_at": changed_at + timedelta(days=rng.choice([0, 0, 14])),
    }
    if not update["is_removal"]:
        count_columns = ("pop_gdp", "post_offices", "cars", "motorcycles")
        update |= {
            name: _maybe_edge_case(rng, rng.randrange(900), [None, 0])
            for name in count_columns
        }
        update["gdp"] = _make_gdp(rng)
    return update


def _make_record(rng: Random) -> dict:
    return {
        "name": _maybe_edge_case(
            rng, f"Reader {rng.randrange(25)}", ["Keen Reader", "Keen Reader", ""], 0.4
        ),
        "title": _maybe_edge_case(rng, rng.choice(_TITLES), ["Unlisted"]),
        "rating": rng.choice([3, 4, 5, 5, 6]),
        "year": rng.choice([999, 1998, 1999, 2010, 2024, 2025]),
        "lang": _maybe_edge_case(rng, rng.choice(LANGUAGES[:2]), ["EN", "", "2010"]),
    }


def _make_event(rng: Random, event_id: int) -> dict:
    event = {
        name: _maybe_edge_case(rng, value, [None], 0.05)
        for name, value in _make_record(rng).items()
    }
    rated_at = _START_TIME + timedelta(hours=rng.randrange(240))
    return event | {
        "event_id": event_id,
        "name": _maybe_edge_case(rng, event["name"], ["  ", "\t"], 0.05),
        "rating": _maybe_edge_case(rng, event["rating"], [2, 7], 0.05),
        "rated_at": rated_at,
        "sent_at": rated_at + timedelta(hours=rng.choice([0, 1, 300])),
    }


def _make_book(rng: Random) -> dict:
    group_start = rng.randrange(0, len(_AUTHORS), 3)
    coauthors = rng.choices(
        _AUTHORS[group_start : group_start + 4], k=rng.randint(1, 3)
    )
    many_authors = "-".join(rng.sample(_AUTHORS[:40], 22))
    return {
        "book_id": _maybe_edge_case(
            rng, str(rng.randrange(400)), [None, None, "007", "x1", "1" * 19]
        ),
        "title": _maybe_edge_case(rng, rng.choice(_TITLES), [None], 0.05),
        "authors": _maybe_edge_case(
            rng,
            "-".join(coauthors),
            [None, "", "-", "-A--B-A", "A – B", "C, D", many_authors],
            0.2,
        ),
        "avg_rating": _maybe_edge_case(
            rng, f"{rng.uniform(3, 6):.2f}", [None, "4,5", "4", "-1", " 4.0", "unrated"]
        ),
        "lang": rng.choice(["en", "null", None]),
        "page_ct": _maybe_edge_case(
            rng, str(rng.randrange(900)), [None, "+5", "١٢", "1e3"]
        ),
        "ratings_ct": _maybe_edge_case(
            rng, str(rng.randrange(50)), [None, "0", "many", "1" * 13]
        ),
        "published": _maybe_edge_case(
            rng,
            "2024-02-29",
            [None, "2023-02-29", "2020-1-2", "01/02/2020", "1582-10-10"],
        ),
    }
