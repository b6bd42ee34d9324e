"""Small input tables covering the edge cases their schemas allow. All rows, including malformed ones, are synthetic."""

import random
from datetime import datetime, timedelta

INT_MAX = 2**31 - 1

FORMATS = (
    6 * ["BOOK"]
    + 2 * ["EBOOK", "VIDEODISC"]
    + ["AUDIOBOOK", "SOUNDDISC", "SONG", "MAGAZINE", "KIT"]
)
EDGE_CASE_FORMATS = [
    None,
    "",
    "  ",
    "book",
    "BOOK ",
    "OTHER",
    "Other",
    "BOOK, KIT",
    "#1",
    "VIDEOCASS",
]
EDGE_CASE_YEARS = [
    None,
    0,
    -5,
    1900,
    2004,
    2005,
    2025,
    2026,
    9999,
    INT_MAX,
    -INT_MAX - 1,
]
EDGE_CASE_MONTHS = [None, 0, 13, -1, INT_MAX]
EDGE_CASE_COUNTS = [
    *[
        None,
        "",
        " ",
        ",",
        "0",
        "-0",
        "-3",
        "+4",
        "+",
        "007",
        " 7 ",
        "\t8\n",
        "1,204",
        "1,2,3",
        ", 5",
        "-,2",
    ],
    *[
        "12.5",
        "12.0",
        "1e3",
        "0x1F",
        "1_000",
        "1 204",
        "n/a",
        "１２",
        "\x017",
        "7\x7f",
        "\xa07",
        "7\u2028",
    ],
    *["2,147,483,648", "-2147483649", "9" * 40, "0" * 30 + "9"],
]
EDGE_CASE_TITLES = [
    *[
        None,
        "",
        " ",
        "\t",
        "ab",
        "/ by nobody",
        "???",
        "<Unknown Title>",
        "<Unknown Title> ",
        "<unknown title>",
    ],
    *[
        "Uncataloged",
        "Uncataloged bin",
        "Uncatalogued leaflet",
        " Uncataloged bin",
        "Title",
        "null",
        "\\N",
    ],
    *[
        "A Charlie Brown Christmas",
        "a charlie brown christmas",
        "A Charlie Brown Christmas [video]",
    ],
    *["It's the Great Pumpkin, Charlie Brown", "It’s the Great Pumpkin, Charlie Brown"],
    *[
        "It's the Great Pumpkin, Charlie Brown ; A Charlie Brown Christmas ; A Charlie Brown Christmas"
    ],
    *[
        '"',
        '""',
        'Say "hi", ok',
        "Ends in \\",
        '\\"',
        "Two\nlines",
        "Two\r\nlines",
        "Return\r",
        "100% _pure_",
    ],
    *[
        "Ｍ wide",
        "\U0001f319 moon",
        "Café",
        "Cafe\u0301",
        "ЁЛКА : роман",
        "漢字の本",
        "\ufeffMarked",
    ],
]
WORKS = [
    f"The {kind} of {place}"
    for kind in ("otter", "harbor", "ledger")
    for place in ("Arvo", "Belka", "Cumor")
]
TITLES = [
    template.format(work)
    for work in WORKS
    for template in ("{}", "{} : a novel / Ann Lee.", "{} (Unabridged)")
]
CREATORS = [
    *[None, "", "1950-", "Lee, Ann, 1950-", "Ann Lee", "ANN  LEE", "Ann Ann Lee"],
    *["Émile Roux", "Emile Roux", "Öz"],
]
SUBJECTS = [
    None,
    "",
    " , ,",
    "Sea",
    "sea, SEA ,Maps",
    "Maps,\tMaps",
    "Été, old  maps,",
    "Fiction, Sea stories",
]
PUBLISHERS = [None, "", "Quay Press,", "Quay Audio", "Tern Home Video"]
PUBLICATION_YEARS = [
    None,
    "",
    "2014",
    "c2019.",
    "[201-?]",
    "[n.d.]",
    "2020, c2011.",
    "20211",
    "9999",
    "0000",
    "２０１４",
]


def generate_edge_case_tables(seed=1):
    """Generate rows for all input tables, deterministically for a given seed."""
    rng = random.Random(seed)
    checkouts = _with_duplicates(rng, [_random_checkout(rng) for _ in range(2500)])
    return {
        "title_checkouts": [*checkouts, (), ()],
        "export_lines": _generate_export_lines(rng),
        "checkout_feed": _with_duplicates(
            rng, [_random_message(rng, message_id) for message_id in range(-5, 600)]
        ),
        "checkout_revisions": _with_duplicates(
            rng,
            [
                _random_revision(rng, revision_id, checkouts)
                for revision_id in range(-5, 500)
            ],
        ),
        "title_watchlist": [
            (rule_id, *rule) for rule_id, rule in enumerate(_build_watchlist_rules())
        ],
        "material_types": [
            *[
                ("BOOK", "Book", "text"),
                ("EBOOK", None, "text"),
                ("SONG", "Song", None),
            ],
            *[
                ("", "Blank", ""),
                ("UNUSED", "Unused", "text"),
                ("KIT", "Book", "object"),
            ],
        ],
        "download_lines": _generate_download_lines(rng),
        "untitled_checkouts": [
            (*row[:4], rng.choice(EDGE_CASE_TITLES[:13]), *row[5:8])
            for row in checkouts[:400]
        ],
    }


def _random_value(rng, typical_values, edge_cases, edge_case_rate=0.2):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_core_fields(
    rng, years=(2017, 2018, 2019, 2020, 2022, 2023, 2024), months=range(1, 13)
):
    material = _random_value(rng, FORMATS, EDGE_CASE_FORMATS)
    year = _random_value(rng, years, EDGE_CASE_YEARS, 0.1)
    title = _random_value(rng, TITLES, EDGE_CASE_TITLES, 0.5)
    is_seasonal = (
        title and ("Christmas" in title or "Cumor" in title) and rng.random() < 0.7
    )
    month = 12 if is_seasonal else _random_value(rng, months, EDGE_CASE_MONTHS, 0.1)
    if material == "EBOOK" and year in (2005, 2017, 2018):
        material = "BOOK"
    return (
        material,
        year,
        month,
        _random_value(rng, ["1", "1", "2", "3", "25"], EDGE_CASE_COUNTS),
        title,
    )


def _random_checkout(rng):
    isbns = [f"{rng.randrange(12_000)}" for _ in range(rng.choice([0, 0, 0, 0, 1, 2]))]
    isbn = _random_value(rng, [" , ".join(isbns)], [None, "", "0", "000, 0000", " ,"])
    metadata = (
        rng.choice(values)
        for values in (CREATORS, SUBJECTS, PUBLISHERS, PUBLICATION_YEARS)
    )
    return (
        *_random_core_fields(rng),
        None,
        rng.choice(["Desk", "", None]),
        isbn,
        *metadata,
    )


def _random_timestamp(rng):
    return datetime(2025, 12, 31, 23, 59, 59, 999_999) + rng.randrange(40) * timedelta(
        days=2, microseconds=1
    )


def _random_message(rng, message_id):
    return (
        message_id,
        _random_timestamp(rng),
        rng.choice(["Desk", "desk", "", None]),
        *_random_core_fields(rng, [2025, 2026], [1, 11, 12]),
    )


def _random_revision(rng, revision_id, checkouts):
    material, year, month, _, title = _random_value(
        rng, checkouts[:90], [checkouts[0], _random_core_fields(rng), (None,) * 5], 0.5
    )[:5]
    change_type = _random_value(
        rng, ["upsert", "upsert", "delete"], [None, "review", "DELETE", "upsert "]
    )
    return (
        revision_id,
        _random_timestamp(rng),
        change_type,
        material,
        year,
        month,
        _random_value(rng, ["1", "2", "25"], EDGE_CASE_COUNTS),
        title,
    )


def _format_csv_line(rng, values):
    def format_field(value):
        text = "" if value is None else str(value).replace("\r", "")
        needs_quotes = any(char in text for char in ',"\n') or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, values))


def _generate_export_lines(rng):
    layouts = {
        1: ("MaterialType,CheckoutYear,CheckoutMonth,Checkouts,Title", [0, 1, 2, 3, 4]),
        -2: (
            '"Title",Note,Checkouts,"Title",,"a ""b"", c",CheckoutYear,MaterialType,Note',
            [4, 5, 3, 0, 8, 6, 1, 0, 7],
        ),
        3: ('Title,"Checkouts', [4, 3]),
        4: ("", [4]),
        5: ("Title", [4]),
        6: ("title, Checkouts,CheckoutMonth,CheckoutYear", [4, 3, 3, 3]),
    }
    malformed_lines = [
        "",
        " ",
        ",",
        "a,b",
        'a"b,c',
        '"a"b,c',
        '"open,1',
        'BOOK,2020,1,1,7" and 12" discs',
        ',,,,"x" ',
        ",,,,",
    ]
    lines = [(7, "only_header", 5, "Title,Checkouts")]
    for export_id, (header, column_indices) in layouts.items():
        for file_name in ("Part_b", "part_a", "ｐart", "\U0001f319"):
            texts = [header] if file_name == "Part_b" or rng.random() < 0.5 else []
            for _ in range(60):
                values = [
                    *_random_core_fields(rng),
                    rng.choice([1, -(2**40)]),
                    rng.choice(["1.5e3", 7, 2**70]),
                    "5.",
                    None,
                ]
                texts += _random_value(
                    rng,
                    [_format_csv_line(rng, [values[i] for i in column_indices])],
                    malformed_lines,
                    0.06,
                ).split("\n")
            start = rng.randrange(1, 4)
            lines += [
                (export_id, file_name, start + 2 * i, text)
                for i, text in enumerate(texts)
            ]
    rng.shuffle(lines)
    return lines


def _generate_download_lines(rng):
    """Generate overlapping downloads of one source, each with a random column order and some modified rows."""
    header = ["MaterialType", "CheckoutYear", "CheckoutMonth", "Checkouts", "Title"]
    source_rows = [
        _random_core_fields(rng, [2023, 2024], [1, 2, 3]) for _ in range(200)
    ]
    lines = []
    for export_id, excluded_month in {-1: 3, 2: 1, 3: 2, 10: 7}.items():
        column_order = rng.sample(range(5), 5)
        rows = [
            _random_value(rng, [row], [(*row[:3], "77", row[4])], 0.05)
            for row in rng.sample(source_rows, 180)
        ]
        rows = [header, *(row for row in rows + rows[:9] if row[2] != excluded_month)]
        texts = "\n".join(
            _format_csv_line(rng, [row[i] for i in column_order]) for row in rows
        ).split("\n")
        lines += [
            (export_id, f"part_a{'ab'[i >= 70]}", i + 1, text)
            for i, text in enumerate(texts)
        ]
    return lines


def _build_watchlist_rules():
    return [
        *[("christmas", "contains", "A Charlie Brown Christmas", ["BOOK", "VIDEODISC"])]
        * 2,
        *[
            ("christmas", "contains", "Christmas", None),
            ("otters", "prefix", "The otter", ["BOOK", None, "BOOK"]),
        ],
        *[
            ("exact", "equals", title, None)
            for title in ("The harbor of Arvo", " ", "ab")
        ],
        *[
            ("marks", "contains", phrase, None)
            for phrase in ("%", "_", "\\", '"', "\n", "\U0001f319", "\u0301", "o\r\nl")
        ],
        *[
            ("moon", "prefix", "\U0001f319 mo", None),
            ("late", "prefix", "of", None),
            ("blank", "contains", "e", [""]),
        ],
        *[("never", "contains", phrase, None) for phrase in (None, "", ".*")],
        *[
            ("never", match_type, "otter", None)
            for match_type in (None, "CONTAINS", "sounds_like")
        ],
        *[("never", "contains", "otter", formats) for formats in ([], [None])],
    ]
