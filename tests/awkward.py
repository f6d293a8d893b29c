"""Small source tables of edge cases: invalid values, nulls, duplicates, extremes and hot keys.

All of the data is synthetic, including the mojibake and malformed lines.
"""

import random
from datetime import UTC, datetime, timedelta

START = datetime(2025, 3, 1, tzinfo=UTC)
NO_BREAK, WIDE_SPACE = chr(0xA0), chr(0x3000)
BOOK_COUNT = 48
HOT_READER = 1

TITLES = [
    "The Salt Road",
    "THE SALT ROAD: A Novel",
    "The Salt Rood",
    "Letters from the Quiet Harbour",
    "Letters from the Quiet Harbor",
    "Letters from a Quiet Harbour!",
    'Tide, "Wind"\nand Stone ',
    "Die Straße der Wolken",
    "CafÃ© des BrÃ»lots",
    "Café des Brûlots",
    "Море",
    "A Chronicle of " + "Long Winters and " * 30,
    "A Chronicle of " + "Long Winters and " * 28,
    ": only a subtitle",
    NO_BREAK,
    "",
    None,
]
AUTHORS = [
    *["Ada Okoro"] * 5,
    "ADA OKORO",
    "Okoro, Ada",
    "A. Lee/B. Ray/ A. Lee //",
    f"{WIDE_SPACE}Ben Marsh, Jr.\t/Ada Okoro",
    "RenÃ© Voss",
    "Иванов",
    " ",
    None,
]
PUBLISHERS = [
    *["Penguin Random House"] * 6,
    "randomhouse",
    "Sharper Press",
    f"\tCanongate Books{NO_BREAK}",
    "Canongate Boks",
    "canongate book",
    "Hachette UK",
    "Tor",
    "Tot",
    "T.O.R.",
    "Ёж",
    " ",
    None,
]
RATINGS = [
    "3.9",
    "4.0",
    " 3.5 ",
    "5.",
    ".5",
    "0",
    "+4e0",
    "2.25",
    "4.75",
    "3.1",
    "4.4",
    "3.0",
]
BAD_NUMBERS = [
    "7.8",
    "-0.01",
    "NaN",
    "inf",
    "4d",
    "4,5",
    "1e999",
    "0x1p2",
    "٤",
    "",
    None,
]
COUNTS = [
    "0",
    "12.7",
    "499",
    "499.9",
    "500",
    "-3",
    "-1",
    "1e3",
    "98765",
    "1,204",
    "1e30",
    None,
]
PAGES = ["9", "10", "250.5", "2000", "2001", "300 pages", None]
DATES = [
    "1/2/2003",
    "02/29/2000",
    "2/29/1900",
    "11/31/2000",
    "10/10/1582",
    "1/1/0000",
    "1/1/0001",
]
DATES += ["1/2/2003\n", " 1/2/2003", "2003-01-02", "1/2/03", None]
AGES = [
    "9",
    "10",
    "25.9",
    "26",
    " 36 ",
    "51",
    "66",
    "100",
    "101",
    "thirty",
    "NULL",
    None,
]
LOCATIONS = [
    "a, b, usa",
    "a, b, USA ",
    f"leeds,{NO_BREAK}england",
    "uk",
    "perth, scotland\t",
]
LOCATIONS += ["belfast, northern ireland", "x,", "y, großland", "", None]

FILES = {
    ("catalog", "catalog-a.csv"): [
        b"",
        b'"title",authors, average_rating ,isbn,isbn,ratings_count,publisher,binding',
        b'"Tide, ""Wind""",Ada Okoro,4.5,0000000011,9999999999,12,Penguin,cloth',
        b"Too long,Ada Okoro,4.5,0000000022,,12,Penguin,cloth,",
        b" Short ,N/A,3.5,0000000033",
        'Море,Иванов,"NULL",,,,,'.encode(),
        b"No rating,Ada Okoro",
        b" ",
    ],
    ("catalog", "catalog-b.csv"): [
        b"isbn13,Title,publisher",
        b"0000000011,Second copy,Faber",
        b"9780000000044,Unrated,#N/A N/A",
        b'"","",""""',
    ],
    ("catalog", "catalog-c.csv"): [b"", b""],
    ("community_books", "community_books-a.csv"): [
        b'"Book-Title";"ISBN"',
        b'"Caf\xe9; \x85 ""noir""";"0000000011"',
        b"Caf\xc3\xa9;nan",
    ],
    ("community_books", "community_books-b.csv"): [
        b"isbn;Book-Title",
        b"0000000011;Refused",
    ],
    ("ratings", "ratings-a.csv"): [
        b'"User-ID";"ISBN";"Book-Rating"',
        *[b'"%d";"0000000011";"9"' % user_id for user_id in range(12)],
        b" +7 ;0-00-000001-1;-2",
        b"99999999999999999999;0000000011;2147483648",
        b"1.0;0000000011;8.0",
        b"\t5;0000000011",
        b"5;0000000011;7;",
    ],
    ("ratings", "ratings-b.csv"): [b"Book-Rating;ISBN", *[b"10;9780000000044"] * 10],
    ("ratings", "ratings-c.csv"): [b"User-ID;ISBN", b"1;0000000011", b"1;2;3"],
    ("readers", "readers-a.csv"): [
        b"User-ID;Location;Age",
        b'1;"k\xf6ln, gro\xdfland";25.9',
        b"1;;",
    ],
    ("readers", "readers-b.csv"): [b"Nickname", b"bookworm"],
    ("readers", "readers-c.csv"): [b"User-ID;Age"],
}


def file_lines() -> list[tuple]:
    lines = [
        (kind, name, line) for (kind, name), lines in FILES.items() for line in lines
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=1)]


def _short_isbn(book_id: int) -> str:
    return f"{book_id:09d}{'X' if book_id % 3 else 4}"


def _long_isbn(book_id: int) -> str:
    return f"978{book_id:09d}7"


def _random_isbn(rng: random.Random, hot_share: float = 0.0) -> str | None:
    book_id = 1 if rng.random() < hot_share else rng.randrange(BOOK_COUNT)
    isbn10 = _short_isbn(book_id)
    unnormalized = f" {isbn10[:3]}-{isbn10[3:].lower()}"
    variants = [
        isbn10,
        unnormalized,
        _long_isbn(book_id),
        isbn10[1:],
        "abcdefghß",
        None,
    ]
    return rng.choices(variants, [24, 3, 5, 1, 1, 1])[0]


def _random_catalog_record(rng: random.Random) -> dict:
    return {
        "title": rng.choice(TITLES),
        "authors": rng.choice(AUTHORS),
        "average_rating": rng.choice(RATINGS * 4 + BAD_NUMBERS),
        "isbn": _random_isbn(rng) if rng.random() < 0.85 else None,
        "isbn13": (
            _long_isbn(rng.randrange(BOOK_COUNT)) if rng.random() < 0.15 else "9.78E+12"
        ),
        "language_code": rng.choice(["eng", "en-GB", None]),
        "num_pages": rng.choice(PAGES),
        "ratings_count": rng.choice(COUNTS),
        "publication_date": rng.choice(DATES),
        "publisher": rng.choice(PUBLISHERS),
    }


def _rating(rng: random.Random) -> tuple:
    user_id = HOT_READER if rng.random() < 1 / 3 else rng.choice([*range(-2, 70), None])
    isbn = _random_isbn(rng, hot_share=1 / 3)
    is_highly_rated = isbn is not None and isbn[-2] in "12468"
    valid_rating = rng.randint(7, 10) if is_highly_rated else rng.randint(2, 9)
    return (
        user_id,
        isbn,
        rng.choices([valid_rating, 0, -1, 12, None], [80, 16, 1, 2, 1])[0],
    )


def _random_event(rng: random.Random, event_id: int) -> tuple:
    rated_at = START + timedelta(
        hours=6 * rng.randrange(40), microseconds=rng.choice([0, -1])
    )
    delay = rng.choice([0, 5, -3600, 86400, 86400.000001, 9 * 86400])
    received_at = rated_at + timedelta(seconds=delay)
    return (
        event_id,
        *_rating(rng),
        None if rng.random() < 0.05 else rated_at,
        received_at,
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    int64_bounds = [-(2**63), 2**63 - 1]
    events = [_random_event(rng, event_id) for event_id in range(700)]
    export_times = [START + timedelta(days=day) for day in range(3)] + [None]
    tags = [
        "Fantasy",
        " fantasy\t",
        "FANTASY",
        "poetry",
        f"Épopée{NO_BREAK}",
        " ",
        None,
    ]
    tables = {
        "catalog_books": [
            {"source_order": order, **_random_catalog_record(rng)}
            for order in [*range(0, 390, 3), *int64_bounds]
        ],
        "community_books": [
            (
                order,
                _random_isbn(rng),
                rng.choice(TITLES),
                rng.choice(AUTHORS),
                "0",
                None,
            )
            for order in [*range(40), *int64_bounds]
        ],
        "reader_ratings": [_rating(rng) for _ in range(3500)],
        "readers": [
            (user_id, rng.choice(LOCATIONS), rng.choice(AGES))
            for user_id in [*range(64), HOT_READER, None, None, *[7] * 30]
        ],
        "book_genres": [
            (_random_isbn(rng, hot_share=1 / 3), rng.choice(tags)) for _ in range(150)
        ],
        "catalog_updates": [
            {
                "update_id": update_id,
                "exported_at": rng.choice(export_times),
                **_random_catalog_record(rng),
            }
            for update_id in range(90)
        ],
        "rating_feed": events + rng.sample(events, 60) + [events[0]] * 300,
        "file_lines": [*file_lines(), (0, "invoices", "invoices.csv", b"not,ours")],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
