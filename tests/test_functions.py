"""Boundary tests for column functions, with hand-calculated expected values."""

import random
from datetime import UTC, date, datetime
from itertools import permutations

import pytest
from pyspark.sql.functions import avg, col, transform

from quietshelf.functions import (
    books,
    fields,
    isbn,
    names,
    numbers,
    readers,
    scores,
    text,
    times,
)
from tests.awkward import NO_BREAK, WIDE_SPACE
from tests.support import make_df


def classify(raw):
    normalized = isbn.normalize_isbn(raw)
    return isbn.isbn_class(raw, normalized, isbn.isbn_digits(normalized))


def uk_flag(raw):
    return books.is_uk_publisher(books.canonical_publisher(raw))


def parsed_line(line):
    return transform(fields.split_fields(line, ";"), fields.unquote)


# Column function -> (argument types, {arguments: expected result}).
CASES = {
    isbn.normalize_isbn: (
        ["string"],
        {
            " 0-306-40615-x ": "030640615X",
            "978 0306406157": "9780306406157",
            "abcdefghij": "ABCDEFGHIJ",
            "12345678ß": "12345678SS",
            "0306406152\n": "0306406152",
            "306406152": None,
            "9780306406157.0": None,
            "": None,
            None: None,
        },
    ),
    isbn.preferred_isbn: (
        ["string", "string"],
        {
            ("9780306406157", "0306406152"): "9780306406157",
            ("9.78E+12", "0306406152"): "0306406152",
        },
    ),
    isbn.edition_key: (
        ["string"],
        {
            "030640615X": "030640615",
            "9780306406157": "030640615",
            "9790306406157": "9790306406157",
            "B00ABCDEFG": "B00ABCDEFG",
        },
    ),
    isbn.edition_digits: (
        ["string"],
        {"0000000000": None, "B00ABCDEFG": None, None: None},
    ),
    classify: (
        ["string"],
        {
            "0-306-40615-2": "isbn10",
            "080442957x": "isbn10",
            "9780306406157": "isbn13",
            "9780306406158": "bad_check_digit",
            "978030640615X": "other",
            "12": "bad_length",
            None: "missing",
        },
    ),
    books.book_key: (
        ["string", "string", "string"],
        {
            ("0306406152", None, None): "0306406152",
            (None, "The Salt Road!", "Okoro, A."): "COMP_THESALTROAD_OKORO",
            (None, "Tide", "A. Lee/B. Ray"): "COMP_TIDE_ALEEBRAY",
            (None, "t" * 31, "a" * 21): f"COMP_{'T' * 30}_{'A' * 20}",
            (None, "Море", "Иванов"): "COMP__",
            (None, f"\t{NO_BREAK}", "Okoro"): None,
            (None, "Tide", None): None,
        },
    ),
    books.canonical_publisher: (
        ["string"],
        {
            "Penguin Random House": "PENGUIN",
            "RandomHouse": "RANDOM HOUSE",
            "Sharper Press": "HARPERCOLLINS",
            "Faber, an Orion imprint": "ORION",
            f"{WIDE_SPACE}Canongate Books\t": "Canongate Books",
            " ": "",
            None: "Unknown",
        },
    ),
    uk_flag: (
        ["string"],
        {"hachette uk": True, "Harper": True, "Random House": False, None: False},
    ),
    books.publication_year: (
        ["string"],
        {
            "2/29/2000": 2000,
            "2/29/1900": None,
            "1/1/0001": 1,
            "1/1/0000": None,
            "1/1/2000\n": None,
        },
    ),
    books.author_names: (
        ["string"],
        {"B/ A /B//": ["B", "A"], "Lee, Al": ["Lee, Al"], None: None},
    ),
    books.title_stem: (["string"], {"Tide, 2: Notes": "TIDE2", ": Notes": None}),
    books.author_stem: (
        ["string"],
        {"Lee, Al/Bo": "LEE", "Al Lee/Ray, Bo": "ALLEE", "/Bo": None},
    ),
    numbers.to_number: (
        ["string"],
        {" .5\t": 0.5, "5.": 5.0, "-1E2": -100.0}
        | dict.fromkeys(
            ["NaN", "inf", "4d", "4,5", "0x1p2", "1e999", "٤", ".", "", None]
        ),
    ),
    numbers.to_count: (
        ["string"],
        {"12.7": 12, "-3.9": -3, "1e3": 1000, "-.5": 0, str(2**63 - 1): 2**63 - 1}
        | dict.fromkeys([str(2**63), "1e19", "1,204", "x", None], 0),
    ),
    numbers.round_report: (
        ["double"],
        {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, None: None},
    ),
    readers.age_group: (
        ["double"],
        {10: "18-25", 25.9: "18-25", 26: "26-35", 36: "36-50", 51: "51-65", 66: "66+"}
        | {None: "Unknown"},
    ),
    readers.country: (
        ["string"],
        {
            "perth, scotland ": "SCOTLAND",
            "großland": "GROSSLAND",
            "x,": "",
            None: "Unknown",
        },
    ),
    readers.is_uk_user: (["string"], {"WALES": True, "NORTHERN IRELAND": False}),
    scores.book_category: (
        ["double", "long"],
        {
            (4.0, 499): "Hidden Gem",
            (4.0, 500): "Popular Favorite",
            (3.0, 1): "Average",
            (2.99, 1): "Underperformer",
            (None, 1): "Average",
            (4.5, None): "Average",
        },
    ),
    scores.engagement_score: (
        ["double", "long"],
        {(4.0, 99): 8.0, (4.0, 0): 0.0, (4.0, -1): None, (0.0, 2**63 - 1): 0.0},
    ),
    names.name_key: (
        ["string"],
        {
            "Müller, Ann-Kay, Jr.": "ANN KAY MULLER JR",
            "ann kay muller, jr": "ANN KAY MULLER JR",
            "SÃ¸ren Voss": "SOREN VOSS",
            "Иван Петров": "IVAN PETROV",
            "- ?": None,
        },
    ),
    names.short_form: (["string"], {"ANN KAY MULLER JR": "A MULLER"}),
    times.utc_date: (
        ["timestamp"],
        {
            datetime(2025, 3, 1, 23, 59, 59, 999999, UTC): date(2025, 3, 1),
            datetime(1969, 12, 31, 12, tzinfo=UTC): date(1969, 12, 31),
        },
    ),
    parsed_line: (
        ["string"],
        {
            'a;"b;c";"q ""z""";': ["a", "b;c", 'q "z"', ""],
            '"";"""";5" disk': ["", '"', '5" disk'],
            '"never closed;x': ['"never closed', "x"],
            '"' + '"";' * 50_000 + '"': ['";' * 50_000],
        },
    ),
}


def apply_rule(spark, rule, arg_types, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = make_df(
        spark, ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(arg_types)), rows
    )
    return [row[0] for row in df.select(rule(*map(col, df.columns))).collect()]


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_column_function_returns_expected_values(spark, rule):
    arg_types, expected = CASES[rule]
    assert dict(zip(expected, apply_rule(spark, rule, arg_types, expected))) == expected


@pytest.mark.parametrize(
    "kind, true, false",
    [
        ("boolean", True, False),
        ("int", 1, 2),
        ("double", 1.0, 0.0),
        ("string", "TRUE", "1"),
    ],
)
def test_boolean_label_accepts_boolean_numeric_and_string_types(
    spark, kind, true, false
):
    labels = apply_rule(spark, text.boolean_label, [kind], [true, false, None])
    assert labels == ["True", "False", "False"]


def test_stable_rounded_mean_is_order_independent_at_rounding_tie(spark):
    orderings = list(permutations([3.41, 3.97, 3.52, 3.83, 3.65, 3.67]))
    rows = [(i, rating) for i, ordering in enumerate(orderings) for rating in ordering]
    grouped = make_df(spark, "shuffle int, rating double", rows).groupBy("shuffle")
    means_df = grouped.agg(
        numbers.stable_rounded_mean("rating"), numbers.round_report(avg("rating"))
    )
    _, stable_means, naive_means = zip(*means_df.collect())
    assert (len(set(stable_means)), len(set(naive_means))) == (1, 2)


def test_encoding_repair_matches_strict_utf8_decoder(spark):
    def decode_strict(mojibake):
        try:
            return None if mojibake.isascii() else mojibake.encode("latin-1").decode()
        except UnicodeError:
            return None

    # Fuzz inputs include overlong encodings, surrogates and truncated sequences.
    rng = random.Random(1)
    alphabet = "a\n\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xf5€"
    inputs = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 4))) for _ in range(20_000)
    ]
    assert apply_rule(spark, text.reread_as_utf8, ["string"], inputs) == list(
        map(decode_strict, inputs)
    )
