"""Layouts of the delimited input files: file name patterns, CSV dialects and headers."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from quietshelf import schemas

# Strings that represent null in the exported files.
NULL_TOKENS = (
    "",
    "NULL",
    "null",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@dataclass(frozen=True)
class Layout:
    """Options for parsing one kind of input file into the ``source`` table.

    ``columns`` maps header names to table columns. A file missing any ``required`` header is
    rejected entirely. File names are matched case-insensitively against the ``file_pattern``
    regex followed by ``.csv`` or ``.csv.gz``. Quoted fields may contain line breaks only if
    ``free_text`` is true.
    """

    kind: str
    source: str
    file_pattern: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    separator: str = ";"
    encoding: str = "ISO-8859-1"
    free_text: bool = True

    def claims(self, file_name: str) -> bool:
        """Return whether ``file_name`` matches this layout's file pattern."""
        return bool(
            re.fullmatch(rf"(?is)(?:{self.file_pattern})\.csv(?:\.gz)?", file_name)
        )


# Each pattern also matches the file name used by the corresponding public dataset.
CATALOG = Layout(
    kind="catalog",
    source="catalog_books",
    file_pattern="catalog.*|books",
    columns={name: name for name in schemas.CATALOG_RECORD.names},
    separator=",",
    encoding="UTF-8",
)

COMMUNITY_BOOKS = Layout(
    kind="community_books",
    source="community_books",
    file_pattern="community_books.*|BX-Books",
    columns={
        "ISBN": "isbn",
        "Book-Title": "book_title",
        "Book-Author": "book_author",
        "Year-Of-Publication": "year_of_publication",
        "Publisher": "publisher",
    },
    required=("ISBN",),
)

RATINGS = Layout(
    kind="ratings",
    source="reader_ratings",
    file_pattern="ratings.*|BX-Book-Ratings",
    columns={"User-ID": "user_id", "ISBN": "isbn", "Book-Rating": "book_rating"},
    required=("ISBN", "Book-Rating"),
    free_text=False,
)

READERS = Layout(
    kind="readers",
    source="readers",
    file_pattern="readers.*|BX-Users",
    columns={"User-ID": "user_id", "Location": "location", "Age": "age"},
)

LAYOUTS = (CATALOG, COMMUNITY_BOOKS, RATINGS, READERS)
