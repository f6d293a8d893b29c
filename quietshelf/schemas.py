"""Explicit schemas for the sources and for datasets shared between jobs.

Schemas are never inferred, because inference reads ISBNs as numbers and drops leading zeros.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampType()
BYTES = BinaryType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


CATALOG_RECORD = build_schema(
    title=TEXT,
    authors=TEXT,
    average_rating=TEXT,
    isbn=TEXT,
    isbn13=TEXT,
    language_code=TEXT,
    num_pages=TEXT,
    ratings_count=TEXT,
    publication_date=TEXT,
    publisher=TEXT,
)

SOURCES = {
    "catalog_books": build_schema(build_schema(source_order=LONG), CATALOG_RECORD),
    "community_books": build_schema(
        source_order=LONG,
        isbn=TEXT,
        book_title=TEXT,
        book_author=TEXT,
        year_of_publication=TEXT,
        publisher=TEXT,
    ),
    "reader_ratings": build_schema(user_id=LONG, isbn=TEXT, book_rating=INT),
    "readers": build_schema(user_id=LONG, location=TEXT, age=TEXT),
    "book_genres": build_schema(isbn=TEXT, genre=TEXT),
    "catalog_updates": build_schema(
        build_schema(update_id=LONG, exported_at=TIME), CATALOG_RECORD
    ),
    "rating_feed": build_schema(
        event_id=LONG,
        user_id=LONG,
        isbn=TEXT,
        book_rating=INT,
        rated_at=TIME,
        received_at=TIME,
    ),
    "file_lines": build_schema(
        line_id=LONG, file_kind=TEXT, file_name=TEXT, line_bytes=BYTES
    ),
}

SOURCE_PROFILE = build_schema(
    source_name=TEXT,
    column_name=TEXT,
    data_type=TEXT,
    row_count=LONG,
    missing_count=LONG,
)

BOOKS = build_schema(
    book_key=TEXT,
    isbn=TEXT,
    title=TEXT,
    authors=TEXT,
    goodreads_rating=DOUBLE,
    goodreads_review_count=LONG,
    page_count=DOUBLE,
    publication_date=TEXT,
    publisher=TEXT,
    language=TEXT,
    is_uk_publisher=FLAG,
)

READERS = build_schema(
    user_id=LONG, location=TEXT, age=DOUBLE, age_group=TEXT, country=TEXT, is_uk=FLAG
)

ENRICHED_RATINGS = build_schema(
    SOURCES["reader_ratings"], isbn_clean=TEXT, age_group=TEXT, country=TEXT, is_uk=FLAG
)

COMMUNITY_RATINGS = build_schema(
    isbn=TEXT,
    bc_rating_avg=DOUBLE,
    bc_rating_count=LONG,
    bc_rating_stddev=DOUBLE,
    bc_rating_median=DOUBLE,
    bc_rating_normalized=DOUBLE,
)

DEMOGRAPHIC_RATINGS = build_schema(
    isbn=TEXT, age_group=TEXT, rating_avg=DOUBLE, rating_count=LONG
)

MASTER = build_schema(
    book_key=TEXT,
    isbn=TEXT,
    title=TEXT,
    authors=TEXT,
    goodreads_rating=DOUBLE,
    goodreads_review_count=LONG,
    page_count=DOUBLE,
    publisher=TEXT,
    is_uk_publisher=FLAG,
    bc_rating=DOUBLE,
    bc_rating_count=LONG,
    bc_rating_stddev=DOUBLE,
    rating_gap=DOUBLE,
    book_category=TEXT,
    engagement_score=DOUBLE,
)

_EDITION_DETAILS = build_schema(
    title=TEXT, authors=TEXT, publisher=TEXT, publication_year=INT
)
EDITIONS = build_schema(
    build_schema(edition_key=TEXT),
    _EDITION_DETAILS,
    catalog_rows=LONG,
    community_rows=LONG,
)
RECORDS_WITHOUT_EDITION = build_schema(
    build_schema(source_name=TEXT, source_order=LONG, isbn=TEXT, isbn13=TEXT),
    _EDITION_DETAILS,
)

FINDINGS = build_schema(finding=TEXT, item=TEXT, measure=TEXT, stage=INT, value=DOUBLE)

# Warehouse schemas for the published tables: integer page counts, no free-text location,
# a surrogate key where there is no single-column key, and a load timestamp.
DECLARED = {
    "books": build_schema(
        **({field.name: field.dataType for field in BOOKS} | {"page_count": LONG}),
        created_at=TIME
    ),
    "community_ratings": build_schema(COMMUNITY_RATINGS, created_at=TIME),
    "users": build_schema(
        user_id=LONG,
        age=DOUBLE,
        age_group=TEXT,
        country=TEXT,
        is_uk=FLAG,
        created_at=TIME,
    ),
    "demographic_ratings": build_schema(
        build_schema(id=LONG), DEMOGRAPHIC_RATINGS, created_at=TIME
    ),
}
