"""Tests for matching with no reference SQL, and for exact algorithms on worst-case inputs."""

import random
import re

import pytest
from pyspark.sql.functions import col, explode, lit, lpad, when

from quietshelf.analysis import companions
from quietshelf.matching.authors import resolve_authors
from quietshelf.matching.publishers import publisher_spelling_clusters
from quietshelf.plans.datasets import Datasets
from tests.brute_force import misspell
from tests.support import (
    assert_same_rows,
    count_joined_rows,
    final_plan,
    make_df,
    record_stored_plans,
    collect_tuples,
    write_tables,
)


def stem(title):
    return re.sub("[^A-Z0-9]", "", (title or "").split(":")[0].upper())


@pytest.fixture(scope="module")
def prolific_dir(tmp_path_factory):
    """Write synthetic book tables with similar titles, mostly by one author and many with typos."""
    rng = random.Random(3)
    words = [
        "salt",
        "harbour",
        "quiet",
        "ferry",
        "glass",
        "winter",
        "mill",
        "lantern",
        "orchard",
    ]
    titles = [f"The {' '.join(rng.choices(words, k=3))}" for _ in range(300)] + [
        "",
        None,
        "Море",
    ]
    catalog_rows = [
        {"source_order": n, "isbn": f"{n:09d}1", "average_rating": "4", "title": title}
        | {"authors": "Ada Okoro" if n % 4 else None}
        for n, title in enumerate(titles)
    ]
    community_rows = [
        (
            n,
            f"{n:09d}1",
            title and misspell(rng, title, rng.randrange(7), "xyz"),
            "ADA OKORO",
        )
        for n, title in enumerate(titles)
    ]
    data_dir = tmp_path_factory.mktemp("prolific")
    return write_tables(
        data_dir, catalog_books=catalog_rows, community_books=community_rows
    )


def test_long_publisher_names_cluster_within_edit_distance_one(spark):
    name = "".join(random.Random(4).choices("ABC", k=100_000))
    names = [name, f"{name[:70_000]}X{name[70_000:]}", f"XY{name}"]
    clusters_df = publisher_spelling_clusters(
        make_df(spark, "publisher string", zip(names))
    )
    cluster_sizes = dict(
        collect_tuples(clusters_df.select("publisher", "cluster_spellings"))
    )
    assert [cluster_sizes[name] for name in names] == [2, 2, 1]


def test_publisher_clustering_avoids_broadcast_joins(spark, monkeypatch):
    names = [
        "Lantern Press",
        "LANTERN PRESS",
        "Lantern Pres",
        "Lantern Pre",
        "Quarry Books",
    ]
    plans = record_stored_plans(monkeypatch)
    clusters_df = publisher_spelling_clusters(
        make_df(spark, "publisher string", zip(names))
    )
    plans.append(("result", final_plan(clusters_df)))
    cluster_sizes = dict(
        collect_tuples(clusters_df.select("publisher", "cluster_spellings"))
    )
    assert [cluster_sizes[name] for name in names] == [4, 4, 4, 4, 1]
    assert not [label for label, plan in plans if "BroadcastHashJoin" in plan]


def make_gems_and_favorites(spark, books_per_category):
    """Build a master dataset of hidden gems followed by an equal number of popular favorites."""
    is_gem = col("id") < books_per_category
    return spark.range(2 * books_per_category).select(
        lpad("id", 10, "0").alias("isbn"),
        lit(5.0).alias("bc_rating"),
        lit(20).alias("bc_rating_count"),
        when(is_gem, 1).otherwise(1000).alias("goodreads_review_count"),
        when(is_gem, "Hidden Gem").otherwise("Popular Favorite").alias("book_category"),
    )


@pytest.mark.parametrize(
    "shelf_sizes, meetings_per_pair",
    [([300] * 100, 1), ([600] * 3 + [150] * 300 + [30] * 40 + [4] * 900, 3)],
    ids=["keen readers", "readers of all kinds"],
)
def test_similar_favorites_match_brute_force_with_bounded_join_output(
    spark, monkeypatch, shelf_sizes, meetings_per_pair
):
    rng = random.Random(5)
    liked_by = {f"{book_id:010d}": set() for book_id in range(600)}
    for reader, size in enumerate(shelf_sizes):
        for isbn in rng.sample(list(liked_by), size):
            liked_by[isbn].add(reader)
    expected = []
    for gem, gem_readers in list(liked_by.items())[:300]:
        overlaps = {
            isbn: len(gem_readers & liked_by[isbn]) for isbn in list(liked_by)[300:]
        }
        ranked = sorted(
            (-n / len(gem_readers | liked_by[isbn]), isbn, n)
            for isbn, n in overlaps.items()
            if n > 1
        )
        expected += [
            (gem, k, isbn, n, -score)
            for k, (score, isbn, n) in enumerate(ranked[:3], 1)
        ]

    likes = [
        (reader, isbn, 9) for isbn, readers in liked_by.items() for reader in readers
    ]
    ratings_df = make_df(
        spark, "user_id long, isbn_clean string, book_rating int", likes
    )
    join_row_counts = count_joined_rows(monkeypatch, companions)
    actual_df = companions.find_similar_favorites(
        make_gems_and_favorites(spark, 300), ratings_df
    )
    assert_same_rows(collect_tuples(actual_df), expected)
    assert sum(join_row_counts) <= meetings_per_pair * 300 * 300


def test_readers_who_like_every_book_do_not_cause_join_explosion(spark):
    """Cross joining 30,000 gems with 30,000 favorites would produce 900 million rows per reader."""
    master_df = make_gems_and_favorites(spark, 30_000)
    ratings_df = master_df.select(
        explode(lit([1, 2, 3])).alias("user_id"),
        col("isbn").alias("isbn_clean"),
        lit(10).alias("book_rating"),
    )
    actual_df = companions.find_similar_favorites(master_df, ratings_df).drop(
        "gem_isbn"
    )
    assert_same_rows(
        collect_tuples(actual_df.groupBy(actual_df.columns).count()),
        [(rank, f"{29_999 + rank:010d}", 3, 1.0, 30_000) for rank in (1, 2, 3)],
    )


def test_resolve_authors_merges_spelling_variants_but_not_distinct_authors(spark):
    # Synthetic (edition, author name) pairs, some deliberately corrupted.
    catalog_rows = [
        *[(n, "Renée Voss") for n in range(1, 5)],
        (5, "Voss, Renée/Ben Marsh"),
        (6, "れねえ ぼす"),
        *[(n, "John Smithers") for n in (10, 11, 12)],
        *[(n, "Jane Smithers") for n in (13, 14, 15)],
        (16, "Joan Smithers"),
        (17, "Ben Marsh, Jr."),
        (18, " / "),
        (19, None),
    ]
    community_rows = [
        (1, "RenÃ©e Voss"),
        (2, "Rene Vos"),
        (6, "RENEE VOSS"),
        (7, "Ренее Восс"),
        (8, "R. Voss"),
        (9, "Renee Vosss"),
        (3, "Ben Marsh"),
        (16, "Joan Smithers"),
        (20, "J. Smithers"),
    ]
    records = [
        {"source_order": n, "isbn": f"{n:09d}1", "authors": name}
        for n, name in catalog_rows
    ]
    resolved_df = resolve_authors(
        make_df(spark, "catalog_books", records),
        make_df(
            spark,
            "community_books",
            [(n, f"978{n:09d}0", None, name) for n, name in community_rows],
        ),
    )
    same_name_variants = [
        "Renée Voss",
        "Voss, Renée",
        "RenÃ©e Voss",
        "RENEE VOSS",
        "Ренее Восс",
    ]
    unmerged = [
        f"{first_name} Smithers" for first_name in ("John", "Jane", "Joan", "J.")
    ]
    assert_same_rows(
        collect_tuples(resolved_df.select("spelling", "author", "match_rule")),
        [
            *[(spelling, "Renée Voss", "same_name") for spelling in same_name_variants],
            ("Rene Vos", "Renée Voss", "same_book"),
            ("れねえ ぼす", "Renée Voss", "same_book"),
            ("R. Voss", "Renée Voss", "initials"),
            ("Renee Vosss", "Renée Voss", "typo"),
            *[
                (name, name, "same_name")
                for name in [*unmerged, "Ben Marsh", "Ben Marsh, Jr."]
            ],
        ],
    )


def test_resolve_authors_handles_shared_titles_initials_transliteration_and_coauthors(
    spark,
):
    # Synthetic (title, author name) pairs without ISBNs.
    unmerged = [
        ("Poems", "Ann Lee"),
        ("Poems", "Ian Lee"),
        ("Ebb", "Mark Hill"),
        ("Ebb", "Mary Hall"),
    ]
    unmerged += [
        ("A", "J.R.R. Tolkien"),
        ("B", "J.R.R. Tolkien"),
        ("C", "Jane Tolkien"),
    ]
    unmerged += [("D", "Ada Okoro"), ("E", "Ben Marsh")]
    variants = {
        "Murakami Haruki": "Haruki Murakami",
        "Ольга Петрова": "Olga Petrova",
        "Антон Чехов": "Anton Chekhov",
        "Ελένη Παπαδοπούλου": "Eleni Papadopoulou",
        "C. S. Lewin": "Clive Simon Lewin",
        "Vega Ruiz, Ana María": "Ana María Vega Ruiz",
    }
    catalog_rows = unmerged + [(None, name) for name in variants.values()] * 2
    community_authors = [*variants, "Ada Okoro, Ben Marsh"]
    resolved_df = resolve_authors(
        make_df(
            spark,
            "catalog_books",
            [dict(title=title, authors=name) for title, name in catalog_rows],
        ),
        make_df(
            spark,
            "community_books",
            [{"book_author": name} for name in community_authors],
        ),
    )
    expected = variants | {name: name for _, name in catalog_rows}
    assert dict(collect_tuples(resolved_df.select("spelling", "author"))) == expected


def test_resolved_authors_agree_with_held_out_isbns(spark, samples):
    data = Datasets(spark, str(samples / "sf0.01"))
    catalog_df = data.raw("catalog_books")
    community_df = data.raw("community_books")
    null_isbn = lit(None).cast("string")
    resolved_df = resolve_authors(
        catalog_df.withColumns({"isbn": null_isbn, "isbn13": null_isbn}),
        community_df.withColumn("isbn", null_isbn),
    )
    canonical = dict(collect_tuples(resolved_df.select("spelling", "author")))

    matched_df = data.books.join(data.community_books, col("isbn") == col("isbn_clean"))
    author_rows = collect_tuples(matched_df.select("authors", "book_author").dropna())
    pairs = {(left.split("/")[0].strip(), right.strip()) for left, right in author_rows}
    variants = [
        (a, b) for a, b in pairs if a != b and a in canonical and b in canonical
    ]
    assert (
        sum(canonical[a] == canonical[b] for a, b in variants)
        > 0.9 * len(variants)
        > 100
    )

    # Treat each name spelled identically in both sources as a distinct author.
    confirmed = {
        a for a, b in pairs if a == b and re.fullmatch(r"[A-Z][a-z]+ [A-Z][a-z]+", a)
    }
    assert len({canonical[name] for name in confirmed}) > 0.99 * len(confirmed) > 100
