"""Business reports built from the master dataset."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    stddev_samp,
    when,
)

from quietshelf import rules
from quietshelf.functions.numbers import stable_rounded_mean, round_report
from quietshelf.functions.scores import is_hidden_gem
from quietshelf.operators.ranking import sort_by, top_k
from quietshelf.operators.shaping import metric_rows, drop_null_keys, stack
from quietshelf.rules import GEM_RULE, GemRule
from quietshelf.storage.scratch import materialize


def uk_books(master: DataFrame) -> DataFrame:
    """Return books from UK publishers."""
    return master.filter("is_uk_publisher")


def rated_books(master: DataFrame) -> DataFrame:
    """Return books that have a community rating."""
    return drop_null_keys(master, "bc_rating")


def uk_publisher_performance(master: DataFrame) -> DataFrame:
    """Aggregate ratings, reviews and engagement by UK publisher, highest engagement first."""
    publishers = (
        uk_books(master)
        .groupBy("publisher")
        .agg(
            stable_rounded_mean("goodreads_rating").alias("avg_rating"),
            count("goodreads_rating").alias("book_count"),
            round_report(stddev_samp("goodreads_rating")).alias("rating_std"),
            stable_rounded_mean("goodreads_review_count").alias("avg_reviews"),
            stable_rounded_mean("bc_rating").alias("avg_bc_rating"),
            stable_rounded_mean("engagement_score").alias("avg_engagement"),
        )
    )
    return sort_by(publishers, "avg_engagement", "publisher")


def rating_comparison(master: DataFrame) -> DataFrame:
    """Return books with both ratings, adding ``rating_difference`` (community minus catalog)."""
    return rated_books(master).withColumn("rating_difference", col("rating_gap"))


def community_favorites(
    master: DataFrame, threshold: float = rules.NOTABLE_GAP
) -> DataFrame:
    """Return books the community rates over ``threshold`` above the catalog, largest gap first."""
    favorites = rating_comparison(master).filter(col("rating_difference") > threshold)
    return sort_by(favorites, "rating_difference", "book_key")


def catalog_favorites(
    master: DataFrame, threshold: float = rules.NOTABLE_GAP
) -> DataFrame:
    """Return books the catalog rates over ``threshold`` above the community, largest gap first."""
    favorites = rating_comparison(master).filter(col("rating_difference") < -threshold)
    return sort_by(favorites, "rating_difference", "book_key", ascending=True)


def find_rating_disagreements(
    master: DataFrame, threshold: float = rules.NOTABLE_GAP
) -> DataFrame:
    """Return books whose absolute rating gap exceeds ``threshold``, labeled with ``favored_by``."""
    difference = col("rating_difference")
    return (
        rating_comparison(master)
        .filter(F.abs(difference) > threshold)
        .select(
            "book_key",
            when(difference > 0, "community").otherwise("catalog").alias("favored_by"),
            "title",
            "authors",
            "goodreads_rating",
            "bc_rating",
            difference,
        )
        .orderBy("favored_by", F.abs(difference).desc(), "book_key")
    )


def hidden_gems(master: DataFrame, rule: GemRule = GEM_RULE) -> DataFrame:
    """Return highly rated books with enough votes but few catalog reviews, highest rated first."""
    return sort_by(master.filter(is_hidden_gem(rule)), "bc_rating", "book_key")


def age_group_preferences(demographics: DataFrame) -> DataFrame:
    """Aggregate book counts and ratings by age group. The mean weights each book equally.

    ``demographics`` has one row per ISBN and age group, so a group's row count is its book count.
    """
    groups = demographics.groupBy("age_group").agg(
        count("*").alias("book_count"),
        avg("rating_avg").alias("avg_rating"),
        F.sum("rating_count").alias("total_ratings"),
    )
    return sort_by(groups, "avg_rating", "age_group")


def headline_metrics(community_rating: Column, is_uk: Column) -> dict[str, Column]:
    """Return the metrics shared by all summaries. ``community_rating`` must be null if unrated."""
    return {
        "Total Books": count("*"),
        "Books with Community Ratings": count(community_rating),
        "UK Publisher Books": count_if(is_uk),
        "Average Goodreads Rating": avg("goodreads_rating"),
        "Average Community Rating": avg(community_rating),
    }


def executive_summary(master: DataFrame, rule: GemRule = GEM_RULE) -> DataFrame:
    """Return seven metrics that size the business opportunity, as (metric, value) rows."""
    is_underrated = col("rating_gap") > rules.NOTABLE_GAP
    metrics = headline_metrics(col("bc_rating"), col("is_uk_publisher")) | {
        f"Books with Rating Gap > {rules.NOTABLE_GAP}": count_if(is_underrated),
        "Hidden Gems Identified": count_if(is_hidden_gem(rule)),
    }
    return metric_rows(master, metrics, "double")


class TopKList(NamedTuple):
    """A top-k ranking of candidates by score. ``item`` names their key and label columns."""

    name: str
    candidates: DataFrame
    score: str
    length: int = 10
    item: tuple[str, str] = ("book_key", "title")
    lowest_first: bool = False

    def leaders(self) -> DataFrame:
        """Return the top ``length`` candidates by ``merit``, breaking ties by ascending key."""
        sort_score = -col(self.score) if self.lowest_first else col(self.score)
        order = [desc("merit"), self.item[0]]
        return top_k(
            self.candidates.withColumn("merit", sort_score), order, self.length
        )


def build_opportunity_lists(
    master: DataFrame, rule: GemRule = GEM_RULE
) -> list[TopKList]:
    """Define top-k lists for the largest rating gaps in each direction and for hidden gems."""
    gap_col = "rating_difference"
    return [
        TopKList("community_favorites", community_favorites(master), gap_col),
        TopKList(
            "catalog_favorites", catalog_favorites(master), gap_col, lowest_first=True
        ),
        TopKList("hidden_gems", hidden_gems(master, rule), "bc_rating", length=15),
    ]


def rank_list_entries(top_lists: Iterable[TopKList]) -> DataFrame:
    """Union the entries of several top-k lists, ranked from 1 within each list."""
    entries = stack(
        top_list.leaders()
        .select(lit(top_list.name), *top_list.item, top_list.score, "merit")
        .toDF("list_name", "item_key", "item_name", "score", "merit")
        for top_list in top_lists
    )
    rank = row_number().over(
        Window.partitionBy("list_name").orderBy(desc("merit"), "item_key")
    )
    return entries.select(
        "list_name", rank.alias("list_rank"), "item_key", "item_name", "score"
    )


def build_top_lists(master: DataFrame) -> DataFrame:
    """Combine the reports' five top-k book and publisher lists into one ranked table."""
    master = materialize(
        master.drop("isbn", "authors", "page_count", "bc_rating_stddev"), "master"
    )
    publishers = uk_publisher_performance(master)
    engagement_lists = [
        TopKList("engagement", master, "engagement_score"),
        TopKList(
            "uk_publishers",
            publishers,
            "avg_engagement",
            item=("publisher", "publisher"),
        ),
    ]
    return rank_list_entries(engagement_lists + build_opportunity_lists(master))
