"""Business reports, sales lists and dashboard feeds."""

from pyspark.sql import DataFrame, SparkSession

from quietshelf.analysis import companions, dashboard, reports, sales
from quietshelf.plans.datasets import Datasets
from quietshelf.rules import GEM_RULE, GemRule


def uk_publisher_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating, reach and engagement per UK publisher."""
    return reports.uk_publisher_performance(Datasets(spark, data_dir).master)


def rating_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare community and catalog ratings for every book that has both."""
    return reports.rating_comparison(Datasets(spark, data_dir).master)


def rating_gap_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books whose community and catalog ratings differ by more than half a point."""
    return reports.find_rating_disagreements(Datasets(spark, data_dir).master)


def hidden_gems(
    spark: SparkSession, data_dir: str, rule: GemRule = GEM_RULE
) -> DataFrame:
    """Find books with a high community rating, enough votes and low catalog visibility."""
    return reports.hidden_gems(Datasets(spark, data_dir).master, rule)


def age_group_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of books rated and their ratings per age group."""
    return reports.age_group_preferences(Datasets(spark, data_dir).demographics)


def report_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five top-k lists of books and publishers."""
    return reports.build_top_lists(Datasets(spark, data_dir).master)


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven summary metrics of the dashboard extract."""
    return dashboard.extract_summary(Datasets(spark, data_dir).extract)


def publisher_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating, reach and engagement for every publisher in the dashboard extract."""
    return dashboard.publisher_performance(Datasets(spark, data_dir).extract)


def publisher_category_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean engagement per UK publisher and book category, for the bar chart."""
    return dashboard.build_publisher_category_feed(Datasets(spark, data_dir).extract)


def rating_scatter_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's catalog and community ratings, for the scatter plot."""
    return dashboard.build_rating_scatter_feed(Datasets(spark, data_dir).extract)


def scatter_feed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 rated books per category, with weights, to keep the scatter plot readable."""
    return dashboard.sample_scatter_points(Datasets(spark, data_dir).extract)


def hidden_gems_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every book in the Hidden Gem category, for the dashboard table."""
    return dashboard.hidden_gems_feed(Datasets(spark, data_dir).extract)


def gem_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hidden gems per publisher for every combination of the three gem thresholds."""
    return sales.sweep_gem_thresholds(Datasets(spark, data_dir).master)


def sales_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's five books whose community rating most exceeds the catalog rating."""
    return sales.rank_sales_priorities(Datasets(spark, data_dir).master)


def engagement_gap_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement and rating gaps by publisher and category, with all subtotals."""
    return sales.aggregate_engagement_gaps(Datasets(spark, data_dir).master)


def gem_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the age group that rates each hidden gem highest."""
    data = Datasets(spark, data_dir)
    return sales.find_gem_audiences(data.master, data.demographics)


def gem_companion_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three popular favorites with the largest fan overlap for each hidden gem."""
    data = Datasets(spark, data_dir)
    return companions.find_similar_favorites(data.master, data.ratings)


def gem_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hidden gems by the lower confidence bound of their rating."""
    return sales.gem_confidence(Datasets(spark, data_dir).master)


def uncatalogued_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find editions with a high community rating that are missing from the catalog."""
    data = Datasets(spark, data_dir)
    return sales.find_uncatalogued_favorites(
        data.books, data.ratings, data.community_books
    )
