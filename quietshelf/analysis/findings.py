"""Run results in long format (one metric per row), so that runs can be compared with a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from quietshelf.analysis.reports import TopKList, rank_list_entries
from quietshelf.operators.shaping import stack


def _unpivot_metrics(figures: DataFrame) -> DataFrame:
    unpivoted = figures.unpivot(["finding", "item"], None, "measure", "value")
    return unpivoted.withColumn("value", col("value").cast("double"))


def build_statistic_findings(name: str, statistics: DataFrame) -> DataFrame:
    """Unpivot ``describe_numeric`` output to one row per column and statistic, keeping nulls."""
    metrics = statistics.drop("source_name").withColumnRenamed("column_name", "item")
    return _unpivot_metrics(metrics.withColumn("finding", lit(name)))


def build_ranking_findings(top_lists: Sequence[TopKList]) -> DataFrame:
    """Return each entry's rank and score, plus each list's candidate count under item ``all``."""
    entries = rank_list_entries(top_lists).select(
        col("list_name").alias("finding"),
        col("item_key").alias("item"),
        "list_rank",
        "score",
    )
    counts = stack(
        top_list.candidates.agg(
            lit(top_list.name).alias("finding"),
            lit("all").alias("item"),
            count("*").alias("book_count"),
        )
        for top_list in top_lists
    )
    return stack(map(_unpivot_metrics, (counts, entries)))
