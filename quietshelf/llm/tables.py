"""Schemas and readers for the corpus input tables, and the train/holdout split of the labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from quietshelf.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table using its schema from ``SCHEMAS``."""
    return read_table(spark, data_dir, table_name, SCHEMAS[table_name])


def held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from ``labels``, excluding held-out rows."""
    train_df = read(spark, data_dir, "labels").filter(~held_out())
    return train_df.select("doc_id", col(label_col).alias("label"))
