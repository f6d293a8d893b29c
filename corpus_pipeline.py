"""Prepare a training corpus: filter, deduplicate, pseudonymize PII and tokenize.

Each stage consumes the previous stage's output. All but the last return the ``documents`` schema.
Every stage's output is materialized as Parquet, so losing an executor only recomputes part of one
stage. See each operator for how it handles null, empty and long texts, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from quietshelf.llm import bpe, decontamination, jaccard, pii, tables, toxicity
from quietshelf.llm.frames import working_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the grammar model on the training labels and drop documents it classifies as toxic."""
    model = toxicity.fit(docs, tables.read_training_labels(spark, sf_dir, "toxic"))
    return toxicity.drop_toxic(docs.select(tables.DOCUMENT_COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard.drop_near_duplicates(docs.select(tables.DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text matches the benchmark."""
    flagged = decontamination.find_contamination(
        docs, tables.read(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~col("contaminated")).select(tables.DOCUMENT_COLUMNS)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` for modified texts."""
    pseudonymized = pii.pseudonymize(docs, pii.get_session_key(spark))
    length = when(col("n_replaced") > 0, F.length("text")).otherwise(col("n_chars"))
    return pseudonymized.withColumn("n_chars", length).select(tables.DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token IDs; ``lossless`` is true if they decode to the original text."""
    tokenizer = bpe.Tokenizer(spark, bpe.read_ranks())
    return tokenizer.round_trip(docs.select("doc_id", "lang", "source", "text")).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        "lossless",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymize),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = tables.read(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with working_tables(spark) as persist_result:
        for name, stage in upstream_stages:
            with working_tables(spark) as persist_stage:
                docs = persist_stage(stage(spark, docs, sf_dir), name)
        return persist_result(final_stage(spark, docs, sf_dir), final_name)
