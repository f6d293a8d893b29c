"""Queries that run each corpus operator on a full input table, returning one row per input row."""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    when,
)

from quietshelf.llm import (
    bpe,
    decontamination,
    jaccard,
    pii,
    quality_model,
    quality_rules,
    sharding,
    suffix_dedup,
    tables,
    toxicity,
    warc,
)
from quietshelf.llm.frames import text_bytes, working_tables
from quietshelf.storage.scratch import working_folder


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 size-balanced shards."""
    docs = tables.read(spark, sf_dir, "documents")
    docs = docs.select("doc_id", "text", crc32(text_bytes()).alias("text_crc32"))
    return sharding.assign_shards(docs, shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each text after removing 50-byte substrings found in an earlier document."""
    deduped = suffix_dedup.remove_repeated_passages(
        tables.read(spark, sf_dir, "documents")
    )
    size = octet_length(text_bytes()).cast("long")
    return deduped.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _id_digests(ids: pa.Array) -> pa.Array:
    digests = (
        hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in ids
    )
    return pa.array(digests, pa.string())


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer(spark, bpe.read_ranks())
    docs = tables.read(spark, sf_dir, "documents").select("doc_id", "text")
    return tokenizer.round_trip(docs).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        arrow_udf(_id_digests, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute document statistics and flag outliers by language and source."""
    docs = tables.read(spark, sf_dir, "documents").drop("n_chars")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = quality_rules.evaluate_quality(docs)
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def shingle_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    rule = jaccard.SimilarityRule(words=4, percent=85)
    return jaccard.find_near_duplicate_groups(
        tables.read(spark, sf_dir, "documents"), rule
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the record metadata."""
    page_id = col("headers")["page-id"].cast("long").alias("page_id")
    record_type = col("headers")["warc-type"]
    response_columns = [
        page_id,
        octet_length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest(col("payload")).alias("payload_digest"),
    ]
    with working_tables(spark) as persist:
        archive_dir = f"{working_folder(spark, 'warc')}/pages"
        warc.write_pages(tables.read(spark, sf_dir, "pages"), archive_dir)
        pages = warc.resolve_revisits(
            warc.read_records(spark, archive_dir), response_columns
        ).select(
            page_id,
            "response.payload_bytes",
            "response.payload_digest",
            record_type.alias("record_type"),
            when(record_type == "revisit", col("response.page_id")).alias("refers_to"),
        )
        return persist(pages, "archived-pages")


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms."""
    docs = tables.read(spark, sf_dir, "documents").select("doc_id", "text")
    return pii.pseudonymize(docs, pii.get_session_key(spark))


def _select_predictions(
    scored: DataFrame, score_column: str, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        tables.held_out().alias("held_out"),
        col(score_column).alias("score"),
        (col(score_column) >= threshold).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar model fitted to the training labels."""
    docs = tables.read(spark, sf_dir, "documents")
    model = toxicity.fit(docs, tables.read_training_labels(spark, sf_dir, "toxic"))
    return _select_predictions(
        toxicity.score_toxicity(docs, model), "toxicity", toxicity.THRESHOLD
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a network fitted to the training labels."""
    docs = tables.read(spark, sf_dir, "documents")
    network = quality_model.fit(
        docs, tables.read_training_labels(spark, sf_dir, "quality")
    )
    return _select_predictions(
        quality_model.score_quality(docs, network), "quality_score", 0.7
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarize the matching items."""
    contamination = decontamination.find_contamination(
        tables.read(spark, sf_dir, "documents"), tables.read(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
