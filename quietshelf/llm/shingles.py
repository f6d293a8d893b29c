"""Build sets of word shingles, with each shingle represented by a 64-bit hash."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from quietshelf.llm import arrays
from quietshelf.llm.exchange import Exchange, map_buckets
from quietshelf.operators.joins import task_count

SKETCH_WORDS = 16

_BLOCK_BYTES = 1 << 20
_BUCKET_SHINGLES = 1_000_000


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of a text.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return word_hashes
    count = max(len(words) - shingle_size, 0) + 1
    shingles = np.sort(
        arrays.hash_columns(
            word_hashes[k : k + count] for k in range(min(shingle_size, len(words)))
        )
    )
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def summary(text: Column, shingle_size: int) -> Column:
    """Return a struct of the shingle count, ``n_shingles``, and a ``digest`` of the shingle set."""

    def summarize(data: bytes) -> tuple[int, bytes]:
        shingles = shingle_set(data, shingle_size)
        return len(shingles), xxh3_128_digest(shingles.tobytes())

    return arrays.rowwise_arrow_udf(summarize, "n_shingles long, digest binary")(text)


def content(text: Column, shingle_size: int) -> Column:
    """Return a struct of ``shingles`` and ``sketch``, a bitmap where each shingle toggles a bit."""
    num_bits = 64 * SKETCH_WORDS

    def build_shingles_and_sketch(data: bytes) -> tuple[np.ndarray, np.ndarray]:
        shingles = shingle_set(data, shingle_size).view(np.int64)
        bit_counts = np.bincount((shingles >> 32) % num_bits, minlength=num_bits)
        return shingles, np.packbits(bit_counts % 2).view(np.int64)

    return arrays.rowwise_arrow_udf(
        build_shingles_and_sketch, "shingles array<long>, sketch array<long>"
    )(text)


def _merge_shingle_owners(items: pa.Table) -> pa.Table:
    """Deduplicate by key, flagging repeated keys as ``shared`` so they count for no document."""
    low_bits = items["key"].to_numpy().astype(np.int64)
    keys = items["bucket"].to_numpy().astype(np.int64) << 32 | low_bits
    # Much faster than argsort. Groups all equal keys for single-bucket input, where it is required.
    order = np.sort(low_bits << 32 | np.arange(len(keys))) & 0xFFFFFFFF
    starts = arrays.run_starts(keys[order])
    key_counts = np.zeros(len(keys), np.int32)
    key_counts[order[starts]] = np.diff(starts, append=len(keys))
    is_shared = items["shared"].to_numpy() | (key_counts > 1)
    return (
        items.drop_columns("shared")
        .append_column("shared", [is_shared])
        .filter(key_counts > 0)
    )


def _sum_unshared_counts(counts: pa.Table) -> pa.Table:
    groups = counts.group_by(["bucket", "doc_id"], use_threads=False)
    return groups.aggregate([("unshared", "sum")]).rename_columns(
        {"unshared_sum": "unshared"}
    )


def count_unshared(
    texts_df: DataFrame, shingle_size: int, total_shingles: int
) -> DataFrame:
    """Return, per ``doc_id``, a tight lower bound on the number of shingles found in no other row.

    The count is in the ``unshared`` column; rows with a count of 0 are omitted. ``total_shingles``
    is the approximate shingle count of the corpus. Shingles are shuffled as a bucket ID and a
    32-bit key; a hash collision can only make a shingle appear shared.
    """
    num_buckets = max(
        task_count(texts_df.sparkSession), total_shingles // _BUCKET_SHINGLES
    )

    def assign_buckets(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) % np.uint64(num_buckets)).astype(np.int32)

    def explode_shingles(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for rows in arrays.text_blocks(batch["text"], _BLOCK_BYTES):
            shingle_sets = [
                shingle_set(text, shingle_size)
                for text in batch["text"][rows].to_pylist()
            ]
            shingles = np.concatenate(shingle_sets)
            yield pa.table(
                {
                    "bucket": assign_buckets(shingles),
                    "key": shingles.astype(np.uint32),
                    "doc_id": np.repeat(
                        batch["doc_id"][rows].to_numpy(), list(map(len, shingle_sets))
                    ),
                    "shared": np.zeros(len(shingles), bool),
                }
            )

    def count_unshared_by_doc(items: pa.Table) -> pa.Table:
        items = _merge_shingle_owners(items)
        owner_ids = items["doc_id"].to_numpy()[~items["shared"].to_numpy()]
        doc_ids, counts = np.unique(owner_ids, return_counts=True)
        bucket_ids = assign_buckets(arrays.hash_columns([doc_ids.view(np.uint64)]))
        return pa.table({"bucket": bucket_ids, "doc_id": doc_ids, "unshared": counts})

    by_shingle = Exchange(num_buckets, _merge_shingle_owners).send(
        texts_df, explode_shingles
    )
    by_document = Exchange(num_buckets, _sum_unshared_counts).forward(
        by_shingle, count_unshared_by_doc
    )
    totals_df = map_buckets(
        by_document, _sum_unshared_counts, "bucket int, doc_id long, unshared long"
    )
    return totals_df.drop("bucket")
