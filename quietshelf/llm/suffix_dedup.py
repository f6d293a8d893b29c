"""Deduplicate passages across documents using a suffix array built per bucket.

A suffix's *window* is its first ``min_bytes`` bytes, and its *anchor* (minimizer) is the window's
16-byte substring with the smallest hash. The anchor is the partition key, so identical windows
land in the same bucket. Adjacent suffixes usually share an anchor and are shuffled as one text
*segment* (the ``piece`` column), so no task needs the full corpus. Each task sorts one bucket at a
time using a difference cover, making identical windows adjacent, and keeps only those with the
smallest ``doc_id``. Hashes are used only for partitioning and prefiltering: every removal is
verified by a byte comparison.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, flatten, octet_length, struct

from quietshelf.llm import arrays
from quietshelf.llm.difference_cover import CoverSample, uint64_at_each_offset
from quietshelf.llm.exchange import Exchange, map_buckets
from quietshelf.llm.frames import (
    limit_arrow_batch_size,
    text_bytes,
    with_struct_fields,
    working_tables,
)
from quietshelf.operators.joins import lookup, task_count

ANCHOR_BYTES = 16

# Slice size for splitting texts, and the approximate number of segment bytes per sort bucket.
_SLICE_BYTES = 1 << 18
_SORT_BYTES = 1 << 19

_POSITION_MASK = np.uint64((1 << 24) - 1)
_MAX_HOT_ANCHORS = 1_000_000
_HOT_ANCHOR_SAMPLE_COUNT = 200

_SPANS = pa.schema({"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()})


def _word_offsets(length: int) -> list[int]:
    return [min(offset, length - 8) for offset in range(0, length, 8)]


def _hash_at(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return arrays.hash_columns(
        words[starts + offset] for offset in _word_offsets(length)
    )


def _assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map hashes to bucket IDs, rehashing because anchor hashes are biased toward small values."""
    return (
        (arrays.hash_columns([hashes]) >> np.uint64(24)) % np.uint64(buckets)
    ).astype(np.int32)


def _find_anchors(text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each window's anchor, choosing the leftmost on ties."""
    words = uint64_at_each_offset(text).copy()
    count = len(text) - ANCHOR_BYTES + 1
    hashes = arrays.hash_columns(
        words[offset : offset + count] for offset in _word_offsets(ANCHOR_BYTES)
    )
    min_keys = hashes & ~_POSITION_MASK | np.arange(count, dtype=np.uint64)
    num_compared = 1
    num_candidates = window - ANCHOR_BYTES + 1
    while num_compared < num_candidates:
        step = min(num_compared, num_candidates - num_compared)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        num_compared = num_compared + step
    positions = (min_keys & _POSITION_MASK).view(np.int64)
    return positions, hashes[positions]


def _split_into_segments(
    slices: list[tuple[int, int, bytes]],
    window: int,
    buckets: int,
    hot_anchors: np.ndarray,
) -> pa.Table:
    """Split ``(doc_id, start offset, text)`` slices into segments and assign each to a bucket."""
    doc_ids, slice_starts, texts = zip(*slices)
    text = np.frombuffer(b"".join(texts), np.uint8)
    offsets = arrays.offsets([len(slice_text) for slice_text in texts])
    anchor_positions, anchor_hashes = _find_anchors(text, window)

    is_boundary = np.r_[True, anchor_hashes[1:] != anchor_hashes[:-1], True]
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - window + 1] = True
    # To reduce skew, each window with a hot anchor is its own segment, bucketed by its full hash.
    is_hot = np.zeros(len(anchor_hashes), bool)
    if len(hot_anchors):
        boundaries = np.flatnonzero(is_boundary)
        nearest_hot = hot_anchors.take(
            np.searchsorted(hot_anchors, anchor_hashes[boundaries[:-1]]), mode="clip"
        )
        is_hot = np.repeat(
            nearest_hot == anchor_hashes[boundaries[:-1]], np.diff(boundaries)
        )
        is_boundary[:-1] |= is_hot

    boundaries = np.flatnonzero(is_boundary)
    slice_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + window <= offsets[slice_ids + 1]
    first = boundaries[:-1][in_bounds]
    last = boundaries[1:][in_bounds] - 1
    slice_ids = slice_ids[in_bounds]
    lengths = last - first + window
    partition_keys = anchor_hashes[first]
    partition_keys[is_hot[first]] = _hash_at(
        uint64_at_each_offset(text), first[is_hot[first]], window
    )
    return pa.table(
        {
            "bucket": _assign_buckets(partition_keys, buckets),
            "doc_id": np.array(doc_ids)[slice_ids],
            "start": (
                np.array(slice_starts)[slice_ids] + first - offsets[slice_ids]
            ).astype(np.int32),
            "anchor": (anchor_positions[first] - first).astype(
                np.min_scalar_type(window)
            ),
            "periodic": anchor_positions[first] != anchor_positions[last],
            "copied": np.zeros(len(first), np.int32),
            "piece": arrays.to_binary_array(
                text[arrays.concat_ranges(first, lengths)], arrays.offsets(lengths)
            ),
        }
    )


def _iter_segments(
    batch: pa.RecordBatch, window: int, buckets: int, hot_anchors: np.ndarray
) -> Iterator[pa.Table]:
    for rows in arrays.text_blocks(batch["text"], _SLICE_BYTES):
        slices = [
            (doc_id, start, text[start : start + _SLICE_BYTES + window - 1])
            for doc_id, text in zip(*batch[rows].to_pydict().values())
            for start in range(0, len(text) - window + 1, _SLICE_BYTES)
        ]
        for block in arrays.blocks([len(text) for _, _, text in slices], _SLICE_BYTES):
            yield _split_into_segments(slices[block], window, buckets, hot_anchors)


def _distinct_segments(pieces: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct segment texts, their minimum ``doc_id`` and each row's text index."""
    encoded = pieces["piece"].combine_chunks().dictionary_encode()
    text_indices = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_indices, pieces["doc_id"].to_numpy())
    return encoded.dictionary, min_doc_ids, text_indices


def _compact_duplicate_segments(pieces: pa.Table, buckets: int) -> pa.Table:
    """Replace the text of segments that also occur in an earlier document with its length.

    Only the earliest copy needs sorting. Duplicates are repartitioned by ``doc_id`` so that a
    heavily duplicated passage does not skew one bucket.
    """
    _, min_doc_ids, text_indices = _distinct_segments(pieces)
    doc_ids = pieces["doc_id"].to_numpy()
    lengths = pc.binary_length(pieces["piece"]).to_numpy()
    is_duplicate = (doc_ids > min_doc_ids[text_indices]) & (lengths > 0)
    compacted_columns = {
        "bucket": np.where(
            is_duplicate,
            _assign_buckets(doc_ids.view(np.uint64), buckets),
            pieces["bucket"],
        ),
        "copied": np.where(is_duplicate, lengths.astype(np.int32), pieces["copied"]),
        "piece": pc.if_else(
            is_duplicate, pa.scalar(b"", pa.large_binary()), pieces["piece"]
        ),
    }
    return pa.table(dict(zip(pieces.column_names, pieces.columns)) | compacted_columns)


def _find_cross_document_keys(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices of keys that occur in more than one document."""
    order = np.argsort(keys)
    starts = arrays.run_starts(keys[order])
    doc_ids = doc_ids[order]
    is_shared = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
        doc_ids, starts
    )
    return order[np.repeat(is_shared, np.diff(starts, append=len(keys)))]


def _iter_candidate_buckets(pieces: pa.Table, window: int) -> Iterator[pa.Table]:
    """Split a task's segments into small buckets by anchor, dropping those that cannot match.

    At least half of a window's non-anchor bytes lie on one side of the anchor, so segments that
    share a window must match over that many bytes of left or right context.
    """
    text, offsets = arrays.flatten_binary_array(pieces["piece"].combine_chunks())
    words = uint64_at_each_offset(text)
    doc_ids = pieces["doc_id"].to_numpy()
    anchor_positions = offsets[:-1] + pieces["anchor"].to_numpy()
    anchor_hashes = _hash_at(words, anchor_positions, ANCHOR_BYTES)
    context_bytes = (window - ANCHOR_BYTES + 1) // 2

    # A periodic segment contains its anchor more than once, so the context filter does not apply.
    is_candidate = np.isin(anchor_hashes, anchor_hashes[pieces["periodic"].to_numpy()])
    for starts in (anchor_positions - context_bytes, anchor_positions):
        rows = np.flatnonzero(
            (starts >= offsets[:-1])
            & (starts + context_bytes + ANCHOR_BYTES <= offsets[1:])
        )
        context_hashes = _hash_at(words, starts[rows], context_bytes + ANCHOR_BYTES)
        is_candidate[rows[_find_cross_document_keys(context_hashes, doc_ids[rows])]] = (
            True
        )

    rows = np.flatnonzero(is_candidate)
    rows = rows[np.argsort(anchor_hashes[rows])]
    boundaries = np.r_[arrays.run_starts(anchor_hashes[rows]), len(rows)]
    for block in arrays.blocks(
        np.add.reduceat(np.diff(offsets)[rows], boundaries[:-1]), _SORT_BYTES
    ):
        yield pieces.take(rows[boundaries[block.start] : boundaries[block.stop]])


def _min_doc_ids_by_window(
    text: np.ndarray, suffixes: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return, for each suffix, the minimum ``doc_id`` among suffixes with the same window."""
    sample = CoverSample(text)
    order = sample.argsort(suffixes)
    suffix_array = suffixes[order]
    matches = np.arange(1, len(order))
    for offset in reversed(_word_offsets(window)):
        shifted_words = sample.words[offset:]
        matches = matches[
            shifted_words[suffix_array[matches]]
            == shifted_words[suffix_array[matches - 1]]
        ]
    starts = np.delete(np.arange(len(order)), matches)
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(
        np.minimum.reduceat(doc_ids[order], starts), np.diff(starts, append=len(order))
    )
    return min_doc_ids


def _find_bucket_spans(pieces: pa.Table, window: int) -> pa.Table:
    texts, text_doc_ids, text_indices = _distinct_segments(pieces)
    text, offsets = arrays.flatten_binary_array(texts)
    window_counts = np.diff(offsets) - window + 1
    suffixes = arrays.concat_ranges(offsets[:-1], window_counts)
    min_doc_ids = _min_doc_ids_by_window(
        text, suffixes, np.repeat(text_doc_ids, window_counts), window
    )

    doc_ids = pieces["doc_id"].to_numpy()
    first_suffix = arrays.offsets(window_counts)[text_indices]
    rows = np.repeat(np.arange(len(pieces)), window_counts[text_indices])
    suffix_indices = arrays.concat_ranges(first_suffix, window_counts[text_indices])
    is_duplicate = min_doc_ids[suffix_indices] < doc_ids[rows]
    extends_run = np.r_[
        False, is_duplicate[1:] & is_duplicate[:-1] & (rows[1:] == rows[:-1]), False
    ]
    run_starts = np.flatnonzero(is_duplicate & ~extends_run[:-1])
    run_ends = np.flatnonzero(is_duplicate & ~extends_run[1:])
    starts = (pieces["start"].to_numpy() - first_suffix)[
        rows[run_starts]
    ] + suffix_indices[run_starts]
    return pa.table(
        [doc_ids[rows[run_starts]], starts, starts + run_ends - run_starts + window],
        schema=_SPANS,
    )


def _find_repeated_spans(pieces: pa.Table, window: int) -> pa.Table:
    is_duplicate = pc.greater(pieces["copied"], 0)
    duplicates, pieces = pieces.filter(is_duplicate), pieces.filter(
        pc.invert(is_duplicate)
    )
    ends = pc.add(duplicates["start"], duplicates["copied"])
    spans = [pa.table([duplicates["doc_id"], duplicates["start"], ends], schema=_SPANS)]
    spans += [
        _find_bucket_spans(bucket, window)
        for bucket in _iter_candidate_buckets(pieces, window)
    ]
    return pa.concat_tables(spans).combine_chunks()


def _estimate_hot_anchors(
    texts_df: DataFrame, window: int, bucket_bytes: int
) -> np.ndarray:
    """Estimate from a sample which anchors have enough distinct segments to skew a bucket.

    Hot anchors affect only partitioning, never the result.
    """
    skew_threshold = max(2, bucket_bytes // window)
    fraction = min(1.0, _HOT_ANCHOR_SAMPLE_COUNT / skew_threshold)

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segments in _iter_segments(batch, window, 1, np.empty(0, np.uint64)):
                segment_texts = segments["piece"].combine_chunks()
                text, offsets = arrays.flatten_binary_array(segment_texts)
                starts = offsets[:-1] + segments["anchor"].to_numpy()
                anchor_hashes = _hash_at(
                    uint64_at_each_offset(text), starts, ANCHOR_BYTES
                ).view(np.int64)
                yield pa.record_batch(
                    {"anchor": anchor_hashes, "piece": segment_texts.cast(pa.binary())}
                )

    sample_df = texts_df.sample(fraction, seed=0).mapInArrow(
        extract_anchors, "anchor long, piece binary"
    )
    hot_df = (
        sample_df.distinct()
        .groupBy("anchor")
        .count()
        .filter(col("count") >= skew_threshold * fraction)
    )
    top_anchors = (
        hot_df.orderBy(desc("count"), "anchor").limit(_MAX_HOT_ANCHORS).toArrow()
    )
    return np.sort(top_anchors["anchor"].to_numpy().view(np.uint64))


def _build_exchange(buckets: int) -> Exchange:
    return Exchange(buckets, partial(_compact_duplicate_segments, buckets=buckets))


def _find_spans_for_pass(
    texts_df: DataFrame,
    window: int,
    hot_anchors: Broadcast,
    buckets: int,
    bucket_range: range,
) -> DataFrame:
    """Return ``removed_spans`` per ``doc_id`` for the buckets in ``bucket_range``."""

    def iter_pass_segments(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for segments in _iter_segments(batch, window, buckets, hot_anchors.value):
            bucket_ids = segments["bucket"].to_numpy() - bucket_range.start
            in_range = (bucket_ids >= 0) & (bucket_ids < len(bucket_range))
            if in_range.any():
                segments = segments.set_column(0, "bucket", [bucket_ids])
                yield segments if in_range.all() else segments.filter(in_range)

    shuffled_df = _build_exchange(len(bucket_range)).send(texts_df, iter_pass_segments)
    spans_df = map_buckets(
        shuffled_df,
        partial(_find_repeated_spans, window=window),
        "doc_id long, start int, end int",
    )
    span_list = collect_list(struct("start", "end"))
    return spans_df.groupBy("doc_id").agg(span_list.alias("removed_spans"))


def _merge_spans(some: DataFrame, more: DataFrame) -> DataFrame:
    combined_spans = flatten(collect_list("removed_spans"))
    return some.union(more).groupBy("doc_id").agg(combined_spans.alias("removed_spans"))


def _remove_spans(
    text: bytes, starts: list[int] | None, ends: list[int] | None
) -> dict:
    spans: list[dict[str, int]] = []
    for start, end in sorted(zip(starts or (), ends or ())):
        end = min(end, len(text))
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], end)
        elif start < end:
            spans.append({"start": start, "end": end})
    boundaries = [0, *(offset for span in spans for offset in span.values()), len(text)]
    kept_bytes = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return {"removed_spans": spans, "kept_bytes": kept_bytes}


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = 8 << 20,
    passes: int | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` that also occurs in a document with a smaller ID.

    Adds ``removed_spans``, the maximal removed byte ranges (end-exclusive), and ``kept_bytes``,
    which is binary because a span may split a multibyte character. Substrings are matched against
    the original input and never cross document boundaries. ``bucket_bytes`` sets how much of the
    corpus a task holds at a time; very long texts are distributed across all buckets as usual.

    Buckets are processed in ``passes`` passes. Each scans the corpus, shuffles its subset of the
    segments and cleans up its shuffle files, so more passes use less disk for the same result. The
    default keeps one copy of the segments on disk at a time, regardless of corpus size.

    Null text is treated as empty. Duplicates within a single document are retained. Rows with the
    same ``doc_id`` count as one document: they are not deduplicated against each other and have the
    same ranges removed. Rows with a null ``doc_id`` are excluded from matching and keep all bytes.
    """
    if not ANCHOR_BYTES <= min_bytes <= _SLICE_BYTES:
        raise ValueError(
            f"min_bytes must lie between {ANCHOR_BYTES} and {_SLICE_BYTES}"
        )
    if passes is not None and passes < 1:
        raise ValueError("at least one pass is needed")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts_df = docs.select(
        col("doc_id").cast("long"), text_bytes().alias("text")
    ).dropna()

    with working_tables(spark) as persist_result:
        total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        buckets = max(task_count(spark), total_bytes // bucket_bytes)
        passes = passes or _build_exchange(buckets).hops
        buckets_per_pass = -(-buckets // passes)
        hot_anchors = spark.sparkContext.broadcast(
            _estimate_hot_anchors(texts_df, min_bytes, total_bytes // buckets)
        )
        bucket_ranges = (
            range(i * buckets_per_pass, (i + 1) * buckets_per_pass)
            for i in range(passes)
        )
        pass_dfs = (
            _find_spans_for_pass(
                texts_df,
                min_bytes,
                hot_anchors,
                passes * buckets_per_pass,
                bucket_range,
            )
            for bucket_range in bucket_ranges
        )
        spans_df = reduce(
            _merge_spans,
            [persist_result(pass_df, "repeated-spans") for pass_df in pass_dfs],
        )

    remove_spans_udf = arrays.rowwise_arrow_udf(
        _remove_spans,
        "removed_spans array<struct<start: int, end: int>>, kept_bytes binary",
    )
    joined_df = lookup(docs.drop("removed_spans"), spans_df, "doc_id", "left")
    return with_struct_fields(
        joined_df,
        remove_spans_udf(text_bytes(), "removed_spans.start", "removed_spans.end"),
    )
