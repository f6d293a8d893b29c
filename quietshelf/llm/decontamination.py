"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A to Z are lower-cased, and
non-alphanumeric ASCII characters are word delimiters. The automaton's alphabet is the benchmark
vocabulary, and its patterns are the word n-grams of all items. Each document is scanned once,
without a shuffle, and matches are mapped back to character offsets in the original text.
"""

import string
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from quietshelf.llm import arrays
from quietshelf.llm.automaton import UNKNOWN, Automaton, build_automaton
from quietshelf.llm.frames import limit_arrow_batch_size, text_bytes, with_struct_fields
from quietshelf.storage.scratch import materialize

_BLOCK_BYTES = 1 << 20

# Map each byte to its normalised value; word delimiters map to 0.
_WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(range(128, 256))
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(b if b in _WORD_BYTES else 0 for b in range(256)).lower(), np.uint8
)

_SPANS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["start", "end", "first_word", "end_word"], pa.int32()))
)
_ITEM_IDS_TYPE = pa.list_(pa.string())
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_spans": _SPANS_TYPE,
        "item_ids": _ITEM_IDS_TYPE,
    }
)


class _TokenizedTexts:
    """A flat array of the normalised words in a batch of texts; text k starts at ``firsts[k]``."""

    def __init__(self, texts: pa.Array):
        self._data, self._bounds = arrays.flatten_binary_array(texts)
        normalized = _BYTE_NORMALIZATION_TABLE[self._data]
        in_word = normalized > 0
        continues_word = np.zeros(len(normalized) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self._bounds] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self._starts, self._bounds)
        self.words = arrays.to_binary_array(
            normalized[in_word], arrays.offsets(self._ends - self._starts)
        )

    def spans(self, row: int, word_ranges: np.ndarray) -> list[tuple[int, ...]]:
        """Merge a text's word ranges and prefix each with its original character offsets."""
        starts, ends = np.sort(word_ranges, axis=0).T
        is_boundary = np.r_[True, starts[1:] > ends[:-1], True]
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        base = self.firsts[row]
        offsets = np.column_stack(
            [self._starts[base + starts], self._ends[base + ends - 1]]
        )
        parts = (
            self._data[start:end]
            for start, end in pairwise([self._bounds[row], *offsets.flat])
        )
        char_offsets = list(
            accumulate(len(part.tobytes().decode(errors="replace")) for part in parts)
        )
        return list(
            zip(char_offsets[::2], char_offsets[1::2], starts.tolist(), ends.tolist())
        )


class _BenchmarkIndex(NamedTuple):
    """Maps automaton symbols to words and automaton states to benchmark items."""

    vocabulary: pa.Array
    item_ids: pa.Array
    holdings: np.ndarray
    """Sorted postings: an n-gram's state in the high 32 bits and an item index in the low 32."""

    def holding(self, states: np.ndarray) -> set[str]:
        """Return the ids of the items containing any n-gram matched by ``states``."""
        states = np.unique(states).astype(np.int64)
        start, end = np.searchsorted(self.holdings, [states << 32, (states + 1) << 32])
        indices = np.unique(
            self.holdings[arrays.concat_ranges(start, end - start)] & 0xFFFFFFFF
        )
        return set(self.item_ids.take(indices).drop_null().to_pylist())


def _build_index(items: pa.Table, window: int) -> tuple[Automaton, _BenchmarkIndex]:
    tokens = _TokenizedTexts(items["text"].combine_chunks())
    symbols = tokens.words.dictionary_encode()
    lengths = np.diff(tokens.firsts)
    counts = np.maximum(lengths - window + 1, lengths > 0)
    starts = arrays.concat_ranges(tokens.firsts[:-1], counts)
    item_idx = np.arange(len(items)).repeat(counts)
    automaton, states = build_automaton(
        symbols.indices.to_numpy(), starts, np.minimum(lengths, window)[item_idx]
    )
    postings = np.unique(states << 32 | item_idx)
    return automaton, _BenchmarkIndex(
        symbols.dictionary, items["item_id"].combine_chunks(), postings
    )


def _scan_texts(
    automaton: Automaton, index: _BenchmarkIndex, batch: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield each ``text``'s matches, merged with its existing ``hit_spans`` and ``item_ids``."""
    tokens = _TokenizedTexts(batch["text"])
    symbols = pc.index_in(tokens.words, index.vocabulary).fill_null(UNKNOWN).to_numpy()
    ends, states = automaton.matches(symbols)
    row_idx = np.searchsorted(tokens.firsts, ends) - 1
    ranges = (
        np.column_stack([ends - automaton.depths[states], ends])
        - tokens.firsts[row_idx, None]
    )
    within_text = ranges[:, 0] >= 0
    ranges = ranges[within_text]
    states = states[within_text]
    offsets = np.searchsorted(row_idx[within_text], np.arange(len(batch) + 1)).tolist()

    prior_spans = batch["hit_spans"].to_pylist()
    prior_ids = batch["item_ids"].to_pylist()
    for row, n_words in enumerate(np.diff(tokens.firsts).tolist()):
        match_slice = slice(offsets[row], offsets[row + 1])
        prior_ranges = [
            (span["first_word"], span["end_word"]) for span in prior_spans[row]
        ]
        if match_slice.start == match_slice.stop and not prior_ranges:
            yield n_words, 0, [], []
            continue
        spans = tokens.spans(row, np.vstack([ranges[match_slice], *prior_ranges]))
        n_hit = sum(end_word - first_word for _, _, first_word, end_word in spans)
        yield n_words, n_hit, spans, sorted(
            index.holding(states[match_slice]).union(prior_ids[row])
        )


def _match_benchmark_items(items: DataFrame, window: int) -> Column:
    # Broadcast plain tuples of arrays so executors can deserialize them without this package.
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        [tuple(part) for part in _build_index(items.toArrow(), window)]
    )

    @arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def match_udf(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        index = Automaton(*broadcast_index.value[0]), _BenchmarkIndex(
            *broadcast_index.value[1]
        )
        batch = pa.record_batch(
            {"text": texts, "hit_spans": spans, "item_ids": item_ids}
        )
        blocks = arrays.text_blocks(texts, _BLOCK_BYTES)
        results = [
            result for block in blocks for result in _scan_texts(*index, batch[block])
        ]
        arrays.release_memory()
        return pa.array(results, _MATCH_RESULT_TYPE)

    return match_udf(text_bytes(), "hit_spans", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_cols: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    automaton_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a benchmark.

    ``benchmark`` has an ``item_id`` and the columns ``text_cols``, such as a question and an
    answer. An n-gram is ``window`` consecutive words of one field, or the whole field if it is
    shorter. Adds these columns:

    - ``n_words`` and ``n_hit``: the total word count and the number covered by a matching n-gram;
    - ``hit_spans``: contiguous matched spans, as character offsets in the original text and as word
      indices, both zero-based and end-exclusive;
    - ``item_ids``: the ids of the matched items, as sorted strings;
    - ``contaminated``: true if there is a match and at least ``min_percent`` of words are covered.

    The automaton uses about 30 bytes of memory per byte of benchmark text, so a benchmark larger
    than ``automaton_bytes`` is sharded. Each extra shard costs another pass over the corpus.

    Null and empty texts have no words in either input, and long texts are not truncated. An item
    with a null id still matches but is omitted from ``item_ids``. Duplicate items count once, and
    duplicate documents each get the same result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = explode(array(*map(text_bytes, text_cols))).alias("text")
    items = benchmark.select(col("item_id").cast("string"), texts).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_shards = -(-total_bytes // automaton_bytes)

    empty_spans, empty_ids = (
        array().cast(from_arrow_type(dtype)) for dtype in (_SPANS_TYPE, _ITEM_IDS_TYPE)
    )
    scanned = docs.withColumns({"hit_spans": empty_spans, "item_ids": empty_ids})
    for shard in range(num_shards):
        if shard:
            scanned = materialize(scanned, "scanned")
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        scanned = with_struct_fields(
            scanned, _match_benchmark_items(shard_items, window)
        )
    n_hit, n_words = col("n_hit"), col("n_words")
    return scanned.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * n_words)
    )
