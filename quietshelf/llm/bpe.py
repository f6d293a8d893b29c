"""Byte-level BPE encoding and decoding with a pretrained rank table.

A regex pre-tokenizes each text into pieces. Within a piece, the adjacent token pair with the
lowest merge rank is merged, leftmost first, until no merges remain. A segment tree over the
piece's byte positions holds that pair at its root, and a merge updates three leaves, so a piece of
n bytes takes O(n log n). Merges are vectorized across the distinct pieces in a block of text,
and the last few pieces, which are the longest, are finished sequentially.
"""

import base64
import os
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from quietshelf.errors import MissingDataError
from quietshelf.llm import arrays
from quietshelf.llm.frames import limit_arrow_batch_size, pack_other_columns, text_bytes

# The default rank file in TOKENIZER_DIR and the pre-tokenization pattern it was trained with.
RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_BYTES = 2 << 20
_LEAVES_PER_BATCH = 1 << 17
_NO_MERGE = (1 << 31) - 1
_POSITION_BITS = 32

# At or below this many pieces, a plain Python loop is faster than a vectorized NumPy step.
_SMALL_BATCH_PIECES = 16


def read_ranks(path: str | None = None) -> list[bytes]:
    """Read the tokens of a ``.tiktoken`` file in rank order. Defaults to ``RANK_FILE``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise MissingDataError(
            f"give a path, or set TOKENIZER_DIR to the folder of {RANK_FILE}"
        )
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
        .read_bytes()
        .splitlines()
    )
    tokens = {int(rank): token for token, rank in map(bytes.split, filter(None, lines))}
    return [base64.b64decode(tokens.get(rank, b"")) for rank in range(max(tokens) + 1)]


def build_merge_table(tokens: list[bytes]) -> np.ndarray:
    """Build a two-row lookup table: sorted, bit-packed id pairs and their merged token ids."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    merges = sorted(
        (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    )
    return np.array([*merges, ((1 << 63) - 1, _NO_MERGE)]).T.copy()


class _PairSegmentTrees:
    """A batch of min segment trees, one per piece.

    Each leaf packs the rank of the pair starting at its position into the high bits and the
    position into the low bits, so the minimum is the leftmost pair with the lowest rank.
    """

    def __init__(self, ranks: np.ndarray):
        num_pieces, self.width = ranks.shape
        nodes = np.empty((num_pieces, 2 * self.width), np.int64)
        nodes[:, self.width :] = ranks << _POSITION_BITS | np.arange(self.width)
        level = self.width
        while level := level // 2:
            children = nodes[:, 2 * level : 4 * level]
            nodes[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self.nodes = nodes.ravel()
        self.heights = np.arange(self.width.bit_length())[:, None]

    def best(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank and position of the next pair to merge in each piece."""
        root = self.nodes[pieces * 2 * self.width + 1]
        return root >> _POSITION_BITS, root & (1 << _POSITION_BITS) - 1

    def update(
        self, pieces: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per piece and update its ancestors with a running minimum over siblings."""
        base = pieces * 2 * self.width
        path = (positions + self.width) >> self.heights
        values = np.empty_like(path)
        values[0] = ranks << _POSITION_BITS | positions
        values[1:] = self.nodes[base + (path[:-1] ^ 1)]
        self.nodes[base + path] = np.minimum.accumulate(values)


class Encoder:
    """Encodes blocks of texts within a task, using the table from ``build_merge_table``."""

    def __init__(
        self,
        tokens: list[bytes],
        pattern: str = SPLIT_PATTERN,
        merges: np.ndarray | None = None,
    ):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([tokens.index(bytes([byte])) for byte in range(256)])
        self.pairs, self.merged = (
            build_merge_table(tokens) if merges is None else merges
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. An id of -1 marks an empty slot and never merges."""
        pair = left << 32 | right
        idx = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[idx] == pair, self.merged[idx], _NO_MERGE)

    def _merge(self, padded_ids: np.ndarray) -> None:
        """Merge each row of ids in place. Rows end in -1, which also marks removed positions."""
        count, width = padded_ids.shape
        trees = _PairSegmentTrees(
            self._rank(padded_ids, np.roll(padded_ids, -1, axis=1))
        )
        ids, pieces = padded_ids.ravel(), np.arange(count)
        next_pos = np.tile(np.roll(np.arange(width), -1), count)
        prev_pos = np.tile(np.roll(np.arange(width), 1), count)
        while len(pieces) > _SMALL_BATCH_PIECES:
            rank, left = trees.best(pieces)
            can_merge = rank < _NO_MERGE
            pieces = pieces[can_merge]
            rank = rank[can_merge]
            left = left[can_merge]
            base = pieces * width
            before = prev_pos[base + left]
            right = next_pos[base + left]
            after = next_pos[base + right]
            ids[base + left], ids[base + right] = rank, -1
            next_pos[base + left], prev_pos[base + after] = after, left
            trees.update(pieces, right, _NO_MERGE)
            trees.update(pieces, left, self._rank(rank, ids[base + after]))
            trees.update(pieces, before, self._rank(ids[base + before], rank))
        tables = [
            table.reshape(count, -1) for table in (trees.nodes, ids, next_pos, prev_pos)
        ]
        for piece in pieces:
            self._finish(*(memoryview(table[piece]) for table in tables))

    def _finish(
        self,
        nodes: memoryview,
        ids: memoryview,
        next_pos: memoryview,
        prev_pos: memoryview,
    ) -> None:
        """Apply one piece's remaining merges in place, using views of the arrays in ``_merge``."""
        width = len(ids)
        pairs = memoryview(self.pairs)
        merged = memoryview(self.merged)

        def update_leaf(position: int, pair: int) -> None:
            idx = bisect_left(pairs, pair) if pair >= 0 else 0
            rank = merged[idx] if pairs[idx] == pair else _NO_MERGE
            node = width + position
            min_value = rank << _POSITION_BITS | position
            while node and nodes[node] != min_value:
                nodes[node] = min_value
                node, min_value = node >> 1, min(min_value, nodes[node ^ 1])

        while nodes[1] >> _POSITION_BITS < _NO_MERGE:
            rank, left = divmod(nodes[1], 1 << _POSITION_BITS)
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            ids[left], ids[right] = rank, -1
            next_pos[left], prev_pos[after] = after, left
            update_leaf(right, -1)
            update_leaf(before, ids[before] << 32 | rank)
            update_leaf(left, rank << 32 | ids[after])

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        data, offsets = arrays.flatten_binary_array(pieces)
        lengths = np.diff(offsets)
        ids = np.full(len(data), -1, np.int32)
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        ids[offsets[:-1]] = vocab_ids

        # Pad to the next power of two above the length. Pieces in the vocabulary need no tree.
        widths = np.where(vocab_ids < 0, 1 << np.frexp(lengths)[1].astype(np.int64), 0)
        for width in np.unique(widths[widths > 0]).tolist():
            same_width_rows = np.flatnonzero(widths == width)
            for block in arrays.blocks(widths[same_width_rows], _LEAVES_PER_BATCH):
                rows = same_width_rows[block]
                valid_mask = np.arange(width) < lengths[rows, None]
                positions = arrays.concat_ranges(offsets[rows], lengths[rows])
                padded_ids = np.full(valid_mask.shape, -1)
                padded_ids[valid_mask] = self.byte_ids[data[positions]]
                self._merge(padded_ids)
                ids[positions] = padded_ids[valid_mask]
        return pa.LargeListArray.from_arrays(
            arrays.offsets(ids >= 0)[offsets], ids[ids >= 0]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 byte string as a list of token ids."""
        piece_counts = []

        def pretokenize(text: bytes) -> list[str]:
            pieces = self.split(text.decode(errors="replace"))
            piece_counts.append(len(pieces))
            return pieces

        pieces = pa.array(
            chain.from_iterable(map(pretokenize, texts.to_pylist())), pa.large_string()
        )
        dict_encoded = pieces.cast(pa.large_binary()).dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = ids.offsets.to_numpy()[arrays.offsets(piece_counts)]
        return pa.ListArray.from_arrays(offsets, ids.values)


def decode_ids(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes."""
    data, offsets = arrays.flatten_binary_array(tokens.take(ids.flatten()))
    counts = pc.list_value_length(ids).fill_null(0).to_numpy()
    return arrays.to_binary_array(data, offsets[arrays.offsets(counts)]).cast(
        pa.binary()
    )


class Tokenizer:
    """A BPE tokenizer with a broadcast vocabulary, whose size is independent of the corpus."""

    def __init__(
        self, spark: SparkSession, tokens: list[bytes], pattern: str = SPLIT_PATTERN
    ):
        if not {bytes([byte]) for byte in range(256)} <= set(tokens):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        limit_arrow_batch_size(spark)
        self._tokens = spark.sparkContext.broadcast(tokens)
        self._merges = spark.sparkContext.broadcast(build_merge_table(tokens))
        self._pattern = pattern

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add a ``token_ids`` column, encoding each text without truncation.

        Null and empty texts produce no ids. Special tokens are treated as ordinary text, and
        invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently, including duplicates.
        """
        tokens = self._tokens
        pattern = self._pattern
        merges = self._merges

        @arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(tokens.value, pattern, merges.value)
            for texts in batches:
                for block in arrays.text_blocks(texts, _BLOCK_BYTES):
                    yield encoder.encode(texts[block])
            arrays.release_memory()

        return docs.withColumn("token_ids", encode_udf(text_bytes()))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids. Returns bytes because a token sequence may end mid-character.

        Null arrays and null ids produce no bytes. An out-of-vocabulary id raises an error.
        """
        tokens = self._tokens

        @arrow_udf("binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = pa.array(tokens.value, pa.large_binary())
            for id_lists in batches:
                counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
                for block in arrays.blocks(counts, _BLOCK_BYTES // 8):
                    yield decode_ids(id_lists[block], vocabulary)
            arrays.release_memory()

        return decoded(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``token_ids``, their ``decoded`` bytes, and ``lossless``.

        ``lossless`` is true if the decoded bytes equal the original text. Rows are handled as in
        ``encode``, but both steps share one Python worker, whereas ``encode`` and ``decode`` use
        one each. All other columns pass through that worker, so drop unneeded ones first.
        """
        tokens = self._tokens
        pattern = self._pattern
        merges = self._merges
        new_fields = StructType.fromDDL(
            "token_ids array<int>, decoded binary, lossless boolean"
        )
        passthrough = pack_other_columns(docs, "text", *new_fields.names)
        input_df = docs.select(passthrough.alias("row"), text_bytes().alias("text"))
        schema = StructType([input_df.schema["row"], *new_fields])

        def encode_and_decode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = Encoder(tokens.value, pattern, merges.value)
            for batch in batches:
                for block in arrays.text_blocks(batch["text"], _BLOCK_BYTES):
                    row, texts = batch[block].columns
                    ids = encoder.encode(texts)
                    decoded = decode_ids(ids, encoder.tokens)
                    columns = [row, ids, decoded, pc.equal(decoded, texts)]
                    yield pa.record_batch(columns, schema.names)
            arrays.release_memory()

        return input_df.mapInArrow(encode_and_decode, schema).select(
            "row.*", *new_fields.names
        )
