"""Find popular favorites whose fans overlap with a hidden gem's, for cross-promotion.

A reader who is a fan of G gems and F favorites generates G x F pairs. Two exact optimizations,
applied uniformly to all readers, limit the join explosion caused by highly active readers:

* Bitmask grouping: readers who like mostly the same books are grouped into a ``panel``. A book's
  fans in a panel are encoded as a bitmask, so each book pair is generated once per panel. Every
  other reader forms a single-reader panel.
* Candidate pruning: a pair becomes a candidate through the least active panel both books share.
  Among favorites with identical fans in that panel and all more active ones, only those with the
  fewest total fans can reach the top k this way: each shares at least as many fans with the gem
  and has a smaller union. The others generate no candidates in that panel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    log,
    shiftleft,
    when,
    xxhash64,
)

from quietshelf import rules
from quietshelf.functions.scores import is_hidden_gem
from quietshelf.operators.joins import lookup, salted_lookup, tiled_join
from quietshelf.operators.ranking import running_total, top_k_per_group
from quietshelf.operators.shaping import drop_null_keys
from quietshelf.storage.scratch import materialize, short_lived_tables

_MASK_WORDS = 4
_PANEL_SIZE = 64 * _MASK_WORDS

_PAIR_KEYS = ["gem_isbn", "favorite_isbn"]
_PAIR_COUNT_EXPR = "double(count_if(is_gem)) * count_if(NOT is_gem) AS pairs"
_SHARED_FANS_EXPR = " + ".join(
    f"bit_count(gem_mask[{word}] & favorite_mask[{word}])"
    for word in range(_MASK_WORDS)
)


def _fans(master: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return distinct (fan, book) pairs for gems and favorites, with an ``is_gem`` flag."""
    books = master.filter(
        is_hidden_gem() | (col("book_category") == rules.POPULAR_FAVORITE)
    )
    books = materialize(books.select("isbn", is_hidden_gem().alias("is_gem")), "books")
    likes = (
        drop_null_keys(ratings, "user_id")
        .filter(col("book_rating") >= rules.FAN_RATING)
        .select("user_id", col("isbn_clean").alias("isbn"))
        .distinct()
    )
    return materialize(salted_lookup(likes, books, "isbn"), "fans")


def _assign_bit_positions(fans: DataFrame) -> DataFrame:
    """Assign a ``panel`` and bit position (``seat``) to each reader who generates any pairs.

    More active readers get lower panel IDs.
    """
    readers = fans.groupBy("user_id").agg(expr(_PAIR_COUNT_EXPR)).filter("pairs > 0")
    readers = materialize(readers, "readers")
    max_pairs = readers.agg(F.max("pairs")).first()[0] or 1.0
    level = floor(log(4.0, max_pairs / col("pairs")))
    numbered = running_total(
        readers.withColumn("level", level), "level", "user_id", lit(1), "n"
    )
    index = shiftleft("level", 56) + col("n") - 1
    buckets = numbered.select("user_id", "pairs", index - index % _PANEL_SIZE, index)
    buckets = materialize(
        buckets.toDF("user_id", "pairs", "bench", "number"), "benches"
    )

    # Merge a bucket (`bench`) of similarly active readers into a panel if that yields fewer pairs.
    bucket_books = (
        lookup(fans, buckets, "user_id").select("bench", "isbn", "is_gem").distinct()
    )
    merged = bucket_books.groupBy("bench").agg(expr(_PAIR_COUNT_EXPR))
    unmerged = buckets.groupBy("bench").agg(F.sum("pairs").alias("pairs_apart"))
    merge_flags = merged.join(unmerged, "bench").selectExpr(
        "bench", "pairs < pairs_apart AS pays"
    )
    panel = when(col("pays"), col("bench")).otherwise(col("number"))
    bit_position = (col("number") - panel).cast("int").alias("seat")
    return buckets.join(merge_flags, "bench").select(
        "user_id", panel.alias("panel"), bit_position
    )


def _build_fan_bitmasks(fans: DataFrame, fan_counts: DataFrame, k: int) -> DataFrame:
    """Build a fan ``mask`` per book and ``panel``; ``proposes`` flags candidate favorites."""
    words = (
        f"bit_or(if(seat DIV 64 = {n}, shiftleft(1L, seat), 0))"
        for n in range(_MASK_WORDS)
    )
    grouped = lookup(fans, _assign_bit_positions(fans), "user_id").groupBy(
        "isbn", "is_gem", "panel"
    )
    masks = materialize(grouped.agg(array(*map(expr, words)).alias("mask")), "masks")

    # Favorites with identical fans up to and including a panel have the same cumulative hash sum.
    mask_hash = xxhash64("panel", "mask").cast("decimal(38)")
    favorites = running_total(
        masks.filter("NOT is_gem"), "isbn", "panel", mask_hash, "so_far"
    )
    candidates = top_k_per_group(
        lookup(favorites, fan_counts, "isbn"),
        ["panel", "so_far"],
        ["fans", "isbn"],
        k,
        "place",
    )
    ranked = masks.join(
        candidates.select("isbn", "panel", "place"), ["isbn", "panel"], "left"
    )
    return materialize(ranked.withColumn("proposes", isnotnull("place")), "masks")


def _count_shared_fans(masks: DataFrame) -> DataFrame:
    """Return each gem's top-k candidate pairs with their exact ``shared_fans`` counts."""

    def select_masks(prefix: str, condition: str) -> DataFrame:
        filtered = masks.filter(condition).select("panel", "isbn", "mask")
        return filtered.toDF("panel", f"{prefix}_isbn", f"{prefix}_mask")

    gems = select_masks("gem", "is_gem")
    shared_fans = expr(f"sum({_SHARED_FANS_EXPR}) AS shared_fans")
    candidates = (
        tiled_join(gems, select_masks("favorite", "proposes"), ["panel"])
        .groupBy(_PAIR_KEYS)
        .agg(shared_fans)
    )
    candidates = materialize(candidates, "proposed-pairs")
    pruned = select_masks("favorite", "NOT is_gem AND NOT proposes")
    pruned_matches = lookup(
        lookup(candidates, pruned, "favorite_isbn"), gems, ["gem_isbn", "panel"]
    )
    partial_counts = candidates.unionByName(
        pruned_matches.groupBy(_PAIR_KEYS).agg(shared_fans)
    )
    return partial_counts.groupBy(_PAIR_KEYS).agg(
        F.sum("shared_fans").alias("shared_fans")
    )


def find_similar_favorites(
    master: DataFrame, ratings: DataFrame, k: int = 3, min_shared: int = 2
) -> DataFrame:
    """Return the top ``k`` popular favorites for each hidden gem, ranked by fan overlap.

    ``overlap`` is the Jaccard similarity of the two books' fan sets.
    """
    with short_lived_tables(master.sparkSession) as persist_result:
        fans = _fans(master, ratings)
        fan_counts = materialize(
            fans.groupBy("isbn").agg(count("*").alias("fans")), "fan-counts"
        )
        pairs = _count_shared_fans(_build_fan_bitmasks(fans, fan_counts, k)).filter(
            col("shared_fans") >= min_shared
        )
        for side in ("favorite", "gem"):
            pairs = lookup(
                pairs, fan_counts.toDF(f"{side}_isbn", f"{side}_fans"), f"{side}_isbn"
            )

        union_size = col("gem_fans") + col("favorite_fans") - col("shared_fans")
        scored = pairs.withColumn("overlap", col("shared_fans") / union_size)
        order = [desc("overlap"), "favorite_isbn"]
        top_matches = top_k_per_group(
            scored, ["gem_isbn"], order, k, "companion_rank"
        ).select(
            "gem_isbn", "companion_rank", "favorite_isbn", "shared_fans", "overlap"
        )
        return persist_result(top_matches, "companions")
