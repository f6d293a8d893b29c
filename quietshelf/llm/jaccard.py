"""Exact Jaccard similarity join on word shingles, using the size-aware heavy-light algorithm.

With shingles sorted by ascending frequency, two similar sets share at least two prefix shingles
(Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). The overlap join is split by size
(Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees", 2018): light sets
enumerate their two-element subsets and join on them, while heavy sets scan the posting lists of
their shingles. The size boundary is chosen to minimize estimated cost. Every candidate pair is
verified against the full sets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    nvl2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quietshelf.llm import shingles
from quietshelf.llm.frames import limit_arrow_batch_size, text_bytes, working_tables
from quietshelf.operators.components import connected_components
from quietshelf.operators.joins import broadcast_if_small, lookup, tiled_join
from quietshelf.operators.ranking import dedup_first
from quietshelf.storage.scratch import materialize

# Minimum number of shingles two prefixes must share; also the size of the enumerated subsets.
_PREFIX_OVERLAP = 2

# Estimated cost of one subset relative to scanning one posting. A subset is a row that is shuffled
# several times, the last time with a sketch, whereas scanning a posting takes a few bit operations.
_SUBSET_COST = 200


@dataclass(frozen=True)
class SimilarityRule:
    """Texts match if their ``words``-word shingle sets reach ``percent`` Jaccard similarity."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must lie in 51 to 100"
            )

    def spare(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that a matching set can be missing."""
        return floor(size * (100 - self.percent) / 100)


class SimilarityJoinResult(NamedTuple):
    """Similarity join output, with identical sets grouped rather than expanded into pairs."""

    members: DataFrame
    """``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with the same shingle set."""
    pairs: DataFrame
    """Matching set ids ``one`` < ``other``, with the sizes ``n_common`` and ``n_union``."""


def _assign_set_ids(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    summary = shingles.summary(col("text"), rule.words).alias("summary")
    summaries = materialize(texts.select("doc_id", "version", summary), "summaries")
    min_version = F.min(struct("version", "summary")).alias("chosen")
    summaries = summaries.groupBy("doc_id").agg(min_version)
    summaries = summaries.select("doc_id", "chosen.version", "chosen.summary.*")
    min_ids = (
        summaries.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    set_id = coalesce("first", "doc_id").alias("set_id")
    return lookup(summaries, min_ids, "digest", "left").select(
        "doc_id", "version", "n_shingles", set_id
    )


def _filter_candidate_sets(
    texts: DataFrame, members: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the distinct shingle sets, pruning those with too many unshared shingles to match."""
    total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    with_counts = members.filter("doc_id = set_id AND n_shingles > 0").join(
        shingles.count_unshared(
            texts.select("doc_id", "text"), rule.words, total_shingles
        ),
        "doc_id",
        "left",
    )
    candidates = with_counts.filter(
        coalesce("unshared", lit(0)) <= rule.spare(col("n_shingles"))
    )
    candidate_keys = broadcast_if_small(
        materialize(candidates.select("doc_id", "version"), "linkable")
    )
    candidate_texts = texts.join(
        candidate_keys, ["doc_id", "version"], "semi"
    ).dropDuplicates(["doc_id", "version"])
    content = shingles.content(col("text"), rule.words).alias("content")
    sets = candidate_texts.select(col("doc_id").alias("id"), content).select(
        "id", "content.*"
    )
    return materialize(sets, "sets")


def _build_prefixes(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Build each set's prefix of rarest shingles, with its posting scan cost and rarity score."""
    exploded = sets.select(
        "id",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    counts = exploded.groupBy("shingle").count().filter("count > 1")
    rarest_first = sort_array(collect_list(struct("count", "shingle"))).alias("shared")
    ordered = (
        lookup(exploded, counts, "shingle").groupBy("id", "size").agg(rarest_first)
    )

    # Shingles unique to one set sort first and can never produce a match.
    unshared = col("size") - F.size("shared")
    length = rule.spare(col("size")) + _PREFIX_OVERLAP - unshared
    prefixes = ordered.filter(length >= _PREFIX_OVERLAP).select(
        "id",
        "size",
        unshared.alias("unshared"),
        F.slice("shared", 1, length).alias("prefix"),
    )
    frequencies = col("prefix.count")
    with_stats = prefixes.select(
        "id",
        "size",
        "unshared",
        col("prefix.shingle").alias("prefix"),
        aggregate(frequencies, lit(0).cast("long"), lambda acc, n: acc + n).alias(
            "scanned"
        ),
        aggregate(frequencies, col("unshared") / 1, lambda acc, n: acc + 1 / n).alias(
            "rarity"
        ),
    )
    return materialize(with_stats.join(sets.select("id", "sketch"), "id"), "prefixes")


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the power-of-two prefix size up to which enumeration is cheaper than scanning."""
    size = F.size("prefix").cast("long")
    saving = col("scanned") - _SUBSET_COST * size * (size - 1) / 2
    buckets = prefixes.groupBy(ceil(log2(size))).agg(F.sum(saving)).collect()
    best_exponent = 0
    total_saving = 0.0
    max_saving = 0.0
    for exponent, bucket_saving in sorted(buckets):
        total_saving += bucket_saving
        if total_saving > max_saving:
            best_exponent, max_saving = exponent, total_saving
    return 1 << best_exponent


def _build_postings(prefixes: DataFrame, boundary: int) -> DataFrame:
    """Build an inverted index of all sets by prefix shingle, and of light sets also by subset.

    ``evidence`` is the overlap a match on that key proves: the full required overlap for a subset,
    and 1 for a shingle scanned by a heavy set. Light sets have shingle postings only so that heavy
    sets can find them. ``place`` is the position of the posting's last shingle in the prefix.
    """
    prefix = col("prefix")
    is_light = F.size("prefix") <= boundary

    def make_posting(key: Column, pos: Column, evidence: Column) -> Column:
        return struct(key.alias("key"), pos.alias("place"), evidence.alias("evidence"))

    def make_subset_postings(shingle: Column, pos: Column) -> Column:
        return transform(
            F.slice(prefix, pos + 2, F.size(prefix)),
            lambda other, offset: make_posting(
                xxhash64(shingle, other), pos + offset + 1, lit(_PREFIX_OVERLAP)
            ),
        )

    shingle_postings = transform(
        prefix, lambda key, pos: make_posting(key, pos, (~is_light).cast("int"))
    )
    subset_postings = flatten(transform(prefix, make_subset_postings))
    postings = when(is_light, concat(shingle_postings, subset_postings)).otherwise(
        shingle_postings
    )
    return prefixes.select("*", inline(postings)).drop("prefix")


def filter_candidate_postings(
    prefixes: DataFrame, boundary: int, rule: SimilarityRule
) -> DataFrame:
    """Return the postings that could match sets with different ``label`` values.

    Applies a positional filter. Only a pair's first two common shingles matter, and the later one
    occurs in its set, the lower the maximum overlap and the smaller a matching set must be. A
    posting is pruned if its list has no set that small, which removes the distant members of a
    large cluster. ``outside`` flags sets whose label differs from the list's lowest-rarity set.
    """
    postings = _build_postings(prefixes.drop("sketch"), boundary)
    key_stats = postings.groupBy("key").agg(
        min_by("label", "rarity").alias("usual"),
        F.min("size").alias("smallest"),
        ((F.min("label") < F.max("label")) & (F.max("evidence") > 0)).alias("open"),
    )
    max_overlap = col("size") - col("unshared") - col("place") + _PREFIX_OVERLAP - 1
    max_size = floor(max_overlap * (100 + rule.percent) / rule.percent) - col("size")
    postings = postings.select(
        "key", "id", "label", "evidence", max_size.alias("largest_partner")
    )
    return (
        lookup(postings, key_stats.filter("open"), "key")
        .filter("largest_partner >= smallest")
        .select(
            "key", "id", "evidence", (col("label") != col("usual")).alias("outside")
        )
    )


def _passes_candidate_filters(
    one: Column, other: Column, rule: SimilarityRule
) -> Column:
    """Apply lossless size and sketch filters; both are lower bounds on the symmetric difference."""
    hamming_distance = reduce(
        add,
        (
            bit_count(one["sketch"][word].bitwiseXOR(other["sketch"][word]))
            for word in range(shingles.SKETCH_WORDS)
        ),
    )
    max_diff = (
        (100 - rule.percent) * (one["size"] + other["size"]) / (100 + rule.percent)
    )
    return (F.abs(one["size"] - other["size"]) <= max_diff) & (
        hamming_distance <= max_diff
    )


def _find_candidate_pairs(
    prefixes: DataFrame, boundary: int, rule: SimilarityRule
) -> DataFrame:
    """Return set pairs with different ``label`` that pass the overlap join and candidate filters.

    Each posting list is probed only by sets whose label differs from its lowest-rarity member's,
    which avoids a self-join of any large cluster already known to be connected.
    """
    postings = materialize(filter_candidate_postings(prefixes, boundary, rule), "lists")
    postings = postings.join(prefixes.drop("prefix"), "id")
    posting = struct("id", "label", "outside", "evidence", "size", "sketch")
    joined = tiled_join(
        postings.filter("outside").select("key", posting.alias("one")),
        postings.select("key", posting.alias("other")),
        ["key"],
    )

    left, right = col("one"), col("other")
    evidence = greatest(left["evidence"], right["evidence"])
    is_canonical = ~right["outside"] | (left["label"] < right["label"])
    return (
        joined.filter(
            is_canonical & (evidence > 0) & _passes_candidate_filters(left, right, rule)
        )
        .groupBy(
            least(left["id"], right["id"]).alias("one"),
            greatest(left["id"], right["id"]).alias("other"),
        )
        .agg(F.sum(evidence).alias("overlap"))
        .filter(col("overlap") >= _PREFIX_OVERLAP)
    )


def _verified(pairs: DataFrame, sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    for side in ("one", "other"):
        pairs = lookup(
            pairs, sets.select("id", "shingles").toDF(side, f"{side}_set"), side
        )
    n_common = F.size(array_intersect("one_set", "other_set")).cast("long")
    n_union = F.size("one_set") + F.size("other_set") - col("n_common")
    with_sizes = pairs.withColumn("n_common", n_common).withColumn("n_union", n_union)
    materialized = materialize(
        with_sizes.select("one", "other", "n_common", "n_union"), "verified"
    )
    return materialized.filter(100 * col("n_common") >= rule.percent * col("n_union"))


def _find_hub_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each set with the lowest-rarity set sharing a prefix shingle, often its original."""
    hub = struct("rarity", "id").alias("hub")
    postings = prefixes.select("id", hub, explode("prefix").alias("key"))
    hubs = postings.groupBy("key").agg(F.min("hub").alias("hub"))
    best_hubs = (
        lookup(postings.drop("hub"), hubs, "key").groupBy("id").agg(F.min("hub")["id"])
    )
    return best_hubs.toDF("one", "other").filter("one != other")


def _prepare_join_inputs(
    docs: DataFrame,
    rule: SimilarityRule,
    persist: Callable[[DataFrame, str], DataFrame],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        xxhash64(text_bytes()).alias("version"),
        text_bytes().alias("text"),
    )
    members = persist(_assign_set_ids(texts, rule), "members")
    sets = _filter_candidate_sets(texts, members, rule)
    return members.drop("version"), sets, _build_prefixes(sets, rule)


def find_similar_pairs(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    boundary: int | None = None,
) -> SimilarityJoinResult:
    """Return all matching pairs of distinct shingle sets, and the document-to-set mapping.

    Edge cases are handled as in ``find_near_duplicate_groups``; rows with a null id are dropped.
    """
    with working_tables(docs.sparkSession) as persist:
        members, sets, prefixes = _prepare_join_inputs(docs, rule, persist)
        labelled = prefixes.withColumn("label", col("id"))
        candidates = _find_candidate_pairs(
            labelled, boundary or choose_size_boundary(prefixes), rule
        )
        return SimilarityJoinResult(
            members, persist(_verified(candidates, sets, rule), "pairs")
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    boundary: int | None = None,
) -> DataFrame:
    """Return one row per ``doc_id``, with ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component. Pairs within an
    already connected cluster are skipped to avoid quadratic work. ``boundary`` overrides
    ``choose_size_boundary`` and affects only performance.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text shorter than a
    shingle yields one shingle, long texts are not truncated, and null or blank texts match nothing.
    The threshold is inclusive. Rows with the same id count as one document, using the text with
    the smallest hash if they differ. Rows with a null id and any extra columns are ignored.
    """
    with working_tables(docs.sparkSession) as persist:
        members, sets, prefixes = _prepare_join_inputs(docs, rule, materialize)
        hub_edges = _verified(_find_hub_pairs(prefixes), sets, rule).select(
            "one", "other"
        )
        labelled = prefixes.join(hub_edges.toDF("id", "hub"), "id", "left")
        labelled = materialize(
            labelled.withColumn("label", coalesce("hub", "id")), "labelled"
        )
        # Sets assigned to a hub rarely scan, but would still pay for subset enumeration.
        adjusted_costs = labelled.withColumn("scanned", nvl2("hub", lit(0), "scanned"))
        candidates = _find_candidate_pairs(
            labelled, boundary or choose_size_boundary(adjusted_costs), rule
        )
        edges = hub_edges.unionByName(
            _verified(candidates, sets, rule).select("one", "other")
        )

        components = connected_components(edges).toDF("set_id", "leader")
        min_ids = components.groupBy("leader").agg(F.min("set_id").alias("smallest"))
        groups = lookup(
            members, lookup(components, min_ids, "leader"), "set_id", "left"
        )
        component_id = coalesce("smallest", "set_id").alias("component_id")
        return persist(
            groups.select("doc_id", "n_shingles", component_id), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one row per near-duplicate group (the smallest id), plus all rows with a null id."""
    with working_tables(docs.sparkSession) as persist:
        ids_to_drop = (
            find_near_duplicate_groups(docs, rule)
            .filter("doc_id > component_id")
            .select("doc_id")
        )
        ids_to_drop = broadcast_if_small(persist(ids_to_drop, "later-copies"))
        counts = (
            docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
        )
        duplicate_ids = broadcast_if_small(
            persist(counts.select("doc_id"), "repeated-ids")
        )

    # Only rows with duplicate ids need their text shuffled for deduplication.
    retained = docs.select("doc_id", struct("*").alias("row")).join(
        ids_to_drop, "doc_id", "anti"
    )
    if not duplicate_ids.isEmpty():
        text_hash = xxhash64(text_bytes("row.text"))
        deduped = dedup_first(
            lookup(retained, duplicate_ids, "doc_id", "semi"), ["doc_id"], [text_hash]
        )
        retained = lookup(retained, duplicate_ids, "doc_id", "anti").unionByName(
            deduped
        )
    return retained.select("row.*")
