"""Resolve author name variants from both book sources to one identity per author.

The name key normalises case, punctuation, accents, "Last, First" order, mojibake, Cyrillic and
Greek. A key can then be linked as a *variant* to one higher-ranked key by the first matching rule:

* ``same_book``: both are first authors of one edition or rare title, and the names are compatible;
* ``word_order``: it occurs in only one source and has the same tokens in a different order;
* ``initials``: it is abbreviated, and one full name dominates those that match all its initials;
* ``typo``: it is rare, occurs in only one source and is one edit from a much more frequent name.

Each variant has only one parent, so an ambiguous "J. Smith" cannot merge John and Jane Smith.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    isnull,
    least,
    length,
    lit,
    lower,
    max_by,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    unhex,
    upper,
    when,
)

from quietshelf.analysis.patterns import explode_authors, profile_authors
from quietshelf.functions import spelling
from quietshelf.functions.books import author_names, title_stem
from quietshelf.functions.control import evaluate_once
from quietshelf.functions.names import (
    sort_name_tokens,
    to_initials_form,
    is_abbreviated,
    is_latin,
    name_key,
    short_form,
    strip_generation_suffix,
)
from quietshelf.functions.text import reread_as_utf8
from quietshelf.matching.works import book_records
from quietshelf.operators.components import cluster_by_keys
from quietshelf.operators.joins import lookup, repartition_across_tasks
from quietshelf.operators.ranking import dedup_first
from quietshelf.operators.shaping import drop_null_keys, stack
from quietshelf.storage.scratch import materialize, short_lived_tables

# Two names on the same book may differ by one edit per this many letters, up to _MAX_EDITS.
# Unrelated books can share a title, so a title match is weaker evidence than an edition match.
_LETTERS_PER_EDIT = {"edition": 5, "title": 8}
_MAX_EDITS = 2

# A title with more distinct author names than this is too common to use for matching.
_RARE_TITLE_MAX_NAMES = 6

# Minimum share of matching records a full name needs to become an abbreviation's parent.
_DOMINANT_SHARE = 0.8

# Typo matching thresholds: minimum name length and minimum parent-to-typo frequency ratio.
_MIN_TYPO_LENGTH = 10
_TYPO_FREQUENCY_RATIO = 3


def _split_combined_names(credits: DataFrame, known_names: DataFrame) -> DataFrame:
    """Split a ``spelling`` such as "Ada Okoro, Ben Marsh" if every part is a ``known`` full name.

    Adds ``seat``, the place of each name within the original spelling.
    """
    parts = split("spelling", r"\s?(?:[,;&]|\band\b)\s*")
    candidates = credits.select("spelling", parts.alias("parts")).filter(
        (size("parts") > 1) & forall("parts", lambda part: part.contains(" "))
    )
    exploded = candidates.distinct().withColumn("part", explode("parts"))
    known_parts = lookup(
        exploded, known_names.select("spelling").distinct().toDF("part"), "part", "semi"
    )
    valid_splits = (
        known_parts.groupBy("spelling", "parts")
        .count()
        .filter(col("count") == size("parts"))
    )
    split_names = posexplode(coalesce("parts", array("spelling"))).alias(
        "seat", "spelling"
    )
    other_cols = credits.drop("spelling").columns
    return lookup(
        credits, materialize(valid_splits, "teams"), "spelling", "left"
    ).select(*other_cols, split_names)


def _extract_author_credits(
    raw_catalog: DataFrame, raw_community_books: DataFrame
) -> DataFrame:
    """Return one row per author per record, with ``books`` match keys on the first author only."""
    title_key = concat(lit("title "), title_stem(col("title")))
    raw_credits = (
        book_records(raw_catalog, raw_community_books)
        .select(
            "*", posexplode(author_names(col("authors"))).alias("position", "spelling")
        )
        .withColumn(
            "books", when(col("position") == 0, array_append("editions", title_key))
        )
    )
    raw_credits = materialize(
        raw_credits.select("source_name", "spelling", "books"), "listed-names"
    )
    credits = (
        _split_combined_names(raw_credits, raw_credits)
        .withColumn("books", when(col("seat") == 0, col("books")))
        .withColumn("name", evaluate_once(name_key(col("spelling"))))
    )
    return materialize(drop_null_keys(credits, "name"), "credits")


def _names(credits: DataFrame) -> DataFrame:
    """Return one row per name key, ranked by ``standing``. The higher-ranked name is the parent."""
    name = col("name")
    rank_key = struct(
        is_latin(name).alias("latin"),
        (~is_abbreviated(name)).alias("full"),
        count("*").alias("records"),
        count_if(col("source_name") == "catalog_books").alias("catalog_records"),
        name,
    )
    return materialize(credits.groupBy("name").agg(rank_key.alias("standing")), "names")


def _with_canonical_name(names: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Pair each name with ``lead``, the top-ranked name sharing its key, excluding self-matches."""
    canonical_names = names.groupBy(key).agg(
        F.max("standing").alias("lead"), count("*").alias("rivals"), *extra_aggs
    )
    pairs = lookup(names, canonical_names.filter(col("rivals") > 1), key)
    return pairs.withColumn("parent", col("lead.name")).filter(
        col("parent") != col("name")
    )


def _to_parent_candidates(pairs: DataFrame) -> DataFrame:
    return pairs.select("name", "parent", col("lead.records").alias("support"))


def _is_single_source() -> Column:
    return col("standing.catalog_records").isin(0, col("standing.records"))


def _is_misspelling(left: Column, right: Column, letters_per_edit: Column) -> Column:
    """Check if two names are within a length-scaled edit distance; a transposition is one edit."""
    allowed_edits = floor(spelling.longer_length(left, right) / letters_per_edit).cast(
        "int"
    )
    is_anagram = sort_array(split(left, "")) == sort_array(split(right, ""))
    max_distance = least(
        when(is_anagram, 2 * allowed_edits).otherwise(allowed_edits), lit(_MAX_EDITS)
    )
    return spelling.distance_within(left, right, max_distance) >= 0


def _match_same_book_variants(credits: DataFrame, names: DataFrame) -> DataFrame:
    books = drop_null_keys(
        credits.select("name", explode("books").alias("book")), "book"
    )
    name, parent = col("name"), col("parent")
    is_edition_key = ~col("book").startswith("title")
    is_reliable_key = is_edition_key | (col("rivals") <= _RARE_TITLE_MAX_NAMES)

    is_script_variant = is_edition_key & col("lead.latin") & ~col("standing.latin")
    initials = when(is_edition_key, short_form(name)).otherwise(to_initials_form(name))
    initials_match = initials.isin(short_form(parent), to_initials_form(parent))
    is_initials_variant = ~col("standing.full") & initials_match
    letters_per_edit = when(is_edition_key, _LETTERS_PER_EDIT["edition"]).otherwise(
        _LETTERS_PER_EDIT["title"]
    )
    is_typo = _is_misspelling(
        strip_generation_suffix(name), strip_generation_suffix(parent), letters_per_edit
    )
    return (
        _with_canonical_name(lookup(books.distinct(), names, "name"), "book")
        .filter(is_reliable_key & (is_script_variant | is_initials_variant | is_typo))
        .groupBy("name", "parent")
        .agg(count("*").alias("support"))
    )


def _match_reordered_variants(names: DataFrame) -> DataFrame:
    full_names = names.filter("standing.full").withColumn(
        "words", sort_name_tokens(col("name"))
    )
    return _to_parent_candidates(
        _with_canonical_name(full_names, "words").filter(_is_single_source())
    )


def _match_abbreviated_variants(names: DataFrame) -> DataFrame:
    name = col("name")
    is_full = col("standing.full")
    blocking_keys = array(to_initials_form(name), when(is_full, short_form(name)))
    keyed_names = names.withColumn(
        "short", explode(array_distinct(array_compact(blocking_keys)))
    )
    full_name_total = F.sum(when(is_full, col("standing.records"))).alias(
        "fitting_records"
    )
    is_dominant = col("lead.records") >= _DOMINANT_SHARE * col("fitting_records")
    return _to_parent_candidates(
        _with_canonical_name(keyed_names, "short", full_name_total).filter(
            ~is_full & is_dominant
        )
    )


def _match_typo_variants(names: DataFrame) -> DataFrame:
    # Each name explodes to two patterns per letter, so use a digest of the name to keep rows small.
    long_names = names.filter(
        col("standing.full") & (length("name") >= _MIN_TYPO_LENGTH)
    )
    long_names = long_names.withColumn("digest", unhex(md5("name")))
    patterns = repartition_across_tasks(long_names, "name").select(
        struct("standing.records", "digest").alias("own"),
        _is_single_source().alias("in_one_list"),
        spelling.one_edit_patterns(col("name")).alias("patterns"),
    )
    patterns = materialize(patterns, "patterns").withColumn(
        "pattern", explode("patterns")
    )
    name_count = count("*").alias("rivals")
    canonical_names = patterns.groupBy("pattern").agg(
        F.max("own").alias("lead"), name_count
    )
    typos = (
        lookup(
            patterns.filter("in_one_list"),
            canonical_names.filter(col("rivals") > 1),
            "pattern",
        )
        .filter(col("lead.records") >= _TYPO_FREQUENCY_RATIO * col("own.records"))
        .select("own.digest", col("lead.digest").alias("lead_digest"), "lead")
    )
    names_by_digest = long_names.select("digest", "name")
    parents = names_by_digest.toDF("lead_digest", "parent")
    return _to_parent_candidates(
        lookup(lookup(typos, names_by_digest, "digest"), parents, "lead_digest")
    )


def _select_best_parents(credits: DataFrame, names: DataFrame) -> DataFrame:
    variants_by_rule = {
        "same_book": _match_same_book_variants(credits, names),
        "word_order": _match_reordered_variants(names),
        "initials": _match_abbreviated_variants(names),
        "typo": _match_typo_variants(names),
    }
    candidates = stack(
        variants.withColumns({"match_rule": lit(rule), "precedence": lit(precedence)})
        for precedence, (rule, variants) in enumerate(variants_by_rule.items())
    )
    best_matches = dedup_first(
        candidates, ["name"], ["precedence", desc("support"), "parent"]
    )
    return best_matches.select("name", "parent", "match_rule")


def _resolve_identities(credits: DataFrame) -> DataFrame:
    names = _names(credits)
    linked_names = names.select("name").join(
        _select_best_parents(credits, names), "name", "left"
    )
    identities = cluster_by_keys(linked_names, array("name", "parent"))

    counts = credits.groupBy("name", "spelling").agg(count("*").alias("record_count"))
    spellings = lookup(counts, identities, "name")
    text = col("spelling")
    is_well_formed = (
        (text != upper(text)) & (text != lower(text)) & reread_as_utf8(text).isNull()
    )
    rank_key = struct(
        isnull("parent"), is_well_formed, "record_count", ~text.contains(","), text
    )
    authors = spellings.groupBy("cluster").agg(
        max_by(text, rank_key).alias("author"),
        count("*").alias("author_spellings"),
        F.sum("record_count").alias("author_records"),
    )
    return lookup(spellings, authors, "cluster").select(
        "spelling",
        "author",
        coalesce("match_rule", lit("same_name")).alias("match_rule"),
        "record_count",
        "author_spellings",
        "author_records",
    )


def resolve_authors(
    raw_catalog: DataFrame, raw_community_books: DataFrame
) -> DataFrame:
    """Return one row per ``spelling`` with its canonical ``author`` and the rule that matched it.

    ``author`` is the most frequent spelling of the canonical name, preferring mixed-case spellings
    without mojibake. ``match_rule`` is ``same_name`` for spellings of that name, and otherwise the
    rule that linked the variant to its parent.
    """
    with short_lived_tables(raw_catalog.sparkSession) as persist_result:
        return persist_result(
            _resolve_identities(
                _extract_author_credits(raw_catalog, raw_community_books)
            ),
            "identities",
        )


def resolved_author_profiles(master: DataFrame, identities: DataFrame) -> DataFrame:
    """Build author profiles, merging spellings using the output of ``resolve_authors``."""
    credits = explode_authors(master.drop("title")).withColumnRenamed(
        "author", "spelling"
    )
    credits = _split_combined_names(materialize(credits, "credits"), identities)
    joined = lookup(
        credits, identities.select("spelling", "author"), "spelling", "left"
    )
    resolved = joined.withColumn("author", coalesce("author", "spelling"))
    return profile_authors(resolved.dropDuplicates(["book_key", "author"]))
