"""Reject documents whose statistics are unusual for their language and source.

Two plain rules come first. The documents that pass them are described by a vector of transformed
statistics, and those far from the robust centre of their cohort are outliers. Only native
expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    rint,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from quietshelf.functions.control import let
from quietshelf.llm import covariance
from quietshelf.llm.frames import working_tables
from quietshelf.operators.joins import lookup
from quietshelf.storage.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WORDS = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_shouted",
    "n_stutters",
)
_RESULT_COLUMNS = ("base_failed", "distance", "kept")


@dataclass(frozen=True)
class QualityRule:
    """The limits of the plain rules, and how outliers are told.

    ``coverage`` is the share of a normal cohort that would be kept. Sources with fewer than
    ``min_cohort`` different documents in a language are judged together, and such pools that are
    still too small are joined across languages.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    coverage: float = 0.9999
    min_cohort: int = 50


def _count_repeat_words(words: Column) -> Column:
    """How many words lie in a window that the text has more than once."""

    def window(start: Column) -> Column:
        return concat_ws(" ", *(words[start + k] for k in range(REPEAT_WORDS)))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before, after = (get(ordered, place + step)["window"] for step in (-1, 1))
            return (entry["window"] == before) | (entry["window"] == after)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, k: F.least(get(starts, k + 1) - start, lit(REPEAT_WORDS)),
        )
        return aggregate(gaps, lit(0), lambda total, gap: total + gap)

    def count(windows: Column) -> Column:
        placed = transform(
            windows,
            lambda text, start: struct(text.alias("window"), start.alias("start")),
        )
        all_differ = size(array_distinct(windows)) == size(windows)
        return when(all_differ, 0).otherwise(
            let(let(sort_array(placed), repeated_starts), covered)
        )

    windows = transform(sequence(lit(0), size(words) - REPEAT_WORDS), window)
    return when(size(words) > REPEAT_WORDS, let(windows, count)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """A struct of the ``COUNTS`` of a whole text; all are 0 for null.

    ``word_chars`` counts the characters in words, ``n_dup_lines`` the lines with a word that equal
    an earlier one, ``n_shouted`` the runs of capitals, and ``n_stutters`` the words that equal the
    one before.
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def counts(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL)),
            let(lines, lambda found: size(found) - size(array_distinct(found))),
            _count_repeat_words(words),
            regexp_count(text, lit(r"\p{Lu}{2,}")),
            size(F.filter(words, lambda word, place: word == get(words, place - 1))),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    return let(regexp_extract_all(text, lit(WORD), 0), counts)


def _outlier_features() -> list[tuple[Column, float]]:
    """The transformed statistics, each with the spread below which differences mean nothing.

    Square roots steady the variance of small shares.
    """
    words, chars = (greatest(col(name), lit(1)) for name in ("n_words", "word_chars"))
    return [
        (log(chars / words), 0.08),
        (sqrt(col("n_symbols") / chars), 0.04),
        (sqrt(col("n_shouted") / words), 0.09),
        (sqrt(col("n_stutters") / words), 0.05),
        (sqrt(col("n_repeat_words") / words), 0.2),
    ]


def _assign_cohorts(points: DataFrame, least: int) -> DataFrame:
    """The ``cohort`` in which each ``origin``, a language and source, is judged."""
    origins = points.groupBy("origin", "language").count()
    small = origins.filter(col("count") < least)
    pools = small.groupBy("language").agg(F.sum("count").alias("pool"))
    cohort = (
        when(col("count") >= least, col("origin"))
        .when(col("pool") >= least, col("language"))
        .otherwise(0)
    )
    return lookup(origins, pools, "language", "left").select(
        "origin", cohort.alias("cohort")
    )


def evaluate_quality(docs: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """Each row without its text, with its ``COUNTS`` and the verdict on it.

    ``base_failed`` says that it is too short or too repetitive. Otherwise ``distance`` is its
    robust Mahalanobis distance, and it is ``kept`` unless that exceeds the chi-square limit.

    Null and empty texts have no words and fail; long ones are counted in full. A null ``lang`` or
    ``source`` is a value like any other. A value exactly at a limit passes. Repeated rows get the
    same verdict, and copies count once in the estimates, so that they cannot become the norm.
    """
    values, floors = zip(*_outlier_features())
    # On a grid the sums of moments are exact, and so do not depend on the order of the rows.
    point = array(*(rint(value * 1024) / 1024 for value in values)).alias("point")
    repetitive = 100 * col("n_repeat_words") > rule.max_repeat_percent * col("n_words")
    failed = ((col("n_words") < rule.min_words) | repetitive).alias("base_failed")
    measured = docs.drop(*COUNT_COLUMNS, *_RESULT_COLUMNS).select(
        struct("*").dropFields("text").alias("row"),
        xxhash64(isnull("lang"), "lang").alias("language"),
        xxhash64(isnull("lang"), "lang", isnull("source"), "source").alias("origin"),
        xxhash64("text").alias("version"),
        inline(array(text_statistics(col("text")))),
    )

    with working_tables(docs.sparkSession) as keep:
        measured = materialize(measured.select("*", failed, point), "statistics")
        passed = measured.filter(~col("base_failed")).drop("row").distinct()
        passed = materialize(passed.select("origin", "language", "point"), "points")
        cohorts = materialize(_assign_cohorts(passed, rule.min_cohort), "cohorts")
        points = materialize(
            lookup(passed, cohorts, "origin").select("cohort", "point"), "points"
        )
        estimates = lookup(
            cohorts, covariance.fit_robust_covariance(points, floors), "cohort"
        )

        squared = when(~col("base_failed"), covariance.squared_distance(len(floors)))
        limit = covariance.chi_square_quantile(rule.coverage, len(floors)) ** 0.5
        judged = (
            lookup(measured, materialize(estimates, "norms"), "origin", "left")
            .withColumn("distance", sqrt(squared))
            .withColumn("kept", coalesce(col("distance") <= limit, lit(False)))
        )
        return keep(
            judged.select("row.*", *COUNT_COLUMNS, *_RESULT_COLUMNS), "verdicts"
        )
