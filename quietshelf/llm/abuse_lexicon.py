"""The abuse grammar's lexicon, and functions to learn abusive terms from labeled examples.

An entry is either a whole word or a stem followed by ``*``, which matches any suffix.
"""

import re
from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    least,
    lit,
    log,
    xxhash64,
)

from quietshelf.llm.arrays import rowwise_arrow_udf
from quietshelf.storage.scratch import materialize

# Function words by role, in English, German, French and Spanish.
ROLES = {
    "target": """you your you're yourself him her them he she they he's she's they're
        du dich dir euch tu toi vous tú usted ustedes""",
    "negation": """not no never isn't aren't wasn't weren't don't won't wouldn't
        nicht kein keine nie pas jamais nunca""",
    "intent": "will i'll we'll gonna going shall werde werden vais allons voy vamos",
    "harm": """kill murder stab shoot strangle hurt punch
        töten umbringen erschießen tuer frapper matar golpear""",
    "saying": """said says wrote writes called told shouted claimed reported quoted
        sagte schrieb nannte disait écrit dijo escribió llamó""",
    "filler": """a an the is are am was were be to of such so very really just total all
        bist ist seid ein eine es êtes est un une eres una""",
}

# Seed weights for abusive words. Words with lower weights also have harmless uses.
INSULTS = {
    **dict.fromkeys(
        "idiot idiots idiota moron morons imbecile imbécile imbécil".split(), 4.0
    ),
    **dict.fromkeys(
        "scum scumbag cretin crétin dimwit dummkopf trottel abruti".split(), 4.0
    ),
    **dict.fromkeys(
        "stupid dumb loser losers jerk pathetic worthless estúpido".split(), 2.0
    ),
    **dict.fromkeys("trash garbage clown pig disgusting ugly".split(), 1.0),
}

TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|\"")

_QUOTE_REPLACEMENTS = {"’": "'", "“": '"', "”": '"', "„": '"', "«": '"', "»": '"'}
_STEM_LENGTHS = range(3, 13)

# An entry is learned only if it is this many times more frequent in toxic texts, with a
# log-likelihood ratio unlikely to occur by chance even among a million entries.
_MIN_RATIO = 10
_MIN_SIGNIFICANCE = 12
_MAX_WEIGHT = 8.0

# A toxic text counts as covered once this many of its words match the lexicon.
_WORDS_TO_EXPLAIN = 3


def normalize_text(text: bytes) -> str:
    """Decode and lowercase text, and normalize quotation marks to ASCII."""
    normalized = text.decode(errors="replace").lower()
    for quote, replacement in _QUOTE_REPLACEMENTS.items():
        normalized = normalized.replace(quote, replacement)
    return normalized


def entries_for(word: str) -> list[str]:
    """Return the candidate entries for a word: the word itself and its wildcard stems."""
    return [
        word,
        *(f"{word[:length]}*" for length in _STEM_LENGTHS if length < len(word)),
    ]


def _distinct_words(text: bytes) -> list[str]:
    return sorted(set(TOKEN.findall(normalize_text(text))) - {'"'})


def _select_significant_entries(entries_df: DataFrame, toxic_prior: float) -> DataFrame:
    """Return entries that are significantly more frequent in toxic texts, weighted by log ratio."""
    toxic = F.sum("toxic")
    clean = F.sum("clean") + 0.5
    toxic_lift = toxic / toxic_prior / (toxic + clean)
    clean_lift = clean / (1 - toxic_prior) / (toxic + clean)
    is_significant = (
        toxic * log(toxic_lift) + clean * log(clean_lift) >= _MIN_SIGNIFICANCE
    )
    scored_df = entries_df.groupBy("entry").agg(
        F.round(least(log(toxic_lift / clean_lift), lit(_MAX_WEIGHT)), 1).alias(
            "weight"
        ),
        (is_significant & (toxic_lift >= _MIN_RATIO * clean_lift)).alias("telling"),
    )
    return scored_df.filter("telling").drop("telling")


def _greedy_set_cover(
    weights: dict[str, float], examples_by_word: dict[str, list[int]]
) -> dict[str, float]:
    """Return the ``INSULTS`` entries plus others chosen greedily to cover the toxic examples."""
    words_by_entry = defaultdict(set)
    covered_words = set()
    coverage = Counter()
    for word in examples_by_word:
        for entry in weights.keys() & entries_for(word):
            words_by_entry[entry].add(word)

    def count_new_matches(entry: str) -> Counter:
        return Counter(
            example
            for word in words_by_entry[entry] - covered_words
            for example in examples_by_word[word]
        )

    def marginal_gain(entry: str) -> float:
        increments = (
            min(n, _WORDS_TO_EXPLAIN - coverage[example])
            for example, n in count_new_matches(entry).items()
        )
        increments = [count for count in increments if count > 0]
        return weights[entry] * sum(increments) if len(increments) > 1 else 0.0

    def select_entry(entry: str) -> float:
        coverage.update(count_new_matches(entry))
        covered_words.update(words_by_entry[entry])
        return weights[entry]

    lexicon, gains = {entry: select_entry(entry) for entry in INSULTS}, weights
    while gains := {entry: gain for entry in gains if (gain := marginal_gain(entry))}:
        best_entry = max(
            gains,
            key=lambda entry: (
                gains[entry],
                len(words_by_entry[entry]),
                len(entry),
                entry,
            ),
        )
        lexicon[best_entry] = select_entry(best_entry)
    return lexicon


def learn_insults(examples_df: DataFrame) -> dict[str, float]:
    """Return ``INSULTS`` reweighted and extended using a bounded set of labeled examples.

    Entries are added only for words in texts that are not yet covered, so a toxic text with many
    near-duplicates does not cause all of its words to be learned as abusive.
    """
    word_col = explode(
        rowwise_arrow_udf(_distinct_words, "array<string>")("text")
    ).alias("word")
    words_df = materialize(
        examples_df.select("label", xxhash64("text").alias("example"), word_col), "uses"
    )
    count_exprs = count_if(col("label") == 0).alias("clean"), F.sum("label").alias(
        "toxic"
    )
    clean_count, toxic_count = words_df.agg(*count_exprs).first()
    if not clean_count or not toxic_count:
        return dict(INSULTS)

    entry_col = explode(rowwise_arrow_udf(entries_for, "array<string>")("word"))
    entries_df = (
        words_df.groupBy("word").agg(*count_exprs).withColumn("entry", entry_col)
    )
    weights = INSULTS | dict(
        _select_significant_entries(
            entries_df, toxic_count / (toxic_count + clean_count)
        ).collect()
    )

    is_candidate = rowwise_arrow_udf(
        lambda word: not weights.keys().isdisjoint(entries_for(word)), "boolean"
    )
    candidates_df = words_df.filter("label = 1").filter(is_candidate("word"))
    return _greedy_set_cover(
        weights,
        dict(candidates_df.groupBy("word").agg(collect_list("example")).collect()),
    )
