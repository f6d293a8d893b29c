"""Score documents for toxicity by the clauses that a weighted finite-state grammar matches.

"You are an idiot" weighs more than the bare word, "you are not an idiot" nothing, and a quoted
insult little. The grammar is fixed; labels teach it abusive words and turn weight into probability.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    exp,
    lit,
    log1p,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_type

from quietshelf.functions.control import let
from quietshelf.llm import abuse_grammar
from quietshelf.llm.abuse_grammar import Token
from quietshelf.llm.abuse_lexicon import (
    INSULTS,
    ROLES,
    TOKEN,
    entries_for,
    normalize_text,
    learn_insults,
)
from quietshelf.llm.examples import SampleLimits, sample_examples
from quietshelf.llm.frames import limit_arrow_batch_size, text_bytes, working_tables
from quietshelf.llm.transducers import best_path

THRESHOLD = 0.3

_CLAUSE_END = re.compile(r"[.!?;]+")
_MATCH = pa.struct(
    {"clause": pa.string(), "patterns": pa.string(), "weight": pa.float64()}
)
_MATCHES = pa.list_(_MATCH)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of abusive words, and the logistic coefficients of ``_features``."""

    insults: Mapping[str, float] = field(default_factory=lambda: dict(INSULTS))
    coefficients: tuple[float, float, float] = (-4.0, 2.0, 0.5)


class ClauseMatcher:
    """Runs the grammar over the clauses of texts within a task."""

    def __init__(self, insults: Mapping[str, float]):
        self._insults = insults
        self._roles = {
            word: role for role, words in ROLES.items() for word in words.split()
        }
        self._grammar = abuse_grammar.grammar()
        self._token = lru_cache(1 << 15)(self._look_up)
        # Every attack holds one of these, so the grammar gives 0 to a text or clause without any.
        triggers = "|".join(
            (
                re.escape(entry[:-1])
                if entry.endswith("*")
                else f"{re.escape(entry)}(?:[^a-z]|$)"
            )
            for entry in [*insults, *ROLES["harm"].split()]
        )
        self._trigger = f"(?:^|[^a-z])(?:{triggers})"

    def _look_up(self, word: str) -> Token:
        if role := "quote" if word == '"' else self._roles.get(word):
            return Token(role)
        strength = max(self._insults.get(entry, 0.0) for entry in entries_for(word))
        return Token("abusive", strength) if strength else Token("word")

    def _matches(self, text: bytes) -> Iterator[dict]:
        for line in normalize_text(text).splitlines():
            quotes = 0
            for clause in _CLAUSE_END.split(line):
                words = ['"'] * (quotes % 2) + TOKEN.findall(clause)
                quotes += clause.count('"')
                tokens = list(map(self._token, words))
                if not any(token.role in ("abusive", "harm") for token in tokens):
                    continue
                weight, output = best_path(self._grammar, tokens)
                if weight > 0:
                    attacks = (
                        token
                        for token in output
                        if token.role in abuse_grammar.ATTACK_TYPES
                    )
                    found = sorted(
                        {" ".join([*token.marks, token.role]) for token in attacks}
                    )
                    yield dict(
                        zip(_MATCH.names, (clause.strip(), ", ".join(found), weight))
                    )

    def match(self, texts: pa.Array) -> list[list[dict]]:
        """For each of some UTF-8 byte strings, its clauses of positive weight."""
        strings = texts.cast(pa.large_binary()).view(pa.large_string())
        suspect = pc.match_substring_regex(
            strings, self._trigger, ignore_case=True
        ).to_pylist()
        return [
            list(self._matches(text.as_py())) if hit else []
            for text, hit in zip(texts, suspect)
        ]


def _match_toxic_clauses(insults: Mapping[str, float], text: Column) -> Column:
    @arrow_udf(from_arrow_type(_MATCHES))
    def toxic_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = ClauseMatcher(insults)
        for texts in batches:
            yield pa.array(matcher.match(texts), _MATCHES)

    return toxic_clauses(text)


def _build_features(clauses: Column, text: Column) -> list[Column]:
    """A constant, the total weight of the clauses, and that weight per page, on a log scale."""
    total = aggregate(
        clauses["weight"], lit(0.0), lambda so_far, weight: so_far + weight
    )
    return [lit(1.0), log1p(total), log1p(total / (1 + octet_length(text) / 1000))]


def _toxicity_probability(clauses: Column, model: ToxicityModel) -> Column:
    log_odds = sum(map(mul, model.coefficients, _build_features(clauses, text_bytes())))
    return 1 / (1 + exp(-log_odds))


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by damped Newton steps, drawn towards the default coefficients."""
    prior = coefficients = np.array(ToxicityModel().coefficients)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-features @ coefficients))
        slope = features.T @ (chance - labels) + coefficients - prior
        curvature = features.T * (chance * (1 - chance)) @ features + np.eye(len(prior))
        step = np.linalg.solve(curvature, slope)
        coefficients = coefficients - step / max(1.0, 2 * np.abs(step).max())
    return tuple(coefficients.tolist())


def fit(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Learn from a bounded sample of the documents that ``labels`` marks as toxic (1) or not (0).

    Without examples of both kinds, the result is the default model.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with working_tables(docs.sparkSession):
        examples = sample_examples(docs, labels, bound)
        text = col("text")
        insults = learn_insults(examples)
        matched = examples.withColumn("clauses", _match_toxic_clauses(insults, text))
        rows = sorted(
            matched.select("label", *_build_features(col("clauses"), text)).collect()
        )
    if len({row.label for row in rows}) < 2:
        return ToxicityModel()
    table = np.array(rows)
    return ToxicityModel(insults, _calibrate(table[:, 1:], table[:, 0]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``toxicity``, a probability, and ``toxic_clauses``, the matches that it rests on.

    Every clause of a text counts, however long either is. A null or empty text has no clauses and
    the score of any harmless text. Only the text matters, so repeated rows score alike.
    """
    limit_arrow_batch_size(docs.sparkSession)
    matched = docs.withColumn(
        "toxic_clauses", _match_toxic_clauses(model.insults, text_bytes())
    )
    return matched.withColumn(
        "toxicity", _toxicity_probability(col("toxic_clauses"), model)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The rows whose toxicity is below the threshold; one exactly at it goes."""
    limit_arrow_batch_size(docs.sparkSession)
    toxicity = let(
        _match_toxic_clauses(model.insults, text_bytes()),
        lambda found: _toxicity_probability(found, model),
    )
    return docs.where(toxicity < threshold)
