"""Tests for the abuse grammar and lexicon learning. All abusive sentences are synthetic test data."""

import random
from itertools import product

import pyarrow as pa
import pytest

from quietshelf.llm import toxicity
from quietshelf.llm.abuse_lexicon import INSULTS, learn_insults
from quietshelf.llm.transducers import Arc, Transducer, best_path, compose
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df


def enumerate_accepted_paths(transducer, symbols):
    paths = [(transducer.start, [], 0.0)]
    for symbol in symbols:
        paths = [
            (arc.state, [*output, arc.output], weight + arc.weight)
            for state, output, weight in paths
            for arc in transducer.arcs(state, symbol)
        ]
    return [
        (weight, output) for state, output, weight in paths if transducer.accepts(state)
    ]


def test_composed_best_path_matches_sequential_transduction():
    rng = random.Random(1)

    def make_random_transducer():
        arcs = {
            key: [
                Arc(state, rng.choice("ab"), rng.random())
                for state in (0, rng.randint(1, 2))
            ]
            for key in product(range(3), "ab")
        }
        return Transducer(0, lambda *key: arcs[key], lambda state: state != 2)

    for symbols in product("ab", repeat=4):
        first, second = make_random_transducer(), make_random_transducer()
        weight, output = max(
            (first_weight + second_weight, output)
            for first_weight, intermediate in enumerate_accepted_paths(first, symbols)
            for second_weight, output in enumerate_accepted_paths(second, intermediate)
        )
        assert best_path(compose(first, second), symbols) == (
            pytest.approx(weight),
            output,
        )


@pytest.mark.parametrize(
    "text, matches",
    [
        ("What an idiot.", [("insult", 4)]),
        ("YOU’RE such an IDIOT!", [("targeted insult", 6)]),
        ("You stupid idiot", [("targeted insult", 10)]),
        ("You are not a stupid idiot.", []),
        ("It is not late, idiot", [("insult", 4)]),
        ("It is not. Idiot", [("insult", 4)]),
        ("Someone said you are an idiot.", [("targeted reported insult", 2)]),
        ('The note read "Go away. Idiot" in red.', []),
        ('"Go away" yourself, moron', [("targeted insult", 6)]),
        ("I am going to kill you.", [("targeted threat", 8)]),
        ("Ich werde dich töten", [("targeted threat", 8)]),
        ("I will never hurt you.", []),
        ("This will kill the process.", []),
        ("An idiomatic oxymoron", []),
    ],
)
def test_clauses_are_weighted_by_pattern(text, matches):
    (actual,) = toxicity.ClauseMatcher(INSULTS).match(pa.array([text.encode()]))
    assert [(match["patterns"], match["weight"]) for match in actual] == matches


def with_slurs(rng, text):
    words = text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), "grub" + random_text(rng, 1))
    return " ".join(words)


def test_learned_stem_matches_unseen_suffixes_in_held_out_texts(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 60) for _ in range(400)]
    texts = [text if n % 5 else with_slurs(rng, text) for n, text in enumerate(texts)]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] * 2 + [
        (200, None),
        (None, 1),
        (999, 1),
    ]
    docs = documents(spark, texts)
    model = toxicity.fit(
        with_conflicting_columns(docs), make_df(spark, "doc_id long, label int", labels)
    )
    non_toxic_rows = toxicity.drop_toxic(docs, model).collect()
    assert [row.doc_id for row in non_toxic_rows] == [n for n in range(400) if n % 5]


def test_does_not_learn_benign_words_from_duplicated_toxic_text(spark):
    rng = random.Random(3)
    original = random_text(rng, 80)
    toxic_texts = [
        with_slurs(rng, original if n > 9 else random_text(rng, 80)).encode()
        for n in range(60)
    ]
    rows = [(0, random_text(rng, 80).encode()) for _ in range(300)] + [
        (1, text) for text in toxic_texts
    ]
    lexicon = learn_insults(make_df(spark, "label int, text binary", rows))
    assert lexicon.keys() - INSULTS.keys() == {"grub*"}


def test_scores_edge_case_rows(spark):
    long_text = f"{random_text(random.Random(4), 100_000)} I will kill you"
    texts = [None, "", "Take out the trash.", "You idiot", "You idiot", long_text]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "toxicity"
    )
    scored_df = toxicity.score_toxicity(docs)
    null, empty, benign, insult, duplicate, trailing_threat = (
        row.toxicity for row in scored_df.collect()
    )
    assert (
        0
        < null
        == empty
        < benign
        < toxicity.THRESHOLD
        < trailing_threat
        < insult
        == duplicate
        < 1
    )
    assert toxicity.drop_toxic(docs, threshold=insult).count() == 4
    assert_conflicting_columns_preserved(scored_df)
