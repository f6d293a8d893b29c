"""Test the pattern-matching automaton against a brute-force search."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quietshelf.llm import arrays, automaton


def built(patterns):
    lengths = np.array(list(map(len, patterns)), int)
    symbols = np.array([symbol for pattern in patterns for symbol in pattern], np.int32)
    return automaton.build_automaton(symbols, arrays.offsets(lengths)[:-1], lengths)


def assert_finds_all(patterns, text):
    matcher, final_states = built(patterns)
    ends, states = matcher.matches(np.array(text, np.int32))
    assert ends.tolist() == sorted(ends)
    assert matcher.depths[final_states].tolist() == list(map(len, patterns))
    assert sorted(zip(ends, states)) == sorted(
        {
            (start + len(pattern), state)
            for pattern, state in zip(patterns, final_states)
            for start in range(len(text))
            if text[start : start + len(pattern)] == pattern
        }
    )


@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6)),
    st.lists(st.integers(automaton.UNKNOWN, 3)),
)
def test_matches_nested_and_overlapping_patterns(patterns, text):
    assert_finds_all(patterns, text)


def test_matches_patterns_that_cross_lanes_or_exceed_lane_length():
    rng = random.Random(1)
    text = rng.choices(range(2), k=2000)
    lengths = [1, 2, 5, 5, 9, 13, 13, 127, 128, 129, 300]
    assert_finds_all([text[rng.randrange(1500) :][:length] for length in lengths], text)


def test_uses_17_bytes_per_state():
    matcher, _ = built([list(range(start, start + 13)) for start in range(100)])
    assert sum(table.nbytes for table in matcher) == 17 * (100 * 13 + 1)
