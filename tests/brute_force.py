"""Brute-force reference implementations of the library's distributed algorithms."""

import random
from functools import cache


@cache
def edit_distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(other):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (a != b)))
    return row[-1]


def is_close(one: str, other: str, min_similarity_pct: int) -> bool:
    max_edits = max(len(one), len(other)) * (100 - min_similarity_pct) // 100
    return (
        abs(len(one) - len(other)) <= max_edits
        and edit_distance(one, other) <= max_edits
    )


def misspell(rng: random.Random, text: str, num_edits: int, alphabet: str) -> str:
    """Return a variant of ``text`` with random insertions, deletions and substitutions."""
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        added, removed = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position] + rng.choice(alphabet) * added + text[position + removed :]
        )
    return text or alphabet[0]


def fit_effects(ratings: list[tuple], iterations: int = 10) -> tuple[float, dict, dict]:
    """Fit the global mean, reader effects and book effects to (reader, book, rating) rows."""
    mean = sum(rating for _, _, rating in ratings) / len(ratings)
    effects = [{}, {}]
    for _ in range(iterations):
        for axis in (1, 0):
            residuals = {}
            for row in ratings:
                residual = row[2] - mean - effects[1 - axis].get(row[1 - axis], 0)
                residuals.setdefault(row[axis], []).append(residual)
            effects[axis] = {
                key: sum(values) / (len(values) + 5)
                for key, values in residuals.items()
            }
    return mean, *effects
