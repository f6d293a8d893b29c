"""A keyed permutation of mixed-radix numbers, in native expressions.

A value is an array of places, each with its own number of possible values. In each round, the
even or the odd places are shifted by a keyed SHA-256 of the other ones. Such a Feistel network is a
bijection for any radices, so a format's valid values map onto each other without trial and error.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    transform,
    when,
)

from quietshelf.functions.control import let

ROUNDS = 10


class Feistel:
    """The permutation of a key or, with ``inverse``, the one that undoes it."""

    def __init__(self, key: str, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key.encode()).hexdigest()
        self._direction = -1 if inverse else 1

    def permute(
        self, domain: str, values: Column, lows: Column, sizes: Column
    ) -> Column:
        """Permute an array whose k-th value is one of the ``sizes[k]`` numbers from ``lows[k]``.

        Each ``domain`` has a permutation of its own.
        """

        def run(bounds: Column) -> Column:
            def play(state: Column, turn: Column) -> Column:
                resting = F.filter(state, lambda _, place: (place + turn) % 2 == 1)
                parts = lit(self._key), lit(domain), turn, F.size(state), resting
                seed = sha2(
                    concat_ws("|", *(part.cast("string") for part in parts)), 256
                )

                def moved(seed: Column, value: Column, place: Column) -> Column:
                    digest = sha2(concat(seed, place.cast("string")), 256)
                    shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
                    low = bounds["lows"][place]
                    size = bounds["sizes"][place]
                    shifted = low + pmod(value - low + self._direction * shift, size)
                    return when((place + turn) % 2 == 0, shifted).otherwise(value)

                return let(
                    seed, lambda seed: transform(state, lambda v, k: moved(seed, v, k))
                )

            turns = list(range(ROUNDS))[:: self._direction]
            return aggregate(lit(turns), values.cast("array<long>"), play)

        return let(struct(lows.alias("lows"), sizes.alias("sizes")), run)
