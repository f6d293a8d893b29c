"""Operators that turn a text corpus into training data for language models.

Documents are rows with ``doc_id`` (long) and ``text`` columns. Operators preserve all other
columns, but an output column overwrites any input column of the same name. Empty input produces an
empty result with the same columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
