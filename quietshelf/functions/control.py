"""Helpers for conditional expressions and expression evaluation."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, transform, when


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value for the first true condition, or ``default`` if none matches."""
    case_expr = when(lit(False), None)
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, regardless of how many downstream filters use it.

    The optimizer inlines a column's expression into every pushed-down predicate, including null
    checks inferred from joins. These cannot be pushed through a generator, so a single-element
    ``explode`` avoids recomputing an expensive expression. Use it as the top-level expression of a
    ``withColumn``.
    """
    return explode(array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression referenced inside a higher-order function is otherwise re-evaluated per element.
    """
    return transform(array(value), lambda x: body(x))[0]
