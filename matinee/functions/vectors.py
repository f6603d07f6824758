"""Expressions on vectors held as arrays of numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matinee.functions.numbers import is_finite


def is_valid_vector(vector: Column | str, size: int) -> Column:
    """True for a vector of exactly ``size`` finite numbers."""
    return (F.array_size(vector) == size) & F.forall(vector, is_finite)


def is_nonzero(vector: Column | str) -> Column:
    return (F.array_max(vector) > 0) | (F.array_min(vector) < 0)


def unrolled_dot(a_column: str, b_column: str, span: slice) -> Column:
    """The dot product over known positions. It compiles, so it is several times faster."""

    def terms(start: int, stop: int) -> str:
        if stop - start == 1:
            return f"double(`{a_column}`[{start}]) * `{b_column}`[{start}]"
        middle = (start + stop) // 2
        return f"({terms(start, middle)} + {terms(middle, stop)})"

    # Whole-stage code would hold all terms in one method, too large for the JIT compiler. With a
    # higher-order function in it, here an empty sum, the expression is compiled in small pieces.
    return F.expr(
        f"{terms(span.start, span.stop)} + aggregate(array(), 0D, (total, x) -> total)"
    )


def norm(vector: Column | str) -> Column:
    """The length of a vector, however large or small its numbers."""
    return F.aggregate(vector, F.lit(0.0), lambda length, x: F.hypot(length, x))
