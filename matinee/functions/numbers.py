"""Numeric column expressions for scores."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places used to compare computed scores, so floating-point error does not break ties.
SCORE_DECIMALS = 9


def is_finite(value: Column | str) -> Column:
    """Check that a number is not null, NaN or infinite."""
    return F.abs(value) < math.inf


def round_score(score: Column | str) -> Column:
    """Round a score to ``SCORE_DECIMALS`` places for ranking. Very large values are unchanged."""
    score = F.col(score) if isinstance(score, str) else score
    scale = 10.0**SCORE_DECIMALS
    return F.when(F.abs(score) < scale, F.rint(score * scale) / scale).otherwise(score)


def uniform_sql(seed: int, *columns: str) -> str:
    """Build SQL that hashes the seed and columns to a deterministic uniform value in [0, 1)."""
    return f"shiftrightunsigned(xxhash64({seed:d}L, {', '.join(columns)}), 11) / pow(2, 53)"


def log_boost(positive_count: Column | str, negative_count: Column | str) -> Column:
    """Return ``log10(positive_count) - log10(negative_count)``, clamping counts to at least 1."""
    one = F.lit(1)
    return F.log10(F.greatest(positive_count, one)) - F.log10(
        F.greatest(negative_count, one)
    )
