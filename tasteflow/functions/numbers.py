"""Strict number parsing and overflow-safe arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# Valid number formats in input files. Spark's casts alone are too lenient: they accept ' 12', '4d' and 'NaN'.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_integer(text: Column, must_fit: str = "int") -> Column:
    """Parse ``text`` as a bigint, returning null if it is not a plain integer or overflows the ``must_fit`` type."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(must_fit).cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is malformed. Values that overflow become infinite."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN (which Spark orders above infinity). Null input yields null."""
    return F.abs(value) < math.inf


def floor_div(column: str, divisor: int) -> Column:
    """Divide and round toward negative infinity. Exact over the full bigint range."""
    return F.expr(f"{column} div {divisor} - if({column} % {divisor} < 0, 1, 0)")


def hash_block(column: str, n_blocks: int) -> Column:
    """Hash-partition IDs evenly into ``n_blocks`` blocks."""
    return F.pmod(F.xxhash64(column), F.lit(n_blocks)).cast("int")


def explode_block_ids(n_blocks: int) -> Column:
    """Replicate each row once per :func:`hash_block` block ID."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1), deterministic regardless of retries and row order."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("bigint"), *keys), 11
    ) / float(2**53)
