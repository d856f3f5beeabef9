"""Decoding of raw hub state text into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional
# exponent, surrounding white space allowed. Rejects 'nan', 'inf', '1d', '1f'.
NUMBER_TEXT = r"^\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_state(state) -> Column:
    """Number text to a double; junk becomes null. Never NaN."""
    state = _col(state)
    bare = F.regexp_replace(state, r"^\s+|\s+$", "")
    return F.when(state.rlike(NUMBER_TEXT), bare.try_cast("double"))


def binary_state(state) -> Column:
    """Exactly 'on' is 1, exactly 'off' is 0, anything else null (bigint)."""
    state = _col(state)
    return (F.when(state == F.lit("on"), F.lit(1).cast("bigint"))
            .when(state == F.lit("off"), F.lit(0).cast("bigint")))


def decode_state(kind, state) -> Column:
    """State text to a double by the sensor's decoder kind (numeric or binary)."""
    kind = _col(kind)
    return (F.when(kind == F.lit("numeric"), numeric_state(state))
            .when(kind == F.lit("binary"), binary_state(state).cast("double")))
