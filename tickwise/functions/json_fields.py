"""Coercions of typed JSON values into trade columns.

A value arrives as its JSON text, so that ``5`` and ``"5"``, or ``true`` and
``"true"``, stay apart: strings are quoted, all other values are not. NULL
stands for a missing field or a JSON null. These helpers turn such a value into
the trade types, all as JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trade prices and quantities are held at 8 decimal places; a magnitude of
# 10^10 or more does not fit and marks the record as bad.
TRADE_DECIMAL = "decimal(18,8)"


def one_json_value(text: Column) -> Column:
    """``text`` as the only element of an array under the key ``x``; text after a first value makes this malformed."""
    return F.concat(F.lit('{"x":['), text, F.lit("]}"))


def json_value(field: Column) -> Column:
    """A variant field as JSON text; NULL if it is missing or a JSON null."""
    return F.when(~F.is_variant_null(field), F.to_json(field))


def unquoted(x: Column) -> Column:
    """The characters of a string without escapes, such as a number's; other values stay as they are."""
    return F.btrim(x, F.lit('"'))


def json_long(x: Column) -> Column:
    """A number or numeric text truncated toward zero; 1 for ``true`` and 0 for anything else."""
    return F.coalesce(
        unquoted(x).try_cast("bigint"),
        unquoted(x).try_cast("decimal(38,18)").try_cast("bigint"),
        F.when(x == F.lit("true"), F.lit(1).cast("bigint")),
        F.lit(0).cast("bigint"),
    )


def json_bool(x: Column) -> Column:
    """True for ``true``, ``"true"`` or a non-zero integer; false otherwise, also for the text of an integer.

    The usual values are compared first, because casting text that is no number is slow.
    """
    return F.when(x.isin("true", '"true"'), True).when(x.isin("false", '"false"'), False).otherwise(
        F.coalesce(x.try_cast("bigint") != F.lit(0), F.lit(False)))


def json_decimal(x: Column) -> Column:
    """A decimal rounded half up to 8 places.

    Text and integers count with all their digits. Other JSON numbers are read
    as doubles and count as the shortest decimal that identifies the double.
    NULL when missing or null, and also when the text is not numeric or too large.
    """
    fraction = ~x.startswith('"') & x.contains(".")
    return F.when(fraction, x.try_cast("double").cast("string")).otherwise(unquoted(x)).try_cast(TRADE_DECIMAL)
