"""Identifier normalisation."""

from __future__ import annotations

from pyspark.sql import Column


def customer_key(raw: Column) -> Column:
    """Customer number as integer text: ``'12345.0'`` and ``'12345'`` both give ``'12345'``.

    The route through ``decimal`` keeps the integer part exactly; a direct
    cast of ``'12345.0'`` to ``bigint`` is rejected under ANSI mode.
    """
    return raw.cast("decimal(38,6)").cast("bigint").cast("string")
