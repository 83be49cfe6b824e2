"""Repeatable surrogate keys and weighted draws."""

from collections.abc import Sequence

import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Key of the NULL member of a dimension.
NULL_MEMBER_KEY = -1


def text_key(value: Column) -> Column:
    """BIGINT key of a text value: the first 15 hex digits of its MD5.

    The value depends only on the text, never on partitioning or run, so a
    fact can compute the key of its natural key without joining the
    dimension.  NULL gives NULL; dimensions store their NULL member with
    NULL_MEMBER_KEY.  Dimensions check uniqueness before they are stored.
    """
    return F.conv(F.substring(F.md5(value.cast("string")), 1, 15), 16, 10).cast("bigint")


def date_key(value: Column) -> Column:
    """BIGINT key yyyyMMdd of a date; NULL gives NULL."""
    return (F.year(value) * 10000 + F.month(value) * 100 + F.dayofmonth(value)).cast("bigint")


def member_key(key: Column) -> Column:
    """Key of a dimension member: the natural key's key, or NULL_MEMBER_KEY."""
    return F.coalesce(key, F.lit(NULL_MEMBER_KEY).cast("bigint"))


def weighted_choice(draw: Column, values: Sequence[str], weights: Sequence[int]) -> Column:
    """Pick a value with probability proportional to its weight.

    draw is a non-negative integer column (e.g. from a hash); a weight of 0
    is never picked.
    """
    total = sum(weights)
    if total <= 0:
        raise ValueError("weights must have a positive sum")
    slot = F.pmod(draw, F.lit(total))
    expr = None
    upper = 0
    for value, weight in zip(values, weights):
        if weight <= 0:
            continue
        upper += weight
        expr = (F.when(slot < upper, F.lit(value)) if expr is None
                else expr.when(slot < upper, F.lit(value)))
    return expr


def field_names(keys: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """Column names for JSON keys that stay different when case is ignored, as Spark does by default.

    A key keeps its own text unless that differs only in case from a name in
    ``taken`` or from another key; then it gets a suffix computed from the
    key, so that it has the same name in later loads.
    """
    used = {name.lower(): name for name in taken}
    names = {}
    for key in sorted(keys, reverse=True):      # lower case first
        own = f"{key}_{zlib.crc32(key.encode()):08x}"
        names[key] = own if own in taken or used.get(key.lower(), key) != key else key
        used[names[key].lower()] = names[key]
    return [names[key] for key in keys]
