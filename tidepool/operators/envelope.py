"""Building event envelopes from flat rows (the inverse of flatten_envelope)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text form of event times in envelopes: ISO-8601 with microseconds, no offset.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def envelope(event: str, version: str, ts: Column, payload: dict[str, Column]) -> Column:
    """The nested record: metadata{name, version, timestamp}, payload{...}."""
    return F.struct(
        F.struct(F.lit(event).alias("name"), F.lit(version).alias("version"),
                 F.date_format(ts, ISO_MICROS).alias("timestamp")).alias("metadata"),
        F.struct(*[c.alias(n) for n, c in payload.items()]).alias("payload"),
    )


def wrap_envelope(df: DataFrame, event: str, version: str, ts_col: str,
                  payload_cols: Sequence[str]) -> DataFrame:
    """One nested envelope column ``record`` per row, with constant name and version."""
    return df.select(envelope(event, version, F.col(ts_col),
                              {c: F.col(c) for c in payload_cols}).alias("record"))


def envelope_lines(df: DataFrame, event: str, version: str, ts_col: str,
                   payload_cols: Sequence[str]) -> DataFrame:
    """Envelopes serialised as JSON text (column ``body``); NULL fields are written as null."""
    wrapped = wrap_envelope(df, event, version, ts_col, payload_cols)
    return wrapped.select(F.to_json("record", {"ignoreNullFields": "false"}).alias("body"))
