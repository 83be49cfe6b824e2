"""Flat, typed, deduplicated page-load model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import parse_iso_timestamp
from tidepool.sources.lake import EnvelopeSchema, with_envelope

MODEL_COLUMNS = ("event_name", "event_version", "event_ts", "page", "user_name", "browser")

# Nested field of the envelope behind each model column.
PAGE_LOAD_MAPPING = {
    "event_name": "metadata.name",
    "event_version": "metadata.version",
    "event_ts": "metadata.timestamp",
    "page": "payload.page",
    "user_name": "payload.user_name",
    "browser": "payload.browser",
}


def flatten_envelope(nested: DataFrame, mapping: dict[str, str] = PAGE_LOAD_MAPPING,
                     ts_column: str = "event_ts", keep: tuple[str, ...] = ()) -> DataFrame:
    """Select nested fields under flat names; the time field is parsed to a TIMESTAMP.

    Everything else, lineage included, is dropped; on Parquet only the named
    nested fields are read.
    """
    cols = [F.col(c) for c in keep]
    for out, path in mapping.items():
        value = F.col(path)
        if out == ts_column:
            value = parse_iso_timestamp(value)
        cols.append(value.alias(out))
    return nested.select(*cols)


def flatten_records(recs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse raw record lines straight to flat model rows (one per record).

    Only the six envelope fields are extracted; a line that is not a JSON
    object gives six NULLs.
    """
    parsed = with_envelope(recs, EnvelopeSchema(), keep, "env")
    return flatten_envelope(parsed, {k: f"env.{v}" for k, v in PAGE_LOAD_MAPPING.items()},
                            keep=keep)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal on all columns; NULLs compare equal.

    Planned as a partial aggregation before the shuffle, so repeats collapse
    map-side and only distinct rows cross the network.
    """
    return df.dropDuplicates()


def row_count(df: DataFrame) -> DataFrame:
    """Global count of rows, as a one-row frame; repeats are counted."""
    return df.agg(F.count(F.lit(1)).alias("num_rows"))


def build_model(recs: DataFrame) -> DataFrame:
    """Distinct page loads from raw records: flatten, type, then deduplicate."""
    return dedup_rows(flatten_records(recs))


def order_events(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Model rows by event time, NULL first, ties broken on the other columns.

    With a limit this plans as a top-k (TakeOrderedAndProject): each task
    keeps only its first rows and no full sort happens.  Adds ``position``.
    """
    order = [F.col(c).asc_nulls_first() for c in
             ("event_ts", "event_name", "event_version", "page", "user_name", "browser")]
    if limit is None:
        return df.orderBy(*order)
    top = df.orderBy(*order).limit(limit)
    # The top rows are at most ``limit``, so numbering them in one task is bounded.
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      *[F.col(c) for c in MODEL_COLUMNS])
