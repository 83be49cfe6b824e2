"""Consistency checks of built tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def metric(df: DataFrame, name: str, value: Column) -> DataFrame:
    """A one-row frame (metric, value) from a global aggregate of ``df``."""
    return df.agg(F.lit(name).alias("metric"), value.cast("bigint").alias("value"))


def metrics_row(metrics: Sequence[DataFrame], names: Sequence[str]) -> DataFrame:
    """Put one-row metrics side by side as the columns of a single row.

    The metrics are unioned and pivoted on their fixed names: one global
    aggregate, no join between them.
    """
    stacked = metrics[0]
    for m in metrics[1:]:
        stacked = stacked.unionByName(m)
    return stacked.groupBy().pivot("metric", list(names)).agg(F.first("value")).select(*names)


def star_integrity(model: DataFrame, fact: DataFrame, dims: dict[str, DataFrame],
                   report: DataFrame) -> DataFrame:
    """Row counts, NULL ids and orphan ids of a star, as one row.

    Orphans are found with left-anti joins of the fact keys against each
    dimension; the key sets are deduplicated first, so the joins move one
    row per key rather than one per fact row.
    """
    ids = {"user": "user_id", "page": "page_id", "browser": "browser_id", "date": "date_id"}
    ms = [metric(model, "model_rows", F.count(F.lit(1))),
          metric(fact, "fact_rows", F.count(F.lit(1))),
          metric(report, "report_total", F.coalesce(F.sum("num_page_loads"), F.lit(0)))]
    ms += [metric(dims[n], f"num_{n}s", F.count(F.lit(1))) for n in ids]
    ms += [metric(fact, f"null_{c}s", F.count_if(F.col(c).isNull())) for c in ids.values()]
    orphan_parts = []
    for name, c in ids.items():
        keys = fact.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        orphan_parts.append(keys.join(dims[name].select(c), on=c, how="left_anti").select("n"))
    orphans = orphan_parts[0]
    for p in orphan_parts[1:]:
        orphans = orphans.unionByName(p)
    ms.append(metric(orphans, "orphan_ids", F.coalesce(F.sum("n"), F.lit(0))))
    names = ["model_rows", "fact_rows", "report_total", "num_users", "num_pages",
             "num_browsers", "num_dates", "null_user_ids", "null_page_ids",
             "null_browser_ids", "null_date_ids", "orphan_ids"]
    return metrics_row(ms, names)
