"""Star schema: dimensions with repeatable surrogate keys, the fact, star joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.keys import NULL_MEMBER_KEY, date_key, member_key, text_key
from tidepool.functions.time import calendar_parts, utc_date


class DuplicateKeyError(RuntimeError):
    """Two dimension members got the same surrogate key."""


def distinct_values(df: DataFrame, *exprs: Column | str) -> DataFrame:
    """SELECT DISTINCT over columns or expressions; NULL is kept as a value."""
    return df.select(*exprs).distinct()


def surrogate_key(df: DataFrame, natural_key: str, id_col: str) -> DataFrame:
    """Add a BIGINT key computed from the natural key alone (NULL member: -1)."""
    return df.select(member_key(text_key(F.col(natural_key))).alias(id_col), natural_key)


def build_dimension(model: DataFrame, natural_key: str, id_col: str) -> DataFrame:
    """One row per distinct value of the natural key, NULL included, with its key."""
    return surrogate_key(distinct_values(model, natural_key), natural_key, id_col)


def normalized_path(page: Column) -> Column:
    """The page up to its first '?' or '#', in lower case, without trailing slashes; the root stays '/'."""
    path = F.lower(F.regexp_extract(page, r"^[^?#]*", 0))
    return F.when(path.rlike(r"^/+\z"), "/").otherwise(F.rtrim(path, F.lit("/")))


def build_normalized_page_dimension(model: DataFrame) -> DataFrame:
    """The page dimension with each page's normalised path and that path's key, to roll variants up."""
    path = normalized_path(F.col("page"))
    return build_dimension(model, "page", "page_id").select(
        "page_id", "page", member_key(text_key(path)).alias("path_id"), path.alias("path"))


def build_date_dimension(model: DataFrame, ts_col: str = "event_ts",
                         date_expr: Column | None = None) -> DataFrame:
    """Observed calendar dates of the events (UTC), with calendar parts.

    A NULL time gives one member with NULL date and parts.  Gaps are not
    filled; see gap_filled_calendar for a continuous calendar.
    """
    d = date_expr if date_expr is not None else utc_date(F.col(ts_col))
    dates = distinct_values(model, d.alias("date"))
    dim = calendar_parts(dates, "date")
    return dim.select(member_key(date_key(F.col("date"))).alias("date_id"), "date", "year",
                      "month", "day", "day_of_week", "week_of_year")


def assert_unique_keys(dim: DataFrame, id_col: str) -> None:
    """Fail if two members share a key (a hash collision), before anything is stored."""
    clash = dim.groupBy(id_col).count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise DuplicateKeyError(f"{id_col} {clash[0][id_col]} is shared by several members")


def fact_keys(model: DataFrame, keys: dict[str, str], date_id: str | None = "date_id",
              ts_col: str = "event_ts", date_expr: Column | None = None) -> dict[str, Column]:
    """Foreign-key columns that look members up by natural key.

    Keys are a function of the natural key, so the lookup needs no join; a
    NULL natural key or time matches nothing and gives a NULL id, although
    the dimension has a NULL member.
    """
    cols: dict[str, Column] = {}
    if date_id:
        d = date_expr if date_expr is not None else utc_date(F.col(ts_col))
        cols[date_id] = date_key(d)
    for id_col, natural in keys.items():
        cols[id_col] = text_key(F.col(natural))
    return cols


PAGE_LOAD_KEYS = {"user_id": "user_name", "page_id": "page", "browser_id": "browser"}


def build_fact(model: DataFrame) -> DataFrame:
    """One fact row per model row with date, user, page and browser keys."""
    k = fact_keys(model, PAGE_LOAD_KEYS)
    return model.select("event_name", "event_version", "event_ts", k["date_id"].alias("date_id"),
                        k["user_id"].alias("user_id"), k["page_id"].alias("page_id"),
                        k["browser_id"].alias("browser_id"))


def lookup_keys(df: DataFrame, dims: list[tuple[DataFrame, str]]) -> DataFrame:
    """Left equi-joins on natural keys to fetch surrogate keys from stored dimensions.

    Used where keys were handed out earlier and cannot be recomputed.  A
    NULL or unmatched key keeps its row with a NULL id.  Spark chooses the
    join; AQE splits a hot key's partition when one name dominates.
    """
    out = df
    for dim, natural_key in dims:
        out = out.join(dim.where(F.col(natural_key).isNotNull()), on=natural_key, how="left")
    return out


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str]]) -> DataFrame:
    """Left joins of the fact to dimensions on surrogate keys."""
    out = fact
    for dim, id_col in dims:
        out = out.join(dim, on=id_col, how="left")
    return out


def count_by(df: DataFrame, keys: list[str], alias: str) -> DataFrame:
    """count(*) per group; NULL keys form groups, empty groups are absent."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def page_loads_by_browser_weekday(fact: DataFrame, dim_browser: DataFrame,
                                  dim_date: DataFrame) -> DataFrame:
    """Flagship report: page loads per browser and day of week (1 = Sunday).

    Fact rows whose browser or date key is NULL land in the NULL groups.
    The fact is counted by its keys first, so only one row per browser and
    date meets the dimensions, and no fact row is shuffled by a hot key.
    """
    joined = star_join(count_by(fact, ["browser_id", "date_id"], "loads"),
                       [(dim_browser.select("browser_id", "browser"), "browser_id"),
                        (dim_date.select("date_id", "day_of_week"), "date_id")])
    return joined.groupBy("browser", "day_of_week").agg(F.sum("loads").alias("num_page_loads"))


__all__ = [
    "NULL_MEMBER_KEY",
    "DuplicateKeyError",
    "assert_unique_keys",
    "build_date_dimension",
    "build_dimension",
    "build_fact",
    "count_by",
    "distinct_values",
    "fact_keys",
    "lookup_keys",
    "page_loads_by_browser_weekday",
    "star_join",
    "surrogate_key",
]
