"""Raw-lake inspections: inventory, corrupt and bad records, drift, duplicates, arrival lag.

All of them read lake lines (see sources.lake) and aggregate per object,
folder, day or value; none needs more than one shuffle of aggregated rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.text import is_blank
from tidepool.functions.time import parse_iso_timestamp, utc_date
from tidepool.operators.model import MODEL_COLUMNS, flatten_records
from tidepool.sources.lake import (
    CORRUPT_COLUMN,
    STRICT_JSON,
    EnvelopeSchema,
    ends_as_object,
    folder_version,
    object_folder,
    with_envelope,
)

_TEXT_MAP = "map<string,string>"
_HOUR_MICROS = 3_600_000_000
_WEEK_MICROS = 7 * 24 * _HOUR_MICROS

#: Envelope fields the model reads; any other key is schema drift.
DECLARED_FIELDS = ("metadata.name", "metadata.version", "metadata.timestamp",
                   "payload.page", "payload.user_name", "payload.browser")


_ENVELOPE_MAPS = f"metadata {_TEXT_MAP}, payload {_TEXT_MAP}, {CORRUPT_COLUMN} string"


def with_key_maps(recs: DataFrame) -> DataFrame:
    """Add ``is_object``, ``meta`` and ``pay``: the record's metadata and payload
    keys with their text values, as maps.

    A map tells a missing key from a JSON null (present key, NULL value).
    Lines whose metadata and payload are objects (nearly all) are parsed
    once; any other line is read as a map of top-level values first, so a
    non-object metadata still leaves the payload readable.
    """
    body = F.col("body")
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, **STRICT_JSON}
    parsed = recs.withColumn("_maps", F.from_json(body, _ENVELOPE_MAPS, options))
    clean = F.col(f"_maps.{CORRUPT_COLUMN}").isNull() & ends_as_object(body)
    top = F.from_json(body, _TEXT_MAP, STRICT_JSON)
    return parsed.select(
        *recs.columns,
        F.when(clean, F.lit(True)).otherwise(top.isNotNull() & ends_as_object(body)).alias("is_object"),
        F.when(clean, F.col("_maps.metadata")).otherwise(
            F.from_json(top["metadata"], _TEXT_MAP, STRICT_JSON)).alias("meta"),
        F.when(clean, F.col("_maps.payload")).otherwise(
            F.from_json(top["payload"], _TEXT_MAP, STRICT_JSON)).alias("pay"))


def is_json_object(body: Column) -> Column:
    """True when the line is a JSON object (and nothing after it)."""
    return ends_as_object(body) & F.from_json(body, _TEXT_MAP, STRICT_JSON).isNotNull()


def raw_object_inventory(lines: DataFrame) -> DataFrame:
    """Objects, lines and empty lines per lake folder, with first and last landing."""
    return lines.groupBy(object_folder(F.col("file_path")).alias("folder")).agg(
        F.count_distinct("file_path").alias("num_objects"),
        F.count(F.lit(1)).alias("num_lines"),
        F.count_if(is_blank(F.col("body"))).alias("num_empty_lines"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))


def flat_with_lineage(recs: DataFrame) -> DataFrame:
    """Flat model tuple of every record, with file_path, line_no, landed_at and is_object."""
    parsed = with_envelope(recs, EnvelopeSchema(), ("file_path", "line_no", "landed_at", "body"))
    return parsed.select(
        "file_path", "line_no", "landed_at", "body",
        F.col(f"env.{CORRUPT_COLUMN}").isNull().alias("is_object"),
        F.col("env.metadata.name").alias("event_name"),
        F.col("env.metadata.version").alias("event_version"),
        parse_iso_timestamp(F.col("env.metadata.timestamp")).alias("event_ts"),
        F.col("env.payload.page").alias("page"),
        F.col("env.payload.user_name").alias("user_name"),
        F.col("env.payload.browser").alias("browser"))


def records_by_object(recs: DataFrame) -> DataFrame:
    """Per object: records, corrupt records and the event-time range."""
    flat = flat_with_lineage(recs)
    return flat.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("num_records"),
        F.count_if(~F.col("is_object")).alias("num_corrupt"),
        F.min("event_ts").alias("min_event_ts"),
        F.max("event_ts").alias("max_event_ts"))


def corrupt_lines(recs: DataFrame) -> DataFrame:
    """Records that are not JSON objects, unchanged, with their object and line number."""
    return (recs.where(~is_json_object(F.col("body")))
            .select("file_path", "line_no", "landed_at", "body"))


def bad_timestamps(recs: DataFrame) -> DataFrame:
    """Records whose metadata.timestamp is present as text but does not parse."""
    maps = with_key_maps(recs)
    ts = F.col("meta")["timestamp"]
    # Only the few that do not parse are read again for the value's type: a JSON number is no text.
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("body"), "$.metadata.timestamp", "variant"))
    unread = maps.where(ts.isNotNull() & parse_iso_timestamp(ts).isNull())
    return (unread.where(F.coalesce(kind, F.lit("STRING")) == "STRING")
            .select("file_path", "line_no", ts.alias("raw_timestamp")))


def browser_values(recs: DataFrame) -> DataFrame:
    """Raw browser values of JSON-object records: missing, JSON null, or the text."""
    maps = with_key_maps(recs).where(F.col("is_object"))
    has = F.coalesce(F.map_contains_key(F.col("pay"), F.lit("browser")), F.lit(False))
    value = F.col("pay")["browser"]
    state = F.when(~has, "missing").when(value.isNull(), "null").otherwise("present")
    return maps.groupBy(value.alias("browser_value"), state.alias("state")).agg(
        F.count(F.lit(1)).alias("num_records"))


def schema_drift(recs: DataFrame) -> DataFrame:
    """Per object, records carrying each key beyond the declared envelope."""
    maps = with_key_maps(recs).where(F.col("is_object"))
    keys = F.concat(
        F.filter(F.coalesce(F.json_object_keys("body"), F.array().cast("array<string>")),
                 lambda k: ~k.isin("metadata", "payload")),
        F.transform(F.coalesce(F.map_keys("meta"), F.array().cast("array<string>")),
                    lambda k: F.concat(F.lit("metadata."), k)),
        F.transform(F.coalesce(F.map_keys("pay"), F.array().cast("array<string>")),
                    lambda k: F.concat(F.lit("payload."), k)))
    fields = maps.select("file_path", F.explode(F.array_distinct(keys)).alias("field"))
    return (fields.where(~F.col("field").isin(*DECLARED_FIELDS))
            .groupBy("file_path", "field").agg(F.count(F.lit(1)).alias("num_records")))


def _missing_or_empty(m: Column, key: str) -> Column:
    v = m[key]
    return v.isNull() | (v == "")


def validation_reasons(recs: DataFrame, event: str = "page_load", version: str = "v1") -> DataFrame:
    """Every record with the first rule it fails, or NULL when it passes.

    Rules, in order: corrupt, bad_header, no_timestamp, bad_timestamp,
    no_user, no_page, no_browser.
    """
    maps = with_key_maps(recs)
    meta, pay = F.col("meta"), F.col("pay")
    ts = meta["timestamp"]
    reason = (F.when(~F.col("is_object"), "corrupt")
               .when(~F.coalesce((meta["name"] == event) & (meta["version"] == version), F.lit(False)),
                     "bad_header")
               .when(ts.isNull(), "no_timestamp")
               .when(parse_iso_timestamp(ts).isNull(), "bad_timestamp")
               .when(_missing_or_empty(pay, "user_name"), "no_user")
               .when(_missing_or_empty(pay, "page"), "no_page")
               .when(_missing_or_empty(pay, "browser"), "no_browser"))
    return maps.select("file_path", "line_no", "landed_at", "body", reason.alias("reason"))


def _timed(recs: DataFrame) -> DataFrame:
    flat = flat_with_lineage(recs)
    return flat.where(F.col("event_ts").isNotNull())


def late_arrival_report(recs: DataFrame) -> DataFrame:
    """Per landing date: records, late (over 7 days old), future, and the largest lateness."""
    lag = F.unix_micros("landed_at") - F.unix_micros("event_ts")
    return _timed(recs).groupBy(utc_date(F.col("landed_at")).alias("landing_date")).agg(
        F.count(F.lit(1)).alias("num_records"),
        F.count_if(lag > _WEEK_MICROS).alias("num_late"),
        F.count_if(lag < 0).alias("num_future"),
        F.max(lag / _HOUR_MICROS).alias("max_lateness_hours"))


def arrival_lag_matrix(recs: DataFrame) -> DataFrame:
    """Records per (landing date, event date) with the lag in days."""
    t = _timed(recs)
    counts = t.groupBy(utc_date(F.col("landed_at")).alias("landing_date"),
                       utc_date(F.col("event_ts")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("num_records"))
    return counts.select("landing_date", "event_date",
                         F.datediff("landing_date", "event_date").cast("int").alias("lag_days"),
                         "num_records")


def duplicate_events(recs: DataFrame) -> DataFrame:
    """Model tuples made by two or more records, with their records and objects."""
    flat = flatten_records(recs, keep=("file_path",))
    return (flat.groupBy(*MODEL_COLUMNS)
            .agg(F.count(F.lit(1)).alias("num_records"),
                 F.count_distinct("file_path").alias("num_objects"))
            .where(F.col("num_records") >= 2))


def duplicate_objects(lines: DataFrame) -> DataFrame:
    """Objects that copy an earlier object line by line, with the earliest original.

    Two objects are copies when they have the same lines at the same
    positions, where a JSON line is compared by its model tuple (so a
    re-serialised copy still matches) and any other line by its bytes.
    Each object is reduced to its line count and two order-free 64-bit
    fingerprints (XOR of per-line hashes that include the line number), so
    an object of any size is one aggregate row; objects with equal
    fingerprints are grouped and the first by (landed_at, file_path) is the
    original.
    """
    flat = flat_with_lineage(lines)
    tuple_text = F.to_json(F.struct(
        *[F.col(c) for c in ("event_name", "event_version", "page", "user_name", "browser")],
        F.unix_micros("event_ts").alias("event_ts")))
    line_repr = F.when(F.col("is_object"), F.concat(F.lit("j"), tuple_text)) \
                 .otherwise(F.concat(F.lit("b"), F.col("body")))
    per_line = flat.select("file_path", "landed_at",
                           F.xxhash64(F.col("line_no"), line_repr).alias("h1"),
                           F.xxhash64(line_repr, F.lit("second"), F.col("line_no")).alias("h2"))
    objects = per_line.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor("h1").alias("f1"), F.bit_xor("h2").alias("f2"),
        F.max("landed_at").alias("landed_at"))
    originals = objects.groupBy("n", "f1", "f2").agg(
        F.min(F.struct("landed_at", "file_path")).alias("first"))
    return (objects.join(originals, ["n", "f1", "f2"])
            .where(F.col("file_path") != F.col("first.file_path"))
            .select("file_path", F.col("first.file_path").alias("original_path")))


def unloaded_objects(lines: DataFrame, manifest: DataFrame, prefix: str) -> DataFrame:
    """Objects under ``prefix`` with no committed load: interrupted or never loaded."""
    objects = (lines.where(F.col("file_path").startswith(prefix))
               .groupBy("file_path").agg(F.max("landed_at").alias("landed_at")))
    committed = manifest.where(F.col("status") == "committed").select("file_path").distinct()
    started = (manifest.where(F.col("status") == "started").select("file_path").distinct()
               .withColumn("was_started", F.lit(True)))
    pending = objects.join(committed, "file_path", "left_anti").join(started, "file_path", "left")
    return pending.select("file_path", "landed_at",
                          F.when(F.col("was_started"), "interrupted")
                           .otherwise("never_loaded").alias("state"))


def manifest_orphans(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Manifest paths that match no object in the lake."""
    objects = lines.select("file_path").distinct()
    per_path = manifest.groupBy("file_path").agg(F.max("loaded_at").alias("last_loaded_at"),
                                                 F.count(F.lit(1)).alias("num_rows"))
    return per_path.join(objects, "file_path", "left_anti")


# --------------------------------------------------------- user names
#: Unicode White_Space code points (the characters trimmed and collapsed in names).
WHITE_SPACE = frozenset(
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000")


def _make_normalizer(space: frozenset):
    """A name normaliser that refers to nothing outside itself.

    Being a closure, it is shipped to Python workers by value, so workers
    need not import this package.
    """
    import unicodedata

    def normalize(name: str) -> str:
        text = unicodedata.normalize("NFC", name).lower()
        out, gap = [], False
        for ch in text:
            if ch in space:
                gap = True
                continue
            if gap and out:
                out.append(" ")
            gap = False
            out.append(ch)
        return "".join(out)

    return normalize


#: NFC, full lower case, white space trimmed and inner runs made one space.
normalize_name = _make_normalizer(WHITE_SPACE)


def normalized_name(names: Column) -> Column:
    """normalize_name over Arrow batches of names (NULL stays NULL)."""
    one = _make_normalizer(WHITE_SPACE)

    def batch(values: pd.Series) -> pd.Series:
        return values.map(lambda n: None if n is None else one(n))

    return F.pandas_udf(batch, T.StringType())(names)


def user_name_variants(model: DataFrame) -> DataFrame:
    """Names that differ only in case, white space or Unicode form, grouped.

    Only distinct names (one partially aggregated row each) reach Python.
    """
    per_name = (model.where(F.col("user_name").isNotNull())
                .groupBy("user_name").agg(F.count(F.lit(1)).alias("n")))
    normed = per_name.withColumn("normalized_name", normalized_name(F.col("user_name")))
    return (normed.groupBy("normalized_name")
            .agg(F.count(F.lit(1)).alias("num_spellings"), F.sum("n").alias("num_page_loads"))
            .where(F.col("num_spellings") >= 2))


def model_all_versions(recs: DataFrame) -> DataFrame:
    """Distinct flat rows over every version folder, keeping the folder version."""
    flat = flatten_records(recs, keep=("file_path",))
    return (flat.select(folder_version(F.col("file_path")).alias("folder_version"), *MODEL_COLUMNS)
            .dropDuplicates())


def object_load_latency(lines: DataFrame, manifest: DataFrame, prefix: str) -> DataFrame:
    """Per landing date: objects, how many a load committed, and how long that took.

    Latency is the first 'committed' manifest time minus the object's
    landing time, in hours; objects without a committed load are pending.
    Both sides are reduced to one row per object before they are joined.
    """
    objects = (lines.where(F.col("file_path").startswith(prefix))
               .groupBy("file_path").agg(F.max("landed_at").alias("landed_at")))
    committed = (manifest.where(F.col("status") == "committed")
                 .groupBy("file_path").agg(F.min("loaded_at").alias("committed_at")))
    hours = (F.unix_micros("committed_at") - F.unix_micros("landed_at")) / 3_600_000_000
    return (objects.join(committed, "file_path", "left")
            .groupBy(utc_date(F.col("landed_at")).alias("landing_date"))
            .agg(F.count(F.lit(1)).alias("num_objects"),
                 F.count("committed_at").alias("num_loaded"),
                 F.count_if(F.col("committed_at").isNull()).alias("num_pending"),
                 F.avg(hours).alias("avg_latency_hours"),
                 F.max(hours).alias("max_latency_hours")))


def page_path(page: Column) -> Column:
    """A page's path without query string or fragment, lower case, no trailing '/'
    (the root stays '/')."""
    bare = F.lower(F.regexp_replace(page, r"[?#].*$", ""))
    trimmed = F.regexp_replace(bare, r"/+$", "")
    return F.when(page.isNull(), None).when(trimmed == "", F.when(bare == "", "").otherwise("/")) \
            .otherwise(trimmed)


def page_path_variants(model: DataFrame) -> DataFrame:
    """Per normalised path: distinct raw page texts and the page loads they carry.

    Shows how many loads exact page matching splits off into variants.
    """
    per_page = (model.where(F.col("page").isNotNull())
                .groupBy("page").agg(F.count(F.lit(1)).alias("n")))
    return per_page.groupBy(page_path(F.col("page")).alias("page_path")).agg(
        F.count(F.lit(1)).alias("num_variants"), F.sum("n").alias("num_page_loads"))


def model_freshness(lines: DataFrame, manifest: DataFrame, builds: DataFrame, prefix: str) -> DataFrame:
    """Per landing day, how long objects waited for the first stored model that contains them.

    A build contains the objects that were staged when it started.  The build
    log has one row per build, so it is put in order in one task; objects find
    their build by the day they were staged on, not by comparison with all.
    """
    objects = lines.where(F.col("file_path").startswith(prefix)).groupBy("file_path").agg(F.min("landed_at").alias("landed"))
    staged = manifest.where("status = 'committed'").groupBy("file_path").agg(F.min("loaded_at").alias("staged"))
    objects = objects.join(staged, "file_path", "left").withColumn("day", utc_date(F.col("staged")))
    good = builds.where("status = 'succeeded' and finished_at is not null").groupBy("started_at").agg(F.min("finished_at").alias("finished"))
    # Objects staged after the build before started and before this one did are first in this one, or in a later one that was done sooner.
    order, first = Window.orderBy("started_at"), staged.agg(F.min("staged")).first()[0]
    spans = good.select("started_at", F.lag("started_at").over(order).alias("after"),
                        F.min("finished").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("finished"))
    since = F.coalesce("after", F.least(F.lit(first).cast("timestamp"), "started_at"))
    spans = spans.withColumn("day", F.explode(F.sequence(utc_date(since), utc_date(F.col("started_at")))))
    within = ((objects["day"] == spans["day"]) & (F.col("staged") <= F.col("started_at"))
              & (F.col("after").isNull() | (F.col("staged") > F.col("after"))))
    delay = (F.unix_micros("finished") - F.unix_micros("landed")) / _HOUR_MICROS
    return (objects.join(spans, within, "left").groupBy(utc_date(F.col("landed")).alias("landing_date"))
            .agg(F.count("*").alias("num_objects"), F.count("finished").alias("num_in_model"),
                 F.count_if(F.col("finished").isNull()).alias("num_waiting"),
                 F.avg(delay).alias("avg_delay_hours"), F.max(delay).alias("max_delay_hours")))
