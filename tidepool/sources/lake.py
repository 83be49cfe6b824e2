"""The raw event lake.

Objects live at ``raw/<event>/<version>/<year>/<month>/<day>/<name>.jsonl``;
the date folder is the landing date, unpadded.  The lake is read as a
DataFrame of lines, one row per line of every object:

    file_path  string     object key below the lake root
    line_no    int        1-based line number in the object
    body       string     the line text
    landed_at  timestamp  when the object was written

That frame is what both a listing-plus-text table of the lake and a text
scan of real files give, so every operator downstream works on either.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.keys import field_names
from tidepool.functions.text import LINE_WHITE_SPACE, is_blank

LINE_COLUMNS = ("file_path", "line_no", "body", "landed_at")
CORRUPT_COLUMN = "_corrupt_record"

TEXT_MAP = "map<string,string>"

#: Parse options for lake lines: standard JSON only (Spark also accepts single
#: quotes and NaN/Infinity unless told not to).
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored listing of lake lines (Parquet with LINE_COLUMNS)."""
    return spark.read.parquet(path)


def read_text_objects(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Read real JSON Lines objects under ``root/prefix`` as lake lines.

    Each object is read whole (one row per file, so a task holds at most
    one object at a time) and split at line feeds, which gives exact line
    numbers; a carriage return before a line feed is dropped, and the empty
    piece after a final line feed is not a line.  file_path is the object
    key relative to ``root`` ('raw/...'), landed_at the object's
    modification time.
    """
    base = root.rstrip("/")
    scan = (spark.read.option("recursiveFileLookup", "true")
            .text(f"{base}/{prefix}", wholetext=True))
    uri = F.col("_metadata.file_path")
    text = F.regexp_replace(F.col("value"), r"\n$", "")
    objects = scan.select(
        F.regexp_extract(uri, r"(raw/.*)$", 1).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.when(F.col("value") == "", F.array().cast("array<string>"))
         .otherwise(F.split(text, "\n", -1)).alias("lines"))
    return objects.select(
        "file_path", F.posexplode("lines").alias("pos", "raw"), "landed_at").select(
        "file_path", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace(F.col("raw"), "\r$", "").alias("body"), "landed_at")


def read_text_lines(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Lines of all files under ``root/prefix``, at any depth, without their numbers: (file_path, body, landed_at).

    Line feeds, carriage returns and both together end a line.  Tasks share a
    large file, so no task or row holds a whole one.
    """
    uri = F.col("_metadata.file_path")
    key = F.substring(uri, F.instr(uri, prefix), F.length(uri))
    return (spark.read.option("recursiveFileLookup", "true").text(f"{root.rstrip('/')}/{prefix}")
            .select(key.alias("file_path"), F.col("value").alias("body"), F.col("_metadata.file_modification_time").alias("landed_at")))


def read_jsonl(spark: SparkSession, root: str, event: str, version: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read every JSON Lines object under ``root/raw/<event>/<version>/`` at any depth.

    Folder names never become columns.  Without a schema Spark infers one
    (an extra pass over the files) with every value read as text; a line
    that is not a JSON object lands in ``_corrupt_record``.
    """
    reader = (spark.read.option("recursiveFileLookup", "true")
              .option("primitivesAsString", "true")
              .option("columnNameOfCorruptRecord", CORRUPT_COLUMN))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(f"{root.rstrip('/')}/{object_prefix(event, version)}")


def object_prefix(event: str, version: str | None = None) -> str:
    """Key prefix of one event, or of one version of it."""
    return f"raw/{event}/" + (f"{version}/" if version else "")


def records(lines: DataFrame, event: str = "page_load", version: str | None = "v1") -> DataFrame:
    """Lines of the event's objects that are records: not empty, not only white space.

    The prefix test is a StringStartsWith filter that Parquet scans push down.
    """
    return lines.where(
        F.col("file_path").startswith(object_prefix(event, version)) & ~is_blank(F.col("body"))
    )


def folder_version(file_path: Column) -> Column:
    """The path segment after ``raw/<event>/``, e.g. 'v2'."""
    return F.split_part(file_path, F.lit("/"), F.lit(3))


def object_folder(file_path: Column) -> Column:
    """The object key up to, not including, its last '/'."""
    return F.regexp_extract(file_path, r"^(.*)/[^/]*$", 1)


def object_uri(lake_uri: str, file_path: Column) -> Column:
    """URI of an object: the lake URI, '/', then the object key."""
    return F.concat(F.lit(lake_uri.rstrip("/") + "/"), file_path)


# --------------------------------------------------------------------------
# JSON envelopes
# --------------------------------------------------------------------------

def _string_struct(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


@dataclass(frozen=True)
class EnvelopeSchema:
    """Keys of an event envelope; every value is read as text."""

    metadata: tuple[str, ...] = ("name", "timestamp", "version")
    payload: tuple[str, ...] = ("browser", "page", "user_name")

    def struct(self) -> T.StructType:
        """Schema to parse a line with: fields are named as the JSON keys are."""
        return T.StructType([T.StructField("metadata", _string_struct(sorted(self.metadata))),
                             T.StructField("payload", _string_struct(sorted(self.payload))),
                             T.StructField(CORRUPT_COLUMN, T.StringType())])

    def stored(self) -> T.StructType:
        """Schema of the result: keys that differ only in case have field names that differ in more."""
        return T.StructType([T.StructField("metadata", _string_struct(field_names(sorted(self.metadata)))),
                             T.StructField("payload", _string_struct(field_names(sorted(self.payload)))),
                             T.StructField(CORRUPT_COLUMN, T.StringType())])


#: A key's end and a number with a fraction or an exponent.  Within a text every quotation mark follows a backslash.
_INEXACT_NUMBER = r'((?<!\\)"\s*:\s*)(-?\d+(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+))(?=\s*[,}])'


def exact_numbers(body: Column) -> Column:
    """The line with such numbers as texts, since the parser would write 1.10 as 1.1.

    Lines with further objects inside of the payload stay as they are, as these are kept as JSON.
    """
    return F.when(body.rlike(_INEXACT_NUMBER) & ~body.rlike(r"(?:\{[^{]*+){4}"), F.regexp_replace(body, _INEXACT_NUMBER, '$1"$2"')).otherwise(body)


def parse_envelope(body: Column, schema: EnvelopeSchema = EnvelopeSchema()) -> Column:
    """Permissive JSON parse of a line into the envelope schema.

    A line that is not a JSON object (for example one cut short) gets its
    text in ``_corrupt_record``; Spark may still have filled the fields it
    read before the break, which with_envelope clears.  Numbers and other
    non-text values are kept as their JSON text; a missing key or JSON null
    gives NULL.
    """
    return F.from_json(body, schema.struct(), {"mode": "PERMISSIVE",
                                               "columnNameOfCorruptRecord": CORRUPT_COLUMN,
                                               **STRICT_JSON})


def with_envelope(df: DataFrame, schema: EnvelopeSchema = EnvelopeSchema(),
                  keep: tuple[str, ...] = (), alias: str = "env") -> DataFrame:
    """Select ``keep`` columns and the parsed envelope of ``body`` as ``alias``.

    Fields are NULL when the line is not a JSON object, and metadata or
    payload is NULL when it is there but not itself an object.  The parse is
    its own projection that the field selection refers to, so the optimizer
    keeps one parse per line instead of inlining it into every field.
    """
    raw = df.select(*keep, F.col("body").alias("_line"), parse_envelope(F.col("body"), schema).alias("_raw"),
                    F.when(~ends_as_object(F.col("body")), F.col("body")).alias("_trailing"))
    # Few lines have a value that may have been a number: they are read again, if its text can have changed.
    fields = []
    for name in ("metadata", "payload"):
        found, stored = F.col(f"_raw.{name}"), schema.stored()[name].dataType
        if stored != schema.struct()[name].dataType:        # keys that differ only in case
            found = found.cast(stored)
        fields += [found[field] for field in stored.names]
    number = reduce(or_, (F.coalesce(F.substring(f, 1, 1).isin(*"-0123456789") & ~F.contains(f, F.lit(":")), F.lit(False)) for f in fields), F.lit(False))
    raw = raw.select(*keep, "_line", F.when(number, parse_envelope(exact_numbers(F.col("_line")), schema)).otherwise(F.col("_raw")).alias("_raw"), "_trailing")
    # Spark's parser stops after the first value, so text after the object
    # is caught by the line not ending in '}'.
    refused = F.when(F.col(f"_raw.{CORRUPT_COLUMN}").isNotNull(), F.col("_line")).otherwise(F.col("_trailing"))
    # An object whose metadata or payload is something else is refused as a whole: those few lines are read again.
    again = F.when(refused.isNotNull() & F.col("_trailing").isNull(), F.from_json(exact_numbers(F.col("_line")), TEXT_MAP, STRICT_JSON))
    both = raw.select(*keep, "_raw", refused.alias("_refused"), again.alias("_top"))

    def part(name: str) -> Column:
        stored = schema.stored()[name].dataType
        keys = F.from_json(F.col("_top")[name], TEXT_MAP, STRICT_JSON)
        values = [keys[key].alias(field) for key, field in zip(schema.struct()[name].dataType.names, stored.names)]
        out = F.when(F.col("_refused").isNull(), F.col(f"_raw.{name}").cast(stored))
        return (out.when(keys.isNotNull(), F.struct(*values)) if values else out).alias(name)

    corrupt = F.when(F.col("_top").isNull(), F.col("_refused")).alias(CORRUPT_COLUMN)
    return both.select(*keep, F.struct(part("metadata"), part("payload"), corrupt).alias(alias))


def ends_as_object(body: Column) -> Column:
    """True when the line, trailing white space removed, ends with '}'.

    Only lines whose last character is not '}' are trimmed, so the usual
    line costs one character comparison.
    """
    return F.when(body.endswith("}"), F.lit(True)).otherwise(
        F.rtrim(body, F.lit(LINE_WHITE_SPACE)).endswith("}"))


def infer_envelope_schema(recs: DataFrame) -> EnvelopeSchema:
    """Find the keys that records carry in metadata and payload.

    One parse per record reads metadata and payload as maps.  Records are
    reduced to their distinct key lists, and those to distinct keys, before
    anything reaches the driver.  Keys beside metadata and payload are no
    part of the envelope.
    """
    env = F.from_json("body", "metadata map<string,string>, payload map<string,string>", STRICT_JSON)
    # The parse is a projection of its own, so that both parts come from one.
    lists = recs.select(env.alias("env")).select(
        F.array(*(F.sort_array(F.map_keys(F.col("env")[part])) for part in ("metadata", "payload"))).alias("keys")).distinct()
    found = lists.select(F.posexplode("keys").alias("part", "keys")).select("part", F.explode("keys").alias("key")).distinct().collect()
    # Parquet cannot store an empty struct: with no keys found (no records,
    # or none that is an object) the declared envelope fields are used.
    declared = EnvelopeSchema()
    return EnvelopeSchema(metadata=tuple(sorted(r.key for r in found if r.part == 0)) or declared.metadata,
                          payload=tuple(sorted(r.key for r in found if r.part == 1)) or declared.payload)


def nested_records(recs: DataFrame, schema: EnvelopeSchema | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Records as nested rows: metadata, payload and _corrupt_record.

    Without a schema it is inferred from the records first (one extra pass).
    ``keep`` names line columns to carry along, e.g. file_path.
    """
    schema = schema or infer_envelope_schema(recs)
    return with_envelope(recs, schema, keep, "_env").select(*keep, "_env.*")


# --------------------------------------------------------------------------
# Landing new objects
# --------------------------------------------------------------------------

def dated_folder(event: str, version: str, ingest_date: date) -> str:
    """``raw/<event>/<version>/<year>/<month>/<day>`` with unpadded month and day."""
    return f"raw/{event}/{version}/{ingest_date.year}/{ingest_date.month}/{ingest_date.day}"


def land_jsonl(lines: DataFrame, lake_root: str, event: str, version: str,
               ingest_date: date, rows_per_file: int = 1000) -> str:
    """Append text lines as new JSON Lines objects to the dated folder.

    ``lines`` has one string column ``body``; each row is written byte for
    byte, UTF-8, as one line.  Objects hold at most ``rows_per_file`` lines
    and get new unique names from the writer, so reruns add objects and never
    replace existing ones.  Returns the folder's full path.
    """
    folder = f"{lake_root.rstrip('/')}/{dated_folder(event, version, ingest_date)}"
    (lines.select(F.col("body").alias("value"))
          .write.mode("append")
          .option("maxRecordsPerFile", rows_per_file)
          .option("lineSep", "\n")
          .option("encoding", "UTF-8")
          .text(folder))
    return folder


def object_names(spark: SparkSession, folder: str) -> DataFrame:
    """Object names (file_name) currently in a folder; empty if it is absent.

    Only the listing is read: the binary-file source skips file contents
    when they are not selected.
    """
    try:
        return (spark.read.format("binaryFile").load(folder)
                .select(F.col("_metadata.file_name").alias("file_name")))
    except Exception as exc:  # an absent folder has no objects
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], "file_name string")
