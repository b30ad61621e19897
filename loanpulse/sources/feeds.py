"""Validate raw JSON feed records and turn accepted files into typed rows.

A feed record is one line of a feed file: ``(record_id, feed, file_name,
line_no, received_at, body)``. A record is valid when its body is one JSON
object, every required key is present (null allowed), every present non-null
value converts to its column type without loss, no string exceeds its length
limit, and its primary key is non-null and unique within the file. A file is
accepted only when all of its records are valid.

Everything runs as column expressions over the records, plus one aggregation
per file and key, so files are validated in parallel and no record passes
through the driver.

Lossless conversion is judged on the value's exact text. Spark's JSON reader
re-prints floating-point numbers through ``double`` when a field is read as
text, so the exact digits of numeric tokens are taken from the body itself
(anchored on the key); strings, nulls and other tokens use the parsed value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanpulse import schemas
from loanpulse.functions.columns import converts_losslessly
from loanpulse.schemas import FeedSpec

_INTEGER_TEXT = r"^-?[0-9]+$"

REPORT_COLUMNS = [
    "file_name", "feed", "n_records", "n_malformed", "n_missing_key", "n_bad_type",
    "n_too_long", "n_bad_key", "accepted",
]


def _number_token(field: str):
    """Exact text of a JSON number value of ``field`` in the body, or '' when it is not a number."""
    pattern = r'(?<!\\)"' + field + r'"\s*:\s*(-?[0-9][0-9.eE+\-]*)'
    return F.regexp_extract(F.col("body"), pattern, 1)


def parse_feed(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per record of ``spec.feed`` with per-field text, checks and typed values.

    Output columns: the record columns, ``malformed``, ``missing_keys``,
    ``bad_type_fields``, ``too_long_fields``, ``key_value``, ``key_null`` and
    one typed column per feed field.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in spec.fields.fields])
    base = records.where(F.col("feed") == spec.feed)
    trimmed = F.trim(F.col("body"))
    keys = F.json_object_keys("body")
    objects = F.size(F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<string>"))
    malformed = keys.isNull() | (F.coalesce(objects, F.lit(0)) != 1) | ~trimmed.startswith("{") | ~trimmed.endswith("}")
    parsed = base.select(
        "record_id",
        "feed",
        "file_name",
        "line_no",
        "received_at",
        malformed.alias("malformed"),
        F.when(~malformed, keys).alias("_keys"),
        F.from_json("body", text_schema).alias("_v"),
        *[_number_token(f.name).alias("_num_" + f.name) for f in spec.fields.fields if not isinstance(f.dataType, (T.StringType, T.TimestampNTZType))],
    )

    raw = {}
    for f in spec.fields.fields:
        parsed_text = F.col("_v." + f.name)
        if isinstance(f.dataType, (T.StringType, T.TimestampNTZType)):
            raw[f.name] = parsed_text
        else:
            token = F.col("_num_" + f.name)
            # The exact digits are used only when they agree with the parsed top-level value,
            # so a same-named key inside a nested object cannot stand in for it.
            agrees = (token != "") & (token.try_cast("double") == parsed_text.try_cast("double"))
            raw[f.name] = F.when(parsed_text.isNotNull(), F.when(agrees, token).otherwise(parsed_text))

    required = F.array(*[F.lit(k) for k in spec.required])
    missing = F.when(~F.col("malformed"), F.array_except(required, F.col("_keys")))
    bad_type = F.array(
        *[F.when(raw[f.name].isNotNull() & ~converts_losslessly(raw[f.name], f.dataType), F.lit(f.name)) for f in spec.fields.fields]
    )
    too_long = F.array(
        *[F.when(F.length(raw[name]) > limit, F.lit(name)) for name, limit in spec.limits.items()]
    )
    key_raw = raw[spec.key]
    key_value = F.when(key_raw.rlike(_INTEGER_TEXT), key_raw.try_cast("long"))
    typed = [
        F.when(converts_losslessly(raw[f.name], f.dataType), raw[f.name].try_cast(f.dataType)).alias(f.name)
        for f in spec.fields.fields
    ]
    return parsed.select(
        "record_id",
        "feed",
        "file_name",
        "line_no",
        "received_at",
        "malformed",
        missing.alias("missing_keys"),
        F.when(~F.col("malformed"), F.filter(bad_type, lambda x: x.isNotNull())).alias("bad_type_fields"),
        F.when(~F.col("malformed"), F.filter(too_long, lambda x: x.isNotNull())).alias("too_long_fields"),
        F.when(~F.col("malformed"), key_value).alias("key_value"),
        (~F.col("malformed") & key_raw.isNull()).alias("key_null"),
        *typed,
    )


def file_report(parsed: DataFrame) -> DataFrame:
    """One row per file of parsed records: how many break each rule, and whether the file is accepted.

    Records are counted per key first, which combines before the shuffle and tells repeated keys.
    """
    ok = ~F.col("malformed")
    rules = {
        "n_records": F.lit(True),
        "n_malformed": F.col("malformed"),
        "n_missing_key": ok & (F.size("missing_keys") > 0),
        "n_bad_type": ok & (F.size("bad_type_fields") > 0),
        "n_too_long": ok & (F.size("too_long_fields") > 0),
        "n_null_key": ok & F.col("key_null"),
    }
    per_key = parsed.groupBy("file_name", "feed", "key_value").agg(*(F.count_if(broken).alias(name) for name, broken in rules.items()))
    repeated = F.when(F.col("key_value").isNotNull() & (F.col("n_records") > 1), F.col("n_records")).otherwise(F.lit(0))
    counts = per_key.groupBy("file_name", "feed").agg(
        *(F.sum(name).alias(name) for name in rules if name != "n_null_key"), F.sum(F.col("n_null_key") + repeated).alias("n_bad_key")
    )
    accepted = reduce(lambda a, b: a & b, [F.col(c) == 0 for c in REPORT_COLUMNS[3:-1]])
    return counts.select(*REPORT_COLUMNS[:-1], accepted.alias("accepted"))


def ingest_file_report(records: DataFrame) -> DataFrame:
    """One row per feed file: record counts per broken rule and whether the file is accepted."""
    parts = [file_report(parse_feed(records, spec)) for spec in schemas.FEEDS.values()]
    return reduce(DataFrame.unionByName, parts)


def rows_of_accepted_files(parsed: DataFrame, report: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed rows of the files that ``report`` accepts, plus ``file_name``, ``line_no`` and ``received_at``.

    Only the names of rejected files are joined to the records; they are few
    enough that adaptive execution sends them to every task.
    """
    rejected = report.where(~F.col("accepted")).select("file_name")
    fields = [f.name for f in spec.fields.fields]
    return parsed.join(rejected, "file_name", "left_anti").select(*fields, "file_name", "line_no", "received_at")


def accepted_rows(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed rows of every accepted file of ``spec.feed``; a file is accepted when none of its records breaks a rule."""
    parsed = parse_feed(records, spec)
    return rows_of_accepted_files(parsed, file_report(parsed), spec)


def ingest_loan_applications(records: DataFrame) -> DataFrame:
    return accepted_rows(records, schemas.APPLICATION_FEED).drop("received_at")


def ingest_transactions(records: DataFrame) -> DataFrame:
    return accepted_rows(records, schemas.TRANSACTION_FEED).drop("received_at")


def ingest_required_fields(records: DataFrame) -> DataFrame:
    """One row per (record, missing required key); malformed bodies are skipped."""
    parts = [
        parse_feed(records, spec)
        .where(~F.col("malformed"))
        .select("record_id", "file_name", F.explode("missing_keys").alias("missing_key"))
        for spec in schemas.FEEDS.values()
    ]
    return reduce(DataFrame.unionByName, parts)


def ingest_type_contract(records: DataFrame) -> DataFrame:
    """One row per (record, field, problem) for values that fail their type or length."""
    parts = []
    for spec in schemas.FEEDS.values():
        parsed = parse_feed(records, spec).where(~F.col("malformed"))
        problems = F.concat(
            F.transform("bad_type_fields", lambda f: F.struct(f.alias("field"), F.lit("type").alias("problem"))),
            F.transform("too_long_fields", lambda f: F.struct(f.alias("field"), F.lit("length").alias("problem"))),
        )
        parts.append(
            parsed.select("record_id", "file_name", F.explode(problems).alias("p")).select(
                "record_id", "file_name", "p.field", "p.problem"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def ingest_primary_key(records: DataFrame) -> DataFrame:
    """Null or repeated primary keys per file, with their number of records."""
    parts = []
    for spec in schemas.FEEDS.values():
        parsed = parse_feed(records, spec).where(~F.col("malformed") & (F.col("key_null") | F.col("key_value").isNotNull()))
        grouped = parsed.groupBy("file_name", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(grouped.where(F.col("key_value").isNull() | (F.col("occurrences") > 1)))
    return reduce(DataFrame.unionByName, parts)


def read_feed_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Feed records from files on disk, ready for validation.

    A file holds either JSON Lines (one record per line) or one JSON array of
    records, possibly indented over many lines. Files of lines are split, so one
    large file feeds many tasks; an array is read by one task and can have up to 128 MB.
    Numbers keep all their digits. ``line_no`` is the line, or the record's position in
    its array, from 1; ``received_at`` is the file's modification time.

    An array that cannot be read, because it is cut off or repeats a field within a
    record, gives a single record with a null body, which validation rejects. Empty
    files and empty arrays have no records.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("body"),
    )
    some = F.trim("body") != ""
    opening = F.min(F.when(some, F.struct("block", "at", F.left(F.ltrim("body"), F.lit(1)).alias("mark")))).alias("opening")
    blocks = lines.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), opening)
    arrays = [r["path"] for r in blocks.groupBy("path").agg(F.min("opening").alias("opening")).where("opening.mark = '['").collect()]
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    numbered = lines.join(blocks.select("path", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), ["path", "block"])
    records = numbered.where(some & ~F.col("path").isin(arrays)).select("file_name", "received_at", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "body")
    if arrays:
        whole = spark.read.format("binaryFile").load(arrays).select(
            F.element_at(F.split("path", "/"), -1).alias("file_name"),
            F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
            F.expr("try_variant_get(try_parse_json(decode(content, 'UTF-8')), '$', 'array<variant>')").alias("items"),
        )
        items = F.coalesce(F.transform("items", lambda item: F.to_json(item)), F.array(F.lit(None).cast("string")))
        records = records.unionByName(whole.select("file_name", "received_at", F.posexplode(items).alias("line_no", "body")).withColumn("line_no", F.col("line_no").cast("long") + 1))
    return records.select(
        F.xxhash64("file_name", "line_no").alias("record_id"), F.lit(feed).alias("feed"), "file_name", F.col("line_no").cast("int").alias("line_no"), "received_at", "body"
    )
