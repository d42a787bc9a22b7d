"""The raw lake: JSON Lines files under one ``dt=YYYY-MM-DD`` folder per arrival day.

Writers only append; files already in the lake are never rewritten.  Readers
must bound the arrival day, and open only the day folders inside the bounds.
A streaming writer owns its own root, whose ``_spark_metadata`` log says
which files are committed; such a root is read through its log.  It holds the
readings and the receipts of each payload as two outputs.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.functions.json_lines import json_line
from fleetlake.functions.timestamps import parse_iso_utc
from fleetlake.functions.values import finite_or_null
from fleetlake.schemas import READINGS
from fleetlake.session import as_date, use_utc
from fleetlake.sources.files import day_folders, exists

# What a raw line holds: ts stays text until it is parsed as an ISO instant.
LINE_SCHEMA = "device_id STRING, ts STRING, value STRING"
JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
# Parsed as the first element of an array that a fixed second one closes, a
# line holds exactly one object: more values or text after it change the array.
CLOSING = ',{"closes":true}]'
# The outputs of a streaming writer.
LINES, RECEIPTS = "lines", "receipts"


def write_raw(
    readings: DataFrame, root: str, prefix: str = "raw", max_lines_per_file: int = 1_000_000
) -> None:
    """Append readings as JSON Lines under ``<root>/<prefix>/dt=<day>/``.

    One compact object per line with keys device_id, ts, value; ``dt`` is
    only in the folder name.  Appending adds new files beside the old ones.
    Lines are rebalanced by day first: small days come together in one file,
    and large ones are split, so the number of files follows the data.
    """
    use_utc(readings.sparkSession)
    lines = readings.select(
        "dt", json_line(F.col("device_id"), F.col("ts"), F.col("value")).alias("value")
    )
    (
        lines.hint("rebalance", F.col("dt"))
        .write.mode("append")
        .option("maxRecordsPerFile", max_lines_per_file)
        .partitionBy("dt")
        .text(f"{root.rstrip('/')}/{prefix}")
    )


def require_day_bounds(first, last) -> tuple[date, date]:
    """Refuse a raw read without both arrival-day bounds, or with first > last."""
    if first is None or last is None:
        raise ValueError("a raw lake read needs both a first and a last arrival day")
    first, last = as_date(first), as_date(last)
    if first > last:
        raise ValueError(f"first day {first} is after last day {last}")
    return first, last


def require_partition_filter(raw: DataFrame, first, last) -> DataFrame:
    """Readings with ``first <= dt <= last``; refuses a read with no bounds."""
    first, last = require_day_bounds(first, last)
    return raw.where(F.col("dt").between(F.lit(first), F.lit(last)))


def _parse(lines: DataFrame, schema: str) -> DataFrame:
    """Lines (``value``, ``dt``) as readings; one that is not a JSON object fails the job.

    The check is part of the row filter, so that even a count can't skip it.
    """
    whole = F.concat(F.lit("["), F.col("value"), F.lit(CLOSING))
    parsed = F.from_json(whole, f"ARRAY<STRUCT<{schema}, closes: BOOLEAN>>", JSON_OPTIONS)
    parsed = lines.select("dt", "value", parsed.alias("r"))
    is_object = (
        F.col("value").rlike(r"^\s*\{") & (F.size("r") == 2) & F.get("r", F.lit(1))["closes"]
    )
    message = F.concat(F.lit("not a JSON object in the raw lake: "), F.substring("value", 1, 200))
    checked = parsed.where(
        F.when(is_object, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    )
    reading = F.get("r", F.lit(0))
    return checked.select(
        reading["device_id"].cast("string").alias("device_id"),
        parse_iso_utc(reading["ts"].cast("string")).alias("ts"),
        finite_or_null(reading["value"].try_cast("double")).alias("value"),
        F.col("dt").cast("date").alias("dt"),
    )


def _detected(found: StructType) -> str:
    """The line schema with the field types found in the data; a field no line has is text."""
    kinds = {f.name: f.dataType.simpleString() for f in found.fields}
    return ", ".join(f"{name}: {kinds.get(name, 'string')}" for name in ("device_id", "ts", "value"))


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], READINGS)


def _read_root(spark, base, first, last, infer: bool) -> DataFrame | None:
    # A streaming root is read through its commit log and pruned by dt.
    streamed = exists(spark, f"{base}/_spark_metadata")
    folders = base if streamed else [path for _, path in day_folders(spark, base, first, last)]
    if not folders:
        return None
    reader = spark.read if streamed else spark.read.option("basePath", base)
    schema = LINE_SCHEMA
    if infer:
        try:
            schema = _detected(reader.options(**JSON_OPTIONS).json(folders).schema)
        except AnalysisException as err:
            if "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
    lines = reader.text(folders)
    if "dt" not in lines.columns:  # the day folders hold no files
        return None
    if "output" in lines.columns:
        lines = lines.where(F.col("output") == LINES)
    return _parse(lines.where(F.col("dt").between(F.lit(first), F.lit(last))), schema)


def _scan(spark, roots, first, last, prefix, infer) -> DataFrame:
    first, last = require_day_bounds(first, last)
    roots = [roots] if isinstance(roots, str) else list(roots)
    parts = []
    for root in roots:
        base = f"{root.rstrip('/')}/{prefix}"
        if not exists(spark, root):
            raise FileNotFoundError(root)
        if not exists(spark, base):
            continue
        df = _read_root(spark, base, first, last, infer)
        if df is not None:
            parts.append(df)
    if not parts:
        return _empty(spark)
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


def scan_raw(
    spark: SparkSession, roots: str | list[str], first, last, prefix: str = "raw"
) -> DataFrame:
    """Read the raw lake with a fixed schema between two arrival days, inclusive.

    ``roots`` is one lake root or several (a batch root and a stream root);
    their rows are unioned.  Only ``<root>/<prefix>/dt=`` folders in range are
    opened.  ``ts`` is parsed as a UTC instant; NaN, Infinity and null values
    give null, as do other texts than numbers and missing fields.  A line that
    is not a JSON object fails the scan.
    """
    return _scan(spark, roots, first, last, prefix, infer=False)


def infer_raw(
    spark: SparkSession, roots: str | list[str], first, last, prefix: str = "raw"
) -> DataFrame:
    """The same scan with the line schema detected from the files.

    Detected types are brought to the lake's: ts to an instant, value to a
    double even on days of whole numbers.  Empty or missing day folders add
    no rows; a missing lake root is an error.  Detection reads the data an
    extra time, so ``scan_raw`` is the one to use for large ranges.
    """
    return _scan(spark, roots, first, last, prefix, infer=True)
