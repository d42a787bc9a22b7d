"""Validation of ingest payloads.

A payload is one received batch: ``batch_id``, ``received_at`` and the request
``body``.  A body is usable when it is a JSON object whose ``metrics`` is an
array (other keys are ignored).  Every element must be an object with a
``device_id`` string, a ``ts`` in an accepted time form and a numeric
``value``; one bad element rejects the whole batch, an empty list is refused,
and nothing is deduplicated.

The body is parsed once with ``from_json`` into an array of variants, and all
checks are built-in expressions over that array (``transform``, ``forall``,
``schema_of_variant``), so validation is a single map-only stage with no
Python in the loop and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.timestamps import (
    DECIMAL_NUMBER,
    arrival_date,
    batch_key,
    epoch_in_range,
    epoch_instant,
    epoch_number,
    is_numeric_variant,
    parse_iso_utc,
)
from fleetlake.functions.values import value_accepted, value_from_parts
from fleetlake.session import use_utc

# A body wrapped as the first element of an array whose second, fixed
# element closes it: the array must hold exactly these two objects.
WRAPPED_SCHEMA = "ARRAY<STRUCT<metrics: ARRAY<VARIANT>>>"
SENTINEL = ',{"metrics":[]}]'
# Single quotes are not JSON; NaN and Infinity tokens are read as numbers.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

# Number tokens that the parser takes besides NaN, Infinity and -Infinity, and
# what may stand before them outside of strings, which are cut out first.
STRINGS = r'"(?:[^"\\]|\\.)*+"'
EXTRA_TOKENS = r"[+]Infinity|[+-]INF\b"

OK, EMPTY, INVALID = "ok", "empty", "invalid"


# Elements are checked in stages, each a ``transform`` over the array.  Spark
# evaluates lambda bodies without common-subexpression elimination, so every
# costly step (variant lookups, type names, regex gates, casts) gets its own
# stage and later stages only read its struct fields.


def _field_variants(e: Column) -> Column:
    return F.struct(
        e.alias("e"),
        F.try_variant_get(e, "$.device_id", "variant").alias("dev"),
        F.try_variant_get(e, "$.ts", "variant").alias("ts"),
        F.try_variant_get(e, "$.value", "variant").alias("value"),
    )


def _field_kinds(f: Column) -> Column:
    dev, ts, value = f["dev"], f["ts"], f["value"]
    has_field = dev.isNotNull() | ts.isNotNull() | value.isNotNull()
    return F.struct(
        F.when(has_field, F.lit(True))
        .otherwise(F.coalesce(F.schema_of_variant(f["e"]).startswith("OBJECT"), F.lit(False)))
        .alias("is_object"),
        F.schema_of_variant(dev).alias("dev_kind"),
        F.try_variant_get(dev, "$", "string").alias("dev_text"),
        F.schema_of_variant(ts).alias("ts_kind"),
        F.try_variant_get(ts, "$", "string").alias("ts_text"),
        F.schema_of_variant(value).alias("value_kind"),
        F.try_variant_get(value, "$", "string").alias("value_text"),
        F.try_variant_get(value, "$", "double").alias("value_number"),
    )


def _field_values(k: Column) -> Column:
    ts_kind, ts_text = k["ts_kind"], k["ts_text"]
    epoch = is_numeric_variant(ts_kind) | ((ts_kind == "STRING") & ts_text.rlike(DECIMAL_NUMBER))
    dev_ok = F.coalesce(k["dev_kind"] == "STRING", F.lit(False))
    return F.struct(
        k["is_object"].alias("is_object"),
        dev_ok.alias("device_ok"),
        F.when(dev_ok, k["dev_text"]).alias("device_id"),
        F.when(epoch, epoch_number(ts_text)).alias("epoch"),
        F.when(~epoch & (ts_kind == "STRING"), parse_iso_utc(ts_text)).alias("iso"),
        value_from_parts(k["value_kind"], k["value_text"], k["value_number"]).alias("value"),
        value_accepted(k["value_kind"], k["value_text"]).alias("value_ok"),
    )


def _field_checks(v: Column) -> Column:
    x = v["epoch"]
    epoch_ok = F.coalesce(epoch_in_range(x), F.lit(False))
    ts_ok = v["is_object"] & (epoch_ok | v["iso"].isNotNull())
    device_ok = v["is_object"] & v["device_ok"]
    value_ok = v["is_object"] & v["value_ok"]
    return F.struct(
        v["is_object"].alias("is_object"),
        v["device_id"].alias("device_id"),
        F.when(epoch_ok, epoch_instant(x)).otherwise(v["iso"]).alias("ts"),
        v["value"].alias("value"),
        device_ok.alias("device_ok"),
        ts_ok.alias("ts_ok"),
        value_ok.alias("value_ok"),
        (device_ok & ts_ok & value_ok).alias("ok"),
    )


def check_readings(metrics: Column) -> Column:
    """Coerce every element of a ``metrics`` array and record which fields pass.

    Each element becomes a struct: is_object, device_id, ts, value, and the
    flags device_ok, ts_ok, value_ok and ok.
    """
    stages = F.transform(metrics, _field_variants)
    for stage in (_field_kinds, _field_values, _field_checks):
        stages = F.transform(stages, stage)
    return stages


def check_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with their parsed readings, status and accepted count.

    Adds ``body_ok`` (a JSON object with a metrics array), ``readings`` (one
    checked struct per element, null when the body is unusable), ``status``
    (``invalid`` first, then ``empty``, else ``ok``) and ``count`` (elements
    accepted: all of them when ok, else 0).
    """
    # The body is parsed as the first element of an array closed by a fixed
    # second element.  A usable body is exactly one object: a second value,
    # or text after it, fails the parse or changes the number of elements
    # (the parser stops at the array's end and would skip what follows).
    wrapped = F.from_json(
        F.concat(F.lit("["), F.col("body"), F.lit(SENTINEL)), WRAPPED_SCHEMA, JSON_OPTIONS
    )
    body = F.col("body")
    suspect = body.contains("+Infinity") | body.contains("INF")
    extra = F.when(suspect, F.regexp_replace(body, STRINGS, "").rlike(EXTRA_TOKENS)).otherwise(F.lit(False))
    metrics = F.when((F.size(wrapped) == 2) & ~extra, wrapped.getItem(0).getField("metrics"))
    use_utc(payloads.sparkSession)
    # The checks run inside a one-row generator: Catalyst does not push
    # filters on the status into a generator, so the checks run once per
    # payload, after any repartition, instead of being inlined into every
    # filter that reads the status.
    checks = F.array(F.struct(check_readings(metrics).alias("readings")))
    parsed = payloads.select("*", F.inline(checks))
    readings = F.col("readings")
    body_ok = readings.isNotNull()
    all_ok = F.forall(readings, lambda r: r.getField("ok"))
    status = (
        F.when(~body_ok | ~all_ok, F.lit(INVALID))
        .when(F.size(readings) == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    return (
        parsed.withColumn("body_ok", body_ok)
        .withColumn("status", status)
        .withColumn(
            "count", F.when(F.col("status") == OK, F.size(readings)).otherwise(0).cast("bigint")
        )
    )


def _elements(checked: DataFrame, *keep: str) -> DataFrame:
    return checked.select(*keep, F.posexplode("readings").alias("position", "r"))


def validate_readings(payloads: DataFrame) -> DataFrame:
    """One row per element of every usable body, with the coerced fields.

    Columns: batch_id, received_at, position (from 0), device_id, ts, value,
    ok.  Payload rows with an unusable body give no rows.
    """
    return _elements(check_payloads(payloads), "batch_id", "received_at").select(
        "batch_id",
        "received_at",
        "position",
        F.col("r.device_id").alias("device_id"),
        F.col("r.ts").alias("ts"),
        F.col("r.value").alias("value"),
        F.col("r.ok").alias("ok"),
    )


def to_utc(payloads: DataFrame) -> DataFrame:
    """Each object element's time as a UTC instant: batch_id, position, ts_utc."""
    return (
        _elements(check_payloads(payloads), "batch_id")
        .where("r.is_object")
        .select("batch_id", "position", F.col("r.ts").alias("ts_utc"))
    )


def coerce_value(payloads: DataFrame) -> DataFrame:
    """Each object element's value as a double: batch_id, position, value, accepted."""
    return (
        _elements(check_payloads(payloads), "batch_id")
        .where("r.is_object")
        .select(
            "batch_id",
            "position",
            F.col("r.value").alias("value"),
            F.col("r.value_ok").alias("accepted"),
        )
    )


def reject_invalid_batches(checked: DataFrame) -> DataFrame:
    """Payload rows rejected as invalid, with their own columns."""
    return checked.where(F.col("status") == INVALID).select("batch_id", "received_at", "body")


def reject_empty_batches(checked: DataFrame) -> DataFrame:
    """Payload rows refused because their list of readings is empty."""
    return checked.where(F.col("status") == EMPTY).select("batch_id", "received_at")


def assign_arrival_day(df: DataFrame) -> DataFrame:
    """The late-data rule: ``dt`` is the UTC day the batch arrived.

    No watermark applies: late and future readings are never dropped, they
    count under the day their batch arrived.
    """
    return df.withColumn("dt", arrival_date(F.col("received_at")))


def project_readings(df: DataFrame) -> DataFrame:
    """Keep only the declared reading fields and the batch columns."""
    return df.select("batch_id", "received_at", "position", "device_id", "ts", "value")


def flatten_batches(checked: DataFrame) -> DataFrame:
    """One row per reading of each accepted payload, in body order.

    Only the declared fields are kept, and ``dt`` is the UTC day the batch
    arrived, never the reading's own day.
    """
    elements = _elements(checked.where(F.col("status") == OK), "batch_id", "received_at")
    readings = elements.select("batch_id", "received_at", "position", "r.device_id", "r.ts", "r.value")
    return assign_arrival_day(project_readings(readings))


def receipt_key(prefix: str) -> Column:
    """The lake object that an accepted payload is acknowledged under; null for others."""
    return F.when(F.col("status") == OK, batch_key(prefix, F.col("received_at"), F.col("batch_id")))


def ingest_receipts(checked: DataFrame, prefix: str = "raw") -> DataFrame:
    """One acknowledgement per payload row: batch_id, status, key, count.

    The key names the lake object an accepted batch is acknowledged under; it
    is null for refused batches, whose count is 0.
    """
    return checked.select(
        "batch_id",
        "status",
        receipt_key(prefix).alias("key"),
        "count",
    )


def rejection_details(checked: DataFrame) -> DataFrame:
    """Why each invalid payload was rejected: batch_id, position, field.

    An unusable body gives one row with a null position and field ``body``.
    Otherwise every failing element is listed: ``element`` when it is not an
    object, else one row per failing field among device_id, ts and value.
    """
    invalid = checked.where(F.col("status") == INVALID)
    whole = invalid.where(~F.col("body_ok")).select(
        "batch_id", F.lit(None).cast("int").alias("position"), F.lit("body").alias("field")
    )
    r = F.col("r")
    failed = F.when(~r.getField("is_object"), F.array(F.lit("element"))).otherwise(
        F.filter(
            F.array(
                F.when(~r.getField("device_ok"), F.lit("device_id")),
                F.when(~r.getField("ts_ok"), F.lit("ts")),
                F.when(~r.getField("value_ok"), F.lit("value")),
            ),
            lambda f: f.isNotNull(),
        )
    )
    per_element = _elements(invalid.where(F.col("body_ok")), "batch_id").select(
        "batch_id", "position", F.explode(failed).alias("field")
    )
    return whole.unionByName(per_element)
