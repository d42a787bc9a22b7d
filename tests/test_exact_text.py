"""Texts and values at the edge of what the rules allow."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from fleetlake.functions import mean_half_up_2dp, parse_iso_day, to_utc
from fleetlake.operators import check_payloads
from fleetlake.session import as_date
from fleetlake.sources.lake import infer_raw, scan_raw, write_raw

DAY = date(2024, 1, 2)


def exact_mean(values: list[float]) -> float:
    total = sum(Decimal(repr(v)) for v in values)
    return float((total / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_mean_is_exact_for_long_fractions_and_large_sums(spark):
    draw = random.Random(3)
    groups = [
        [1.0049999999999997], [1.005], [0.005, 0.005], [1e16, 3.3333], [0.0], [1e-7, 0.0149999999], [1e16] * 3000,
    ]
    groups += [[draw.random() * 10 ** draw.randint(-5, 15) for _ in range(draw.randint(1, 5))] for _ in range(300)]
    rows = [(k, v) for k, values in enumerate(groups) for v in values]
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "k int, v double").repartition(parts)
        got = {r["k"]: r["m"] for r in df.groupBy("k").agg(mean_half_up_2dp(F.col("v")).alias("m")).collect()}
        assert got == {k: exact_mean(values) for k, values in enumerate(groups)}


def test_one_absurd_reading_leaves_other_devices_alone(spark):
    df = spark.createDataFrame([("a", 1e300), ("a", 1.0), ("b", 1.005)], "k string, v double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(mean_half_up_2dp(F.col("v")).alias("m")).collect()}
    assert got == {"a": 5e299, "b": 1.01}


def test_times_and_days_end_where_their_text_ends(spark):
    texts = ["2024-01-02\n", "1704189600\n", "1704189600.9999999999999", "2024-01-02"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in rows.select(to_utc(F.col("t")).alias("a"), parse_iso_day(F.col("t")).alias("b")).collect()]
    assert got == [
        (None, None), (None, None), (datetime(2024, 1, 2, 10, 0, 0, 999999), None), (datetime(2024, 1, 2), DAY),
    ]
    with pytest.raises(ValueError):
        as_date("2024-W19-3")


@pytest.mark.parametrize(
    "body, status",
    [
        ('{"metrics":[],"x":NaN}', "empty"), ('{"metrics":[],"x":-Infinity}', "empty"),
        ('{"metrics":[],"x":+Infinity}', "invalid"), ('{"metrics":[],"x":-INF}', "invalid"), ('{"metrics":[],"x":+INF}', "invalid"),
        ('{"metrics":[],"x":"+Infinity \\\\" -INF"}', "empty"),
        ('{"metrics":[{"device_id":"d","ts":"2024-01-02","value":"1.5\\\\n"}]}', "invalid"),
    ],
)
def test_only_the_usual_number_tokens_are_json(spark, body, status):
    row = spark.createDataFrame([("b", datetime(2024, 1, 2), body.replace("\\\\", "\\"))], "batch_id string, received_at timestamp, body string")
    assert check_payloads(row).first()["status"] == status


@pytest.mark.parametrize("line", ['[{"value":1}]', "[]", "", '{"value":1} x', '{"value":1},{"value":2}', "1"])
def test_a_line_that_is_no_object_fails_every_scan(spark, tmp_path, line):
    folder = tmp_path / "raw" / "dt=2024-01-02"
    folder.mkdir(parents=True)
    (folder / "a.jsonl").write_text(f'{{"device_id":"d","value":2}}\n{line}\n{{"device_id":"e","value":3}}\n')
    for scan in (scan_raw, infer_raw):
        with pytest.raises(Exception, match="not a JSON object"):
            scan(spark, str(tmp_path), DAY, DAY).count()


def test_both_scans_read_text_values_alike(spark, tmp_path):
    folder = tmp_path / "raw" / "dt=2024-01-02"
    folder.mkdir(parents=True)
    (folder / "a.jsonl").write_text('{"device_id":"d","value":"x"}\n{"device_id":"e","value":"2.5"}\n{"value":NaN}\n')
    scans = [sorted(map(str, scan(spark, str(tmp_path), DAY, DAY).collect())) for scan in (scan_raw, infer_raw)]
    assert scans[0] == scans[1] and len(scans[0]) == 3


def test_files_follow_the_data_and_times_stay_utc(spark, tmp_path):
    rows = spark.range(4000, numPartitions=8).select(
        F.lit("d").alias("device_id"), F.timestamp_seconds(F.lit(1704189600) + F.col("id")).alias("ts"),
        F.lit(1.0).alias("value"), F.date_add(F.lit(DAY), (F.col("id") % 3).cast("int")).alias("dt"),
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        write_raw(rows, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(list(tmp_path.glob("raw/*/part-*"))) == 3
    back = scan_raw(spark, str(tmp_path), DAY, date(2024, 1, 4))
    assert back.agg(F.min("ts"), F.count("*")).first()[:] == (datetime(2024, 1, 2, 10), 4000)
