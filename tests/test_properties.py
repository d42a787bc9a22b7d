"""Properties: the rollup is exact and does not depend on how rows are partitioned."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlake import operators as ops
from fleetlake.schemas import READINGS

DAY = dt.date(2024, 5, 1)
T = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)

values = st.one_of(
    st.integers(min_value=-5000, max_value=50000).map(lambda c: c / 100),
    st.integers(min_value=0, max_value=10**7).map(lambda m: m / 1000),
    st.sampled_from([0.0, 1.005, 2.345, 1e16, 814699883830.72, 1234567890123.45, 3.3e17,
                     0.1 + 0.2, 0.125, float("nan"), None]),
)
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "B", ""]), values), min_size=1, max_size=40)


def python_rollup(data):
    groups = {}
    for device, v in data:
        if v is None or v != v or v < 0:
            continue
        groups.setdefault(device, []).append(v)
    out = {}
    for device, vs in groups.items():
        exact = sum(Decimal(repr(v)) for v in vs) / len(vs)
        mean = float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        out[device] = (len(vs), mean, min(vs), max(vs))
    return out


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(min_value=1, max_value=7))
def test_rollup_is_exact_and_partition_independent(spark, data, parts):
    df = spark.createDataFrame([(d, T, v, DAY) for d, v in data], READINGS).repartition(parts)
    got = {r.device_id: (r["count"], r.avg_val, r.min_val, r.max_val)
           for r in ops.daily_rollup(df, T).collect()}
    assert got == python_rollup(data)


def test_rollup_with_one_device_holding_forty_percent(spark):
    import random

    rnd = random.Random(7)
    data = [("hot" if i % 5 < 2 else f"d{rnd.randrange(300)}", rnd.randrange(-2000, 20000) / 100)
            for i in range(30000)]
    df = spark.createDataFrame([(d, T, v, DAY) for d, v in data], READINGS).repartition(16)
    got = {r.device_id: (r["count"], r.avg_val, r.min_val, r.max_val)
           for r in ops.daily_rollup(df, T).collect()}
    assert got == python_rollup(data)
    assert got["hot"][0] > 10000
