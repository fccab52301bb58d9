"""Properties of the change table over generated holdings."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdwise.functions.categories import COUNT_COLUMNS
from holdwise.operators import ownership as own

SCHEMA = ("file_name string, row_no bigint, date_text string, code string, "
          + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS) + ", reported_total bigint")
DATES = ["31/01/2024", "29/02/2024", "15/02/2024", "31-Mar-2024", "30-apr-24", "31/04/2024", "", None]

rows = st.lists(st.tuples(st.sampled_from(DATES), st.sampled_from(["AAAA", "BBBB"]),
                          st.lists(st.one_of(st.none(), st.integers(0, 1000)), min_size=18, max_size=18)),
                min_size=1, max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_change_table_properties(spark, data):
    df = spark.createDataFrame([("f", i, d, c, *v, None) for i, (d, c, v) in enumerate(data)], SCHEMA)
    ct = own.change_table(df)
    base = sorted(tuple(r) for r in ct.collect())
    assert base == sorted(tuple(r) for r in own.change_table(df.repartition(3)).collect())
    sums = ct.where(F.col("side_total") > 0).groupBy("code", "month", "side").agg(F.sum("pct").alias("p")).collect()
    assert all(abs(r["p"] - 100.0) < 1e-6 for r in sums)
    deltas = ct.groupBy("code", "side", "category").agg(F.sum("delta").alias("d"),
                                                         F.max_by("shares", "month").alias("last"),
                                                         F.min_by("shares", "month").alias("first")).collect()
    assert all(r["d"] == r["last"] - r["first"] for r in deltas)
