"""Publication times in the forms that feeds use."""

import pytest
from pyspark.sql import functions as F

from holdwise.functions.dates import parse_published


@pytest.mark.parametrize("text", [
    "2024-05-20T19:42+07:00", "2024-05-20T19:42:00+07", "2024-05-20T19:42:00+0700", "2024-05-20T12:42:00Z",
    "2024-05-20T19:42:00.000+07:00", "Mon, 20 May 2024 19:42:00 +0700"])
def test_published_forms(spark, text):
    row = spark.range(1).select(F.date_format(parse_published(F.lit(text)), "yyyy-MM-dd HH:mm").alias("at")).first()
    assert row["at"] == "2024-05-20 12:42"
