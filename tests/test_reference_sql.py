"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from holdwise.plans.catalog import JOBS
from holdwise.plans.sql import all_reference_sql
from tests.helpers import duck, rows_of, sql_rows

NAMES = sorted(all_reference_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = JOBS[name](spark, data_dir)
    cols, expected = sql_rows(duck(data_dir), all_reference_sql()[name])
    assert df.columns == cols
    assert rows_of(df) == expected
