"""Each job with reference SQL returns exactly what the SQL returns, on the shared tables and on odd rows."""

import os

import pytest

from vocatlas.plans import jobs
from vocatlas.plans.sql import available, reference_sql

from compare import diff, duck, rows_of_duck, rows_of_spark

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_dir.rstrip("/")), scale)
    df = getattr(jobs, name)(spark, base)
    cols, expected = rows_of_duck(duck(base), reference_sql(name))
    assert df.columns == cols
    got = rows_of_spark(df)
    assert diff(got, expected) == []
