"""Source scans: explicit schemas and state validation before any read."""

import os

import pytest

from vocatlas.schemas import CAGED
from vocatlas.sources.scan import scan_source, validate_scope


@pytest.mark.parametrize("bad", ["sp", "S", "SPX", " SP", "ZZ", "BR", "S1", ""])
def test_malformed_states_fail_before_reading(spark, tmp_path, bad):
    with pytest.raises(ValueError):
        scan_source(spark, str(tmp_path / "missing"), "caged", [bad])


def test_scan_keeps_rows_and_declared_types(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    df = scan_source(spark, base, "caged", ["SP", "MG"], (2021, 2023))
    assert df.schema == CAGED
    raw = spark.read.parquet(os.path.join(base, "caged.parquet"))
    expected = raw.filter("sigla_uf in ('SP', 'MG') and ano between 2021 and 2023").count()
    assert df.count() == expected > 0
    listed = scan_source(spark, base, "caged", ["SP"], [2020, 2026])
    assert {r.ano for r in listed.select("ano").distinct().collect()} <= {2020, 2026}


def test_scope_accepts_nation():
    assert validate_scope("BR") == "BR"
    with pytest.raises(ValueError):
        validate_scope("XX")
