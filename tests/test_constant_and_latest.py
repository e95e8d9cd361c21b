"""Constant tables and the bounded latest-period lookup."""

from pyspark.sql import functions as F

from vocatlas.catalog import constant_table
from vocatlas.operators.scope import keep_latest_periods


def test_keep_latest_periods_treats_unknown_states_as_unknown(spark):
    # 'XX' is a made-up state code; it keeps only the nation's latest year.
    df = spark.createDataFrame([("SP", 2024), ("SP", 2023), ("XX", 2022), ("XX", 2025), (None, 2021)],
                               "sigla_uf string, ano bigint")
    kept = sorted(((r.sigla_uf or ""), r.ano) for r in keep_latest_periods(df).collect())
    assert kept == [("SP", 2024), ("XX", 2025)]
    assert set(keep_latest_periods(df).columns) == {"sigla_uf", "ano"}
    assert keep_latest_periods(df.filter(F.lit(False))).count() == 0


def test_constant_table_keeps_schema_nulls_and_arrays(spark):
    df = constant_table(spark, [("a", None, ["x", "y"]), (None, 2.5, [])],
                        "k string, v double, tags array<string>")
    assert df.schema.simpleString() == "struct<k:string,v:double,tags:array<string>>"
    assert [tuple(r) for r in df.collect()] == [("a", None, ["x", "y"]), (None, 2.5, [])]
    assert constant_table(spark, [], "k string").count() == 0
