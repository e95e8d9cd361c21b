"""Domain-free operators on small hand-built rows, odd cases included."""

from pyspark.sql import functions as F

from vocatlas.functions import clamp, code_major_group, course_axis, round_ratio, safe_percent, trunc_long
from vocatlas.operators.filters import classify, code_family, crosswalk
from vocatlas.operators.scope import (
    keep_latest_periods, latest_period, mcount, msum, network_cuts, scope_rollup,
)
from vocatlas.operators.topk import top_k, top_k_array
from vocatlas.operators.windows import lag_change, linear_projection, period_growth, sparkline, with_sparkline

ROWS = "sigla_uf string, ano bigint, rede string, x bigint"


def test_scope_rollup_nation_includes_rows_without_state(spark):
    df = spark.createDataFrame([("SP", 2024, "2", 1), ("SP", 2024, "1", 2), (None, 2024, "2", 4),
                                ("MG", 2023, "1", 8)], ROWS)
    out = {(r.uf, r.recorte, r.ano): r for r in
           scope_rollup(df, ["ano"], {"s": msum("x"), "n": mcount()}, network_cuts()).collect()}
    assert out[("BR", "total_estado", 2024)].s == 7 and out[("BR", "rede_estadual", 2024)].s == 5
    assert out[("SP", "total_estado", 2024)].s == 3 and out[("SP", "rede_estadual", 2024)].s == 1
    assert ("MG", "rede_estadual", 2023) not in out          # empty cut dropped
    assert not any(k[0] is None for k in out)                 # no null scope
    kept = scope_rollup(df, ["ano"], {"s": msum("x")}, network_cuts(), drop_empty_cuts=False)
    assert kept.filter("uf = 'MG' and recorte = 'rede_estadual'").first().s is None


def test_latest_period_and_keep_latest_periods(spark):
    df = spark.createDataFrame([("SP", 2024, "2", 1), ("SP", 2023, "2", 1), ("MG", 2022, "1", 1),
                                (None, 2025, "1", 1)], ROWS)
    latest = latest_period(df.withColumnRenamed("sigla_uf", "uf"), ["uf"])
    assert sorted((r.uf, r.ano) for r in latest.collect() if r.uf) == [("MG", 2022), ("SP", 2024)]
    kept = {(r.sigla_uf, r.ano) for r in keep_latest_periods(df).collect()}
    assert kept == {(None, 2025), ("MG", 2022), ("SP", 2024)}


def test_top_k_ties_break_on_code(spark):
    df = spark.createDataFrame([("SP", "b", 5), ("SP", "a", 5), ("SP", "c", 1), ("MG", "z", 2)],
                               "uf string, code string, v bigint")
    got = [(r.uf, r.code, r.posicao) for r in top_k(df, ["uf"], [F.col("v").desc(), F.col("code")], 2)
           .orderBy("uf", "posicao").collect()]
    assert got == [("MG", "z", 1), ("SP", "a", 1), ("SP", "b", 2)]
    arr = top_k_array(df, ["uf"], [F.col("v").desc(), F.col("code")], 2, ["code", "v"], "top")
    assert [x.code for x in arr.filter("uf = 'SP'").first().top] == ["a", "b"]


def test_sparkline_skips_or_fills_nulls(spark):
    df = spark.createDataFrame([("SP", y, v) for y, v in
                                [(2018, 1.0), (2019, None), (2020, 3.0), (2021, 4.0), (2022, 5.0), (2023, 6.0), (2024, 7.0)]],
                               "uf string, ano bigint, valor double")
    r = sparkline(df, ["uf"], "valor").first()
    assert r.anos_5y == [2020, 2021, 2022, 2023, 2024] and r.valor_5y == [3.0, 4.0, 5.0, 6.0, 7.0]
    filled = sparkline(df.filter("ano <= 2020"), ["uf"], "valor", fill_null=0.0).first()
    assert filled.valor_5y == [1.0, 0.0, 3.0]


def test_with_sparkline_matches_the_grouped_series(spark):
    df = spark.createDataFrame([("SP", y, v) for y, v in
                                [(2018, 1.0), (2019, None), (2020, 3.0), (2021, 4.0), (2022, 5.0), (2023, 6.0),
                                 (2024, 7.0)]] + [("MG", 2024, None), ("RJ", 2023, 2.0), ("RJ", 2024, None)],
                               "uf string, ano bigint, valor double")
    for fill in (None, 0.0):
        for n in (1, 3, 5):
            grouped = {r.uf: (r.valor_5y, r.anos_5y) for r in sparkline(df, ["uf"], "valor", n=n, fill_null=fill).collect()}
            rows = with_sparkline(df, ["uf"], "valor", n=n, fill_null=fill).collect()
            assert len(rows) == df.count()
            for r in rows:
                assert (r.valor_5y, r.anos_5y) == grouped.get(r.uf, (None, None))


def test_lag_change_counts_rows_not_years(spark):
    df = spark.createDataFrame([("SP", 2018, 1.0), ("SP", 2020, 4.0), ("SP", 2024, 10.0)],
                               "uf string, ano bigint, valor double")
    got = [r.d for r in df.withColumn("d", lag_change(df, ["uf"], "valor")).orderBy("ano").collect()]
    assert got == [None, None, 9.0]


def test_growth_and_projection(spark):
    df = spark.createDataFrame([(1, 999, 2000), (2, 1000, 2000), (3, None, 5)], "k int, b bigint, e bigint")
    g, c, small = period_growth(F.col("b"), F.col("e"), 5, 1000)
    got = {r.k: (r.g, r.small) for r in df.select("k", g.alias("g"), small.alias("small")).collect()}
    assert got == {1: (None, True), 2: (100.0, False), 3: (None, True)}
    pts = spark.createDataFrame([("SP", 2020, 0), ("SP", 2021, 10), ("SP", 2024, 40), ("MG", 2024, 5), ("RJ", 2020, 0)],
                                "uf string, ano bigint, valor bigint")
    base, end, proj = linear_projection(pts, ["uf"], "valor", 2036)
    got = {r.uf: (r.bp, r.proj) for r in pts.select("uf", base["p"].alias("bp"), proj.alias("proj")).distinct().collect()}
    assert got["SP"] == (2021, 160.0) and got["MG"] == (2024, None) and got["RJ"] == (None, None)


def test_code_predicates_and_crosswalk(spark):
    df = spark.createDataFrame([("351605",), ("351999",), ("322100",), ("339999",), ("3222O5",), (None,), (" 32210",)],
                               "c string")
    out = {r.c: (r.fam, r.axis) for r in df.select(
        "c", code_family("c", ("3",), ("33",)).alias("fam"),
        crosswalk("c", {"351605": 13}, {"351": 4, "322": 1}).alias("axis")).collect()}
    assert out["351605"] == (True, 13) and out["351999"] == (True, 4) and out["322100"] == (True, 1)
    assert out["339999"] == (False, None) and out[None] == (False, None) and out[" 32210"] == (False, None)
    assert out["3222O5"] == (True, 1)


def test_classify_null_falls_through(spark):
    df = spark.createDataFrame([(1, None), (None, 1), (0, 0)], "a int, b int")
    lab = classify([(F.col("a") == 1, "A"), (F.col("b") == 1, "B")], "other")
    assert [r.l for r in df.select(lab.alias("l")).collect()] == ["A", "B", "other"]


def test_scalar_functions(spark):
    df = spark.createDataFrame([(1, 8, 2.675, "7", " 4011"), (0, 0, -1.005, "0110", "abc"), (-3, 2, None, None, "14999")],
                               "a bigint, b bigint, x double, code string, curso string")
    rows = df.select(
        round_ratio("a", "b", 2, factor=100).alias("pct"), safe_percent("a", "b", 2, on_zero=0.0).alias("sp"),
        clamp(F.col("x"), 0.0, 2.0).alias("cl"), trunc_long(F.col("x")).alias("t"),
        code_major_group("code").alias("g"), course_axis("curso").alias("axis")).collect()
    assert [r.pct for r in rows] == [12.5, None, -150.0]
    assert [r.sp for r in rows] == [12.5, 0.0, -150.0]
    assert [r.cl for r in rows] == [2.0, 0.0, None]
    assert [r.t for r in rows] == [2, -1, None]
    assert [r.g for r in rows] == [0, 0, None]
    assert [r.axis for r in rows] == [4, None, 14]


def test_round_ratio_breaks_true_ties_away_from_zero(spark):
    df = spark.createDataFrame([(5767, 20), (-5767, 20), (1, 8)], "n bigint, d bigint")
    got = [r.v for r in df.select(round_ratio(F.col("n").cast("decimal(18,6)"), "d", 1).alias("v")).collect()]
    assert got == [288.4, -288.4, 0.1]
