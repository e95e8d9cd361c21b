"""The discovery run dumps every profile and reads each one back whole."""

from pyspark.sql import functions as F

from vocatlas.plans import profiling
from vocatlas.sources.scan import Sources


def test_profile_dump_round_trips_every_profile(spark, odd_dir, tmp_path):
    index = {r.perfil: r.linhas for r in
             profiling.profile_sources(spark, Sources(spark, odd_dir), str(tmp_path / "profile")).collect()}
    s = Sources(spark, odd_dir)
    assert len(index) == 16
    assert index["pnad_vd4009"] == s.pnad.select("VD4009").distinct().count()
    assert index["municipio_hierarquia"] == s.municipio.select("sigla_uf").distinct().count()
    assert index["caged_lider_admissoes"] <= 30


def test_empty_profile_still_counts(spark, tmp_path):
    empty = spark.range(0).select(F.col("id").cast("string").alias("code"))
    out = str(tmp_path / "empty")
    profiling.value_counts(empty, "code").write.json(out)
    schema = profiling.value_counts(empty, "code").schema
    assert spark.read.schema(schema).json(out).count() == 0
