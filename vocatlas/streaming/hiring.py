"""Monthly technician hiring, kept current as register rows arrive.

Each batch of new rows is reduced to sums per state and month and stored
under its batch number.  Sums add up in any order, so late declarations need
no watermark, and a batch repeated after a stop replaces its own sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.operators.scope import mmax, msum, scope_rollup
from vocatlas.plans.indicators.market import technicians
from vocatlas.schemas import CAGED

SUMS = ("admissoes", "desligamentos", "saldo", "saldo_no_prazo", "saldo_tardio")


def monthly_sums(rows: DataFrame) -> DataFrame:
    """Technician movements per state and month, split by whether they were declared in time.

    In time means declared no later than the month after the movement.
    """
    change = F.col("saldo_movimentacao")
    due = F.when(F.col("mes") == 12, (F.col("ano") + 1) * 100 + 1).otherwise(F.col("ano") * 100 + F.col("mes") + 1)
    in_time = F.col("competencia_declarada") <= due
    return technicians(rows, exclude_33=False).groupBy("sigla_uf", "ano", "mes").agg(
        F.count_if(change == 1).alias("admissoes"), F.count_if(change == -1).alias("desligamentos"),
        F.sum(change).alias("saldo"),
        F.sum(F.when(in_time, change).otherwise(0)).alias("saldo_no_prazo"),
        F.sum(F.when(in_time, 0).otherwise(change)).alias("saldo_tardio"),
        F.max("data_carga").alias("ultima_carga"))


def take_in(spark: SparkSession, arrivals: str, store: str) -> None:
    """Add the register files that are new under ``arrivals`` to the sums in ``store``."""
    def record(batch: DataFrame, number: int) -> None:
        monthly_sums(batch).write.mode("overwrite").parquet(f"{store}/sums/batch={number}")

    (spark.readStream.schema(CAGED).parquet(arrivals).writeStream.foreachBatch(record)
     .option("checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True).start().awaitTermination())


def hiring_revisions(spark: SparkSession, store: str) -> DataFrame:
    """Hiring per state, nation and month from the stored sums, with what late declarations changed."""
    sums = spark.read.parquet(f"{store}/sums")
    months = scope_rollup(sums, ["ano", "mes"], {**{c: msum(c) for c in SUMS}, "ultima_carga": mmax("ultima_carga")})
    return months.drop("n_linhas")
