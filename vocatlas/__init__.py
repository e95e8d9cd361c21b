"""vocatlas: regional indicators of vocational education on Apache Spark.

The library turns school-census, labour-register and household-survey tables
into 25 indicators for every Brazilian state and the nation, ranks and
benchmarks the states, publishes one JSON report per scope, checks the
reports for consistency and profiles the raw sources.

Every public function takes and returns Spark DataFrames; all states and the
national scope are computed in one plan, with no per-state driver loop.
"""

__all__ = ["session"]
