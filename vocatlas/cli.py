"""Command line: build, re-rank, gate and profile.

    python -m vocatlas.cli build   --sources DIR --out DIR [--scope UF]
    python -m vocatlas.cli rerank  --stored DIR --out DIR
    python -m vocatlas.cli gate    --stored DIR [--peer SP]
    python -m vocatlas.cli profile --sources DIR --out DIR

``build`` exits 0 and lists failed indicators (their cards are published as
unavailable); ``gate`` exits 1 when any check has violations or errors.
"""

from __future__ import annotations

import argparse
import sys

from vocatlas.catalog import SCOPES
from vocatlas.plans import checks, profiling, reports
from vocatlas.session import get_session
from vocatlas.sources.scan import Sources


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vocatlas")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build")
    b.add_argument("--sources", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--scope")
    r = sub.add_parser("rerank")
    r.add_argument("--stored", required=True)
    r.add_argument("--out", required=True)
    g = sub.add_parser("gate")
    g.add_argument("--stored", required=True)
    g.add_argument("--peer", default="SP")
    p = sub.add_parser("profile")
    p.add_argument("--sources", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "build" and args.scope:
        reports.validate_scope(args.scope)
    spark = get_session()
    if args.command == "build":
        if args.scope:
            reports.build_one_scope(spark, args.sources, args.out, args.scope)
            return 0
        _, failures = reports.build_state_reports(spark, args.sources, args.out)
        for code, error in sorted(failures.items()):
            print(f"failed {code}: {error}", file=sys.stderr)
        return 0
    if args.command == "rerank":
        reports.rebuild_benchmarks(spark, args.stored, args.out)
        return 0
    if args.command == "gate":
        docs = reports.read_reports(spark, args.stored, SCOPES)
        gate = checks.quality_gate(spark, checks.report_checks(spark, docs, reports.stored_cuts(docs), args.peer))
        for row in gate.collect():
            print(f"{row.check}: {'ok' if row.passed else 'FAIL'} {row.n_violations} {row.examples[:3]}")
        try:
            checks.enforce(gate)
        except checks.GateFailed as exc:
            print(str(exc), file=sys.stderr)
            return 1
        return 0
    profiling.profile_sources(spark, Sources(spark, args.sources), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
