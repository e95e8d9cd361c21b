"""Secrets in texts against plain regular expressions, and a ledger that spares texts it has seen.

All credentials here are made up for the test.
"""

import hashlib
import re

import pytest

from vocatlas.llm import secret_scan

ROWS = [(1, "password = 'hunter22x' and TOKEN:abc"), (2, "é AKIA" + "Z9" * 10 + " tail"), (3, "deadbeef" * 4), (4, None), (5, ""),
        (6, "deadbeef" * 4), (6, "api_key=\"AKIA" + "A" * 16 + "\" secret=" + "0a" * 20), (None, "passwd:  longenough"),
        (7, "AKIA" + "A" * 15), (8, "0a" * 11 + "0"), (9, "x " * 30_000 + "ApiKey = a+b/c_d.e"), (10, "apı_key=dotless77")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string")


def places(found) -> list:
    return sorted((str(r["doc_id"]), sorted((f["kind"], f["first"], f["last"]) for f in r["found"])) for r in found.collect())


def plain_places(text: str | None) -> list[tuple[str, int, int]]:
    """Secrets by plain expressions, by start and then by kind."""
    rules = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    found = [(kind, *m.span()) for kind, (pattern, group, least) in rules.items()
             for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least]
    return sorted(found, key=lambda place: place[1])  # stable: kinds keep their order


def test_places_equal_plain_expressions(docs, tmp_path):
    expected = sorted((str(doc), sorted(plain_places(text))) for doc, text in ROWS)
    assert places(secret_scan.scan_secrets(docs, str(tmp_path / "ledger"))) == expected


def test_counts_and_digests_of_whole_tables(spark, docs, sf001, tmp_path):
    stored = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").union(docs)
    stored.write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc, text in stored.collect():
        own = plain_places(text)
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in own)
        expected.append((str(doc), *(sum(place[0] == kind for place in own) for kind in ("assign", "access", "hex")),
                         hashlib.sha256(spans.encode()).hexdigest(), spans))
    found = secret_scan.document_secrets(spark, str(tmp_path)).collect()
    assert sorted((str(r["doc_id"]), *r[1:]) for r in found) == sorted(expected)


def test_only_unseen_texts_and_rules_are_scanned(spark, docs, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = places(secret_scan.scan_secrets(docs, ledger))
    scanned = spark.read.parquet(ledger).count()
    assert scanned == len({text or "" for _, text in ROWS})
    assert places(secret_scan.scan_secrets(docs, ledger)) == first
    assert spark.read.parquet(ledger).count() == scanned
    newer = secret_scan.Rule("hex", 2, re.compile("[0-9a-f]+"), 0, 32, ())
    again = places(secret_scan.scan_secrets(docs, ledger, (*secret_scan.RULES[:2], newer)))
    assert spark.read.parquet(ledger).filter("rules = array('hex@2')").count() == scanned
    assert [(doc, [f for f in found if f[0] != "hex" or f[2] - f[1] >= 32]) for doc, found in first] == again
    assert secret_scan.scan_secrets(docs.limit(0), str(tmp_path / "other")).count() == 0
