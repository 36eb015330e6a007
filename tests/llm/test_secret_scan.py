"""Test secret scanning against a Python regex reference. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import re

from roamlake.llm import queries
from roamlake.llm.secret_scan import BASE_RULES, SecretRule, SecretLedger
from tests.llm.corpora import make_documents, sort_rows, with_edge_case_rows

HEX = "0123456789abcdef" * 2
TEXTS = [
    f'🙂 é token = "{HEX}" and AKIA{"Q" * 12}, AKIA{"Q" * 11}',
    "PassWord:'1234567' API_KEY :  12345678 apikey=abc",
    "token=token: abcdefghij",
    "toKen=abcdefghij ſecret=abcdefghij",
    f"{HEX[:-1]} {HEX}g{HEX}0",
    f"secret={HEX} " * 2000,
    "nothing to see",
    "nothing to see",
]
PATTERNS = {
    "assign": r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    "access": r"()(AKIA[A-Z0-9]+)",
    "hex": r"()([0-9a-f]+)",
}


def expected_findings(text: str | None) -> list[tuple[str, int, int]]:
    findings = [
        (kind, *match.span())
        for (kind, pattern), min_length in zip(PATTERNS.items(), (8, 16, 32))
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_findings_match_regex_reference(spark, tmp_path):
    rows = with_edge_case_rows(TEXTS)
    actual = (
        SecretLedger(spark, str(tmp_path), BASE_RULES)
        .scan(make_documents(spark, rows))
        .collect()
    )
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.findings))) for row in actual
    ) == (sort_rows((doc_id, expected_findings(text)) for doc_id, text in rows))


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    def scan(rows, rules):
        ledger = SecretLedger(spark, str(tmp_path), rules)
        versions = spark.createDataFrame(rows, "path STRING, revision INT, body STRING")
        results = ledger.scan(versions, ["path", "revision"], "body").collect()
        kinds = {
            (row.path, row.revision): [f.kind for f in row.findings] for row in results
        }
        return ledger.pairs_scanned, kinds

    history = [("a", 1, HEX), ("a", 2, "pin 1234"), ("b", 1, HEX)]
    expected = {("a", 1): ["hex"], ("a", 2): [], ("b", 1): ["hex"]}
    assert scan(history, BASE_RULES) == (6, expected)
    assert scan([*history, ("c", 1, HEX)], BASE_RULES) == (
        0,
        {**expected, ("c", 1): ["hex"]},
    )
    updated_rules = [*BASE_RULES[:2], SecretRule("pin", r"pin \d+")]
    assert scan([*history, ("b", 2, "new")], updated_rules) == (
        2 + 3,
        {("a", 1): [], ("a", 2): ["pin"], ("b", 1): [], ("b", 2): []},
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, tmp_path):
    key = "-----BEGIN RSA PRIVATE KEY-----\nQUJD\n-----END RSA PRIVATE KEY-----"
    cases = [
        (f'🙂 token="{HEX}" é {HEX}', '🙂 [SECRET]" é [SECRET]'),
        (f"{key} eyJabcdefgh.eyJabcdefgh.abcdefgh!", "[SECRET] [SECRET]!"),
        ("clean", "clean"),
        ("clean", "clean"),
        ("", ""),
        (None, None),
    ]
    docs, expected = (
        make_documents(spark, [(None, text) for text in texts]) for texts in zip(*cases)
    )
    redacted = SecretLedger(spark, str(tmp_path)).redact(docs)
    assert redacted.columns == docs.columns
    assert sort_rows(redacted.collect()) == sort_rows(expected.collect())


def test_redacts_long_texts_with_many_secrets(spark, tmp_path):
    clean_segments = [
        [" " + "🙂é\nx"[n % 4] * n for n in range(600)],
        ["", *[" é\n"] * 50_000, ""],
        ["x" * (512 - len(HEX)), ""],
    ]
    docs = make_documents(
        spark, [(n, HEX.join(parts)) for n, parts in enumerate(clean_segments)]
    )
    redacted = SecretLedger(spark, str(tmp_path)).redact(docs, marker="#")
    assert [row.text.split("#") for row in sorted(redacted.collect())] == clean_segments


def test_empty_input_returns_no_findings(spark, tmp_path):
    assert (
        SecretLedger(spark, str(tmp_path)).scan(make_documents(spark, [])).collect()
        == []
    )


def test_sample_report_matches_regex_reference(spark, sample_tables):
    texts = dict(
        queries.load_table(spark, sample_tables).select("doc_id", "text").collect()
    )
    report = queries.secret_findings(spark, sample_tables).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        expected = expected_findings(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, finding)) for finding in expected)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert list(row[1:4]) == [serialized.count(kind) for kind in PATTERNS]
