"""Test secret scanning against a Python regex reference. All keys and passwords here are fake."""

import hashlib
import random
import re

from tests.helpers import assert_same_rows, read, tuples
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    table,
    with_conflicting_columns,
)
from trug.llm import queries
from trug.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, BlobScanStore, SecretRule
from trug.operators.summaries import create_local_df

# Maps each secret kind to (pattern, capture group to check, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FILE_VERSIONS_SCHEMA = "path string, commit int, text string"


def reference_secret_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_findings(scanned_df) -> list[tuple]:
    return [
        (*keys, [tuple(secret.values()) for secret in findings])
        for *keys, _, findings in tuples(scanned_df)
    ]


def test_scan_matches_reference_on_edge_case_and_random_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        *"=:' \né😀",
        "abcde",
        "AKIA",
        "0123456789ab",
        "X" * 8,
    ]
    rows = edge_case_rows() + [
        (100 + i, "".join(rng.choices(fragments, k=150)), None, None)
        for i in range(200)
    ]
    rows.append((1000, "token=abcdef " * 20_000, None, None))
    scanned_df = BlobScanStore(spark, str(tmp_path)).scan(
        with_conflicting_columns(table(spark, rows)), ["doc_id"], GENERIC_RULES
    )
    assert {
        kind for _, text, *_ in rows for kind, _, _ in reference_secret_spans(text)
    } == REFERENCE_RULES.keys()
    assert_same_rows(
        collect_findings(scanned_df),
        [(doc_id, reference_secret_spans(text)) for doc_id, text, *_ in rows],
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    store = BlobScanStore(spark, str(tmp_path))
    pin_rule = SecretRule("pin", "pin [0-9]{4}")
    file_versions = [
        ("a", 1, "token=abcdef"),
        ("copy", 1, "token=abcdef"),
        ("b", 1, "pin 12345"),
    ]

    def run_scan(rules: list[SecretRule]) -> tuple[list, int]:
        findings = collect_findings(
            store.scan(
                create_local_df(spark, file_versions, FILE_VERSIONS_SCHEMA),
                ["path", "commit"],
                rules,
            )
        )
        return sorted(findings), sum(
            len(applied_rules)
            for (applied_rules,) in tuples(store.parts.latest().select("rules"))
        )

    assert run_scan(GENERIC_RULES)[1] == 2 * 3
    file_versions.append(("a", 2, "removed"))
    assert run_scan(GENERIC_RULES)[1] == 1 * 3
    assert run_scan([*GENERIC_RULES, pin_rule])[1] == 3 * 1
    updated_rules = [*GENERIC_RULES, SecretRule("pin", "pin [0-9]+")]
    token_spans = [("assign", 0, 12)]
    expected = [
        ("a", 1, token_spans),
        ("a", 2, []),
        ("b", 1, [("pin", 0, 9)]),
        ("copy", 1, token_spans),
    ]
    assert [run_scan(updated_rules), run_scan(updated_rules)] == [
        (expected, 3),
        (expected, 0),
    ]


def test_detects_known_secret_formats(spark, tmp_path):
    fake_secrets = [
        "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY-----",
        "eyJxxxxxxxx.eyJyyyyyyyy.zzzzzzzz",
        "ghp_" + "X" * 36,
        "://user:hunter2@",
    ]
    scanned_df = BlobScanStore(spark, str(tmp_path)).scan(
        create_documents_df(spark, [f"é {text} " for text in fake_secrets]), ["doc_id"]
    )
    expected = [
        [(rule.kind, 2, 2 + len(text))]
        for rule, text in zip(FORMAT_RULES, fake_secrets)
    ]
    assert_same_rows(collect_findings(scanned_df), enumerate(expected))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        BlobScanStore(spark, str(tmp_path))
        .scan(create_documents_df(spark, []), ["doc_id"])
        .isEmpty()
    )


def test_secret_report_matches_reference(spark, larger_tables):
    expected = []
    for doc_id, text in read(larger_tables, "documents", "doc_id", "text"):
        kinds = [kind for kind, _, _ in reference_secret_spans(text)]
        serialized_spans = ",".join(
            f"{k}:{s}:{e}" for k, s, e in reference_secret_spans(text)
        )
        expected.append(
            (
                doc_id,
                *map(kinds.count, REFERENCE_RULES),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.secret_report(spark, larger_tables), expected)
