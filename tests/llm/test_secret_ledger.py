"""Tests for secret scanning. All credentials are fake."""

import random
from pathlib import Path

import pytest

from flowlens.llm.secret_ledger import (
    FORMAT_RULES,
    GENERIC_RULES,
    SecretRule,
    SecretLedger,
)
from flowlens.session import local_table
from flowlens.sources.storage import new_scratch_folder
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, to_records

pytestmark = pytest.mark.usefixtures("side_by_side")

FRAGMENTS = [
    *"\"' :=é\n-",
    "token",
    "API_Key",
    "toKen=",
    "secret = ",
    "AKIA",
    "EXAMPLE",
    "0123abcd",
    "xyzxyz",
]
FILE_VERSION_SCHEMA = "path string, revision int, body string"


@pytest.mark.parametrize("session", ["roomy", "snug", "cramped"])
def test_findings_match_brute_force(sessions, session):
    spark, rng = sessions[session], random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)
    ]
    texts += ["token=secret: madeupmadeup", "AKIA" + "X" * 14, "AKIA" + "X" * 13]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts * 2, [None] * len(texts) * 2)
    )
    findings_df = SecretLedger(new_scratch_folder(spark, "ledger")).scan(docs_df)
    rows = to_records(findings_df)
    assert len(rows) == 2 * len(texts) and "Python" not in get_physical_plan(
        findings_df
    )
    assert_columns_preserved(rows)
    assert {span["kind"] for row in rows for span in row["spans"]} == set(
        brute_force.SECRETS
    )
    for row in rows:
        assert row["spans"] == brute_force.spans(row["text"], brute_force.SECRETS)


def test_scans_only_new_blob_and_rule_version_pairs(spark):
    ledger_dir = new_scratch_folder(spark, "ledger")
    column_kwargs = {"text": "body", "path": ["path", "revision"]}
    digits_rule = SecretRule("digits", "[0-9]{4}")
    capitals_rule = SecretRule("capitals", "[A-Z]{3}")
    initial_rows = [
        ("a.txt", 1, "pin 1234"),
        ("copy.txt", 1, "pin 1234"),
        ("a.txt", 2, "gone"),
    ]
    history_df = local_table(
        spark,
        initial_rows + [("a.txt", 3, "pin 1234"), ("b.txt", 3, "ABC 12")],
        FILE_VERSION_SCHEMA,
    )

    assert (
        SecretLedger(ledger_dir, [digits_rule, capitals_rule]).update(
            local_table(spark, initial_rows, FILE_VERSION_SCHEMA), **column_kwargs
        )
        == 4
    )
    assert (
        SecretLedger(ledger_dir, [digits_rule, capitals_rule]).update(
            history_df, **column_kwargs
        )
        == 2
    )
    stricter_ledger = SecretLedger(
        ledger_dir, [SecretRule("digits", "[0-9]{2}"), capitals_rule]
    )
    assert stricter_ledger.update(history_df, **column_kwargs) == 3
    files_before_scan = set(Path(ledger_dir.path).rglob("*"))
    spans_by_version = {
        row[:2]: [tuple(span) for span in row.spans]
        for row in stricter_ledger.scan(history_df, **column_kwargs).collect()
    }
    assert set(Path(ledger_dir.path).rglob("*")) == files_before_scan
    pin_spans = [(4, 6, "digits"), (6, 8, "digits")]
    assert spans_by_version == {
        ("a.txt", 1): pin_spans,
        ("copy.txt", 1): pin_spans,
        ("a.txt", 2): [],
        ("a.txt", 3): pin_spans,
        ("b.txt", 3): [(0, 3, "capitals"), (4, 6, "digits")],
    }


@pytest.mark.parametrize("session", ["roomy", "snug"])
@pytest.mark.parametrize("seen", [100, 500], ids=["mostly_new", "mostly_seen"])
def test_incremental_redaction_matches_full_scan(sessions, session, seen):
    spark = sessions[session]
    texts = [f"note {n} pin {n:04d}" if n % 2 else f"note {n} KEY" for n in range(700)]
    ledger_dir = new_scratch_folder(spark, "ledger")
    digits_rule = SecretRule("digits", "[0-9]{4}")
    capitals_rule = SecretRule("capitals", "[A-Z]{3}")
    SecretLedger(ledger_dir, [digits_rule]).update(
        make_documents_df(spark, texts[: seen + 50])
    )
    ledger = SecretLedger(ledger_dir, [digits_rule, capitals_rule])
    batch_texts = texts + texts[::10]
    assert ledger.update(make_documents_df(spark, texts[:seen])) == seen
    docs_df = with_conflicting_columns(make_documents_df(spark, batch_texts))
    assert ledger.update(docs_df) == 2 * (700 - seen) - 50
    assert [
        row.size
        for row in ledger.findings().selectExpr("size(spans) AS size").collect()
    ] == [1] * 700
    rows = to_records(ledger.redact(docs_df).orderBy("doc_id"))
    assert_columns_preserved(rows)
    expected = [
        text[:-4] + "[digits]" if "pin" in text else text[:-3] + "[capitals]"
        for text in batch_texts
    ]
    assert [row["text"] for row in rows] == expected


def test_redacts_every_secret_kind(spark):
    examples = {
        "assign": 'token = "' + "0123456789abcdef" * 2,
        "access": "AKIA" + "X" * 16,
        "hex": "f" * 16,
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4\nMADEUP==\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "x" * 12,
        "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    }
    expected = {
        f"é {secret} é {secret}": f"é [{kind}] é [{kind}]"
        for kind, secret in examples.items()
    }
    expected |= {
        "ftp://ann:madeup@example.com": "ftp://[url_password]@example.com",
        None: None,
        "": "",
    }
    assert len(examples) + 1 == len(GENERIC_RULES + FORMAT_RULES)
    docs_df = with_conflicting_columns(make_documents_df(spark, expected))
    redacted_df = SecretLedger(new_scratch_folder(spark, "ledger")).redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        expected.values()
    )


def test_redacts_very_long_text_with_many_secrets(spark):
    docs_df = make_documents_df(spark, [("é " + "a" * 16) * 50_000, "a" * 1_000_000])
    redacted_df = (
        SecretLedger(new_scratch_folder(spark, "ledger"))
        .redact(docs_df)
        .orderBy("doc_id")
    )
    assert [row.text for row in redacted_df.collect()] == ["é [hex]" * 50_000, "[hex]"]


def test_empty_input(spark):
    assert (
        SecretLedger(new_scratch_folder(spark, "ledger"))
        .scan(make_documents_df(spark, []))
        .collect()
        == []
    )
