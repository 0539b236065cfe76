"""Tests for secret scanning and the incremental scan ledger. All credentials are fake."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, create_documents_df
from tests.support import to_sorted_tuples
from wardbook.llm import queries
from wardbook.llm.secret_scan import BASE_RULES, BlobLedger, SecretRule, scan_secrets
from wardbook.llm.spans import format_spans, redact_spans

ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def test_base_rule_findings_match_brute_force(spark, data_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀é PassWord: 'abcdef' passwd=abcde secret=a token=x=token=abcdefg",
        f'"API_KEY" = "{"0f" * 12}" apikey:{ACCESS_KEY}',
        f"{ACCESS_KEY[:-1]} AKIA{ACCESS_KEY} {'a' * 23} {'b' * 24}g{'1' * 50_000}",
        "token=abcdef\n" * 5_000,
    ]
    findings_df = queries.secret_findings(spark, data_dir(texts))
    expected = dict(enumerate(map(brute_force.secrets, texts)))
    assert (
        collect_by_doc_id(findings_df, "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )


def test_extended_rules_add_spans_and_redaction_merges_overlaps(spark):
    expected = {
        f"😀 token={'ab' * 12}\ufeff and {'AB' * 16}": "😀 [ASSIGN]\ufeff and [UPPER_HEX]",
        "get db://me:made-up@host/x": "get db://[URL_LOGIN]@host/x",
        "-----BEGIN PRIVATE KEY-----\nMADEUP\n-----END PRIVATE KEY-----!": "[PRIVATE_KEY]!",
        "Bearer eyJmadeupmadeup.madeupmadeup.madeupmadeup": "[BEARER]",
        "ghp_" + "madeup" * 5: "[SERVICE_KEY]",
        "a token of thanks": "a token of thanks",
        None: None,
    }
    scanned_df = scan_secrets(create_documents_df(spark, list(expected)))
    redacted_df = scanned_df.select(
        "text", redact_spans(col("text"), col("spans")).alias("cleaned")
    )
    assert dict(to_sorted_tuples(redacted_df)) == expected


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path, either_size):
    ledger_dir = str(tmp_path / "ledger")
    old_text = "token=abcdef pin 1234"
    new_text = "pin 123456"

    def run_scan(texts, pin_pattern):
        rules = [*BASE_RULES, SecretRule("pin", pin_pattern)]
        findings = collect_by_doc_id(
            scan_secrets(create_documents_df(spark, texts), ledger_dir, rules),
            format_spans(col("spans")),
        )
        pair_count = (
            BlobLedger(spark, ledger_dir)
            .scans()
            .agg(F.sum(size("rule_versions")))
            .first()[0]
        )
        return [findings[doc_id][0] for doc_id in range(len(texts))], pair_count

    both_spans = "assign:0:12,pin:17:21"
    assert run_scan([old_text] * 3, "[0-9]{4}") == ([both_spans] * 3, 4)
    assert run_scan([new_text, old_text], "[0-9]{4}") == (["pin:4:8", both_spans], 8)
    assert run_scan([new_text, old_text], "[0-9]{6}") == (
        ["pin:4:10", "assign:0:12"],
        10,
    )
    assert run_scan([old_text], "[0-9]{4}") == ([both_spans], 10)
