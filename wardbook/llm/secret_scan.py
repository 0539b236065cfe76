"""Incremental secret scanning of all file versions, backed by a ledger of scanned blobs.

A blob is a text, content-addressed by its SHA-256. The ledger records which rule versions each blob
has been scanned with, and their findings. A run scans only the (blob, rule version) pairs missing
from the ledger, so duplicates and files already scanned with the same rules only need hashing.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from wardbook.llm.spans import sort_distinct_spans, matches, span
from wardbook.llm.tables import (
    freeing_shuffles,
    materialize,
    unique_column_name,
    text_or_empty,
    join_document_attributes,
)
from wardbook.operators.joins import is_broadcastable
from wardbook.sources.files import Folder
from wardbook.workspace import new_scratch_folder


class SecretRule(NamedTuple):
    """A rule that reports ``pattern`` matches whose ``group`` has at least ``min_length`` characters.

    ``keyword`` must occur in every match; it is a fast prefilter that skips texts without it.
    """

    kind: str
    pattern: str
    keyword: str = ""
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the rule definition changes."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )

    def spans(self, text: Column) -> Column:
        """Return the spans of this rule's findings in ``text``."""
        rule_matches = matches(text, self.pattern)
        if self.min_length:
            rule_matches = F.filter(rule_matches, self._is_long_enough)
        spans = transform(
            rule_matches, lambda match: span(lit(self.kind), match.start, match.end)
        )
        return when(text.contains(self.keyword), spans).otherwise(array())

    def _is_long_enough(self, match: Column) -> Column:
        return (
            length(regexp_extract(match.value, self.pattern, self.group))
            >= self.min_length
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", "AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("upper_hex", r"[0-9A-F]{32,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,31}-----)?",
        "-----BEGIN",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", "eyJ"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*", "Bearer "),
    SecretRule("url_login", r"(?<=://)[^\s/:@]{1,64}:[^\s/@]{3,128}(?=@)", "://"),
    SecretRule(
        "service_key", r"\b(?:gh[pousr]|npm|hf|[rs]k_live)_[A-Za-z0-9]{20,}", "_"
    ),
)

LEDGER_SCHEMA = """blob_id binary, rule_versions array<string>,
    findings array<struct<rule_version:string, spans:array<struct<kind:string,start:int,end:int>>>>
"""


class BlobLedger:
    """An append-only Parquet table with one row per blob scan.

    Each row is self-contained, so an interrupted run leaves a valid ledger and concurrent runs at
    worst write duplicate rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def scans(self) -> DataFrame:
        """Read all rows of the ledger."""
        paths = [self._folder] if Folder(self._spark, self._folder).exists() else []
        return self._spark.read.schema(LEDGER_SCHEMA).parquet(*paths)

    def update(self, versions_df: DataFrame, rules: Sequence[SecretRule]) -> None:
        """Scan each blob in ``versions_df`` with the rules not yet applied to it and append the results."""
        texts_df = versions_df.select(
            _compute_blob_id().alias("blob_id"), text_or_empty().alias("text")
        )
        pending_df = materialize(
            self._unseen(texts_df.select("blob_id").distinct(), rules)
        )
        # With or without the broadcast, blobs are deduplicated map-side before any text is shuffled.
        if is_broadcastable(pending_df.select("blob_id")):
            texts_df = texts_df.join(
                broadcast(pending_df.select("blob_id")), "blob_id", "left_semi"
            )
        blobs_df = texts_df.dropDuplicates(["blob_id"]).join(pending_df, "blob_id")

        def apply_rule(rule: SecretRule) -> Column:
            is_pending = array_contains("rule_versions", rule.version)
            spans = when(is_pending, rule.spans(col("text")))
            return struct(lit(rule.version).alias("rule_version"), spans.alias("spans"))

        findings = F.filter(
            array(*map(apply_rule, rules)), lambda result: size(result.spans) > 0
        )
        scans_df = blobs_df.select(
            "blob_id", "rule_versions", findings.alias("findings")
        )
        with freeing_shuffles(self._spark):
            scans_df.write.mode("append").parquet(self._folder)

    def findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return ``(blob_id, spans)`` for each blob with findings from these exact rule versions."""
        spans = sort_distinct_spans(
            flatten(collect_list("spans")), [rule.kind for rule in rules]
        )
        return (
            self.scans()
            .select("blob_id", inline("findings"))
            .filter(col("rule_version").isin([rule.version for rule in rules]))
            .groupBy("blob_id")
            .agg(spans.alias("spans"))
        )

    def _unseen(self, blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        applied_versions = flatten(collect_list("rule_versions")).alias("met")
        pending_versions = array_except(
            lit([rule.version for rule in rules]), coalesce("met", array())
        )
        return (
            blobs_df.join(
                self.scans().groupBy("blob_id").agg(applied_versions), "blob_id", "left"
            )
            .select("blob_id", pending_versions.alias("rule_versions"))
            .filter(size("rule_versions") > 0)
        )


def scan_secrets(
    versions_df: DataFrame,
    ledger_folder: str | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Add ``spans``, the secrets detected in ``text``, sorted by start offset and then rule order.

    Each row is one version of one file. Other columns, such as its location, are passed through
    even if null, and an existing ``spans`` column is overwritten. Every row gets a result, including
    duplicates. Null and empty texts have no spans, and long texts are not truncated. Empty input
    produces empty output. Without ``ledger_folder``, a new ledger is created in the shared folder.
    """
    spark = versions_df.sparkSession
    ledger = BlobLedger(
        spark, ledger_folder or new_scratch_folder(spark, "blob-ledger")
    )
    ledger.update(versions_df, rules)
    findings_col = unique_column_name(versions_df, "found")
    return (
        join_document_attributes(
            versions_df,
            ledger.findings(rules),
            {"blob_id": _compute_blob_id()},
            findings_col,
            shared=True,
        )
        .withColumn("spans", coalesce(col(findings_col).spans, array()))
        .drop(findings_col)
    )


def _compute_blob_id() -> Column:
    return unhex(sha2(text_or_empty(), 256))
