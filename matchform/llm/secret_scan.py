"""Incrementally scan file histories for secrets, tracking completed scans in a ledger.

Each file version is addressed by the SHA-256 of its content (its blob). The ledger records which
rule versions have scanned each blob, along with their findings. A run scans only the missing
(blob, rule version) pairs, once each no matter how many paths and versions share the blob, then
joins the findings back to all of them. Editing a rule changes its version, so only it is rerun.

The ledger is an append-only Parquet folder of digests and offsets; it never stores secret values.
Each row is self-contained, so rows written by an interrupted run are valid and are not rescanned.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from matchform.llm.expressions import as_span, find_matches, sort_by, text_or_empty
from matchform.llm.screening import split_by_bitmap_filter
from matchform.operators.salting import salted_join
from matchform.schemas import to_ddl
from matchform.sources import folders
from matchform.sources.literal import create_literal_dataframe
from matchform.sources.scratch import scratch_scope, stage


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as leftmost non-overlapping matches of a Java regex.

    A match whose capture ``group`` is shorter than ``min_length`` is dropped and not retried.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{6,256}@"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{24,}=*"),
)

_LEDGER_SCHEMA = {
    "blob": "binary",
    "scanned_by": "array<string>",
    "findings": "array<struct<kind: string, start: int, end: int>>",
}


@dataclass(frozen=True)
class ScanLedger:
    """A ledger of completed scans, stored in ``folder``. The folder need not exist yet."""

    spark: SparkSession
    folder: str

    def entries(self) -> DataFrame:
        """Return one row per ``blob`` scan, with the rule versions applied (``scanned_by``) and
        their ``findings``. Each finding's ``kind`` is the rule version."""
        if not folders.exists(self.spark, self.folder):
            return create_literal_dataframe(self.spark, _LEDGER_SCHEMA)
        return self.spark.read.schema(to_ddl(_LEDGER_SCHEMA)).parquet(self.folder)

    def scan(
        self, versions_df: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
    ) -> DataFrame:
        """Scan ``versions_df`` and return every row with ``text`` replaced by ``secrets``.

        ``secrets`` holds spans sorted by start offset, then by rule order; spans from different
        rules may overlap. Other columns, such as path and revision, are passed through and may
        have any name or be null; an existing ``secrets`` column is overwritten. Texts are scanned
        in full, with null treated as empty. Duplicate rows are kept. Empty input returns no rows.
        """
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("give at least one rule, and each rule a kind of its own")
        metadata = struct("*").withField("secrets", lit(False)).dropFields("text")
        hashed_df = versions_df.select(
            metadata.alias("place"),
            xxhash64(metadata.cast("string")).alias("holder"),
            unhex(sha2(text_or_empty(), 256)).alias("blob"),
            text_or_empty().alias("content"),
        )
        metadata_df = stage(hashed_df.drop("content"))
        self._scan_unseen(metadata_df, hashed_df.drop("place"), rules)

        joined_df = salted_join(
            metadata_df, self._secrets(rules), ["blob"], ["holder"], "left"
        )
        secrets = coalesce("secrets", array())
        return joined_df.select(
            col("place").withField("secrets", secrets).alias("r")
        ).select("r.*")

    def _scan_unseen(
        self, metadata_df: DataFrame, content_df: DataFrame, rules: Sequence[SecretRule]
    ) -> None:
        """Run and record pending scans, identifying them by digest before shuffling any text."""
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(_union_arrays("scanned_by").alias("seen_by"))
        )
        pending_rules = array_except(
            _rule_versions(rules), coalesce("seen_by", array())
        )
        with scratch_scope(self.spark):
            pending_df = stage(
                metadata_df.groupBy("blob")
                .agg(F.min("holder").alias("holder"))
                .join(scanned_df, "blob", "left")
                .select("blob", "holder", pending_rules.alias("scanned_by"))
                .filter(size("scanned_by") > 0)
            )
            if pending_df.isEmpty():
                return
            if folders.exists(self.spark, self.folder):
                # Few texts are pending after the first scan; pre-filter to avoid shuffling them all.
                content_df, _ = split_by_bitmap_filter(content_df, pending_df, "holder")
            # Read each blob from one row. Adding holder to the join key avoids skew on common blobs.
            blobs_df = content_df.join(pending_df, ["blob", "holder"]).dropDuplicates(
                ["blob", "holder"]
            )
            findings = concat(*(_apply_rule(col("content"), rule) for rule in rules))
            entries_df = blobs_df.select(
                "blob", "scanned_by", findings.alias("findings")
            )
            entries_df.write.parquet(self.folder, mode="append")

    def _secrets(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the current rule versions' findings for each blob with any recorded finding."""
        versions = _rule_versions(rules)
        kinds = lit([rule.kind for rule in rules])

        def rule_position(finding: Column) -> Column:
            return array_position(versions, finding["kind"]).cast("int")

        current = F.filter(
            _union_arrays("findings"), lambda finding: rule_position(finding) > 0
        )
        ordered = sort_by(
            current, lambda finding: struct(finding["start"], rule_position(finding))
        )
        secrets = transform(
            ordered, lambda f: as_span(element_at(kinds, rule_position(f)), f)
        )
        findings_df = self.entries().filter(size("findings") > 0)
        return findings_df.groupBy("blob").agg(secrets.alias("secrets"))


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules])


def _union_arrays(column_name: str) -> Column:
    """Aggregate a blob's arrays into their union. Groups are small: one entry per rule change."""
    return array_distinct(flatten(collect_list(column_name)))


def _apply_rule(content: Column, rule: SecretRule) -> Column:
    """Return the rule's matching spans, or an empty array if it is not in ``scanned_by``."""

    def meets_min_length(match: Column) -> Column:
        secret = regexp_extract(match["value"], rule.pattern, rule.group)
        return length(secret) >= rule.min_length

    matches = F.filter(find_matches(content, rule.pattern), meets_min_length)
    spans = transform(matches, lambda match: as_span(lit(rule.version), match))
    return when(array_contains("scanned_by", rule.version), spans).otherwise(array())
