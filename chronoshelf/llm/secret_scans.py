"""Incrementally scan all file versions for secrets, running each rule once per distinct content.

File versions are identified by a hash of their content, and rules by a hash of their definition.
Each ledger row records both the rule versions run on a blob and their findings, so an interrupted
scan cannot incorrectly mark a blob as clean. Findings are stored as offsets, so the ledger contains
no secrets.

Null text is treated as empty and has no findings. Every input row, including duplicates, produces
one output row.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from chronoshelf.llm import blobs
from chronoshelf.llm.rows import pack_row, unpack_row
from chronoshelf.llm.steps import materialize, materialize_persistent, sparing_disk
from chronoshelf.llm.words import text_or_empty
from chronoshelf.operators.skew import lookup_join, prefilter_by_keys
from chronoshelf.workspace import removing_steps

_LEDGER_SCHEMA = """
    blob BINARY,
    versions ARRAY<STRING>,
    findings ARRAY<STRUCT<version: STRING, start: BIGINT, end: BIGINT>>
"""


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule, defined by a Java regex that must not match the empty string.

    Matches are leftmost and non-overlapping. A match is reported only if capture group `group` has
    at least `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented formats of common credentials.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def _extract_matches(rule: SecretRule) -> Column:
    """Return a rule's matches in `text`, each with its length and that of the preceding gap."""

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda string: length(string))

    def get_group_lengths(group: int) -> Column:
        return get_lengths(regexp_extract_all("text", lit(rule.pattern), group))

    # The gap after the last match is zipped with nulls, so it is never reported as a finding.
    segments = arrays_zip(
        get_lengths(split("text", rule.pattern)).alias("gap"),
        get_group_lengths(0).alias("length"),
        get_group_lengths(rule.group).alias("group_length"),
    )
    matches = transform(
        segments,
        lambda segment: struct(
            lit(rule.version).alias("version"),
            segment["gap"].alias("gap"),
            segment["length"].alias("length"),
            (segment["group_length"] >= rule.min_length).alias("counts"),
        ),
    )
    should_extract = array_contains("versions", rule.version) & col("text").rlike(
        rule.pattern
    )
    return when(should_extract, matches)


def _scan_blobs(pending_blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's `text` with the rules in `versions`; return only blobs with `findings`."""
    matches = flatten(array_compact(array(*map(_extract_matches, rules))))
    segments = pending_blobs.select("blob", posexplode(matches).alias("place", "piece"))
    match_window = Window.partitionBy("blob", "version").orderBy("place")
    end_offset = F.sum(col("gap") + col("length")).over(match_window)
    finding = struct("version", (col("end") - col("length")).alias("start"), "end")
    return (
        segments.select("blob", "place", "piece.*")
        .withColumn("end", end_offset)
        .where("counts")
        .groupBy("blob")
        .agg(collect_list(finding).alias("findings"))
    )


def _current_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each blob's findings for the given rules, sorted by start offset, then rule order."""
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("version")
    )
    kinds = lit([rule.kind for rule in rules])
    sorted_findings = array_sort(collect_set(struct("start", "number", "end")))
    findings = transform(
        sorted_findings,
        lambda finding: struct(
            kinds[finding["number"] - 1].alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        ),
    )
    return (
        ledger.select("blob", inline("findings"))
        .withColumn("number", rule_position)
        .where(col("number") > 0)
        .groupBy("blob")
        .agg(findings.alias("findings"))
    )


@removing_steps()
def scan_secrets(
    docs: DataFrame,
    ledger: str,
    rules: Sequence[SecretRule] = RULES,
    *,
    text: str = "text"
) -> DataFrame:
    """Add `findings`, an array of (`kind`, `start`, `end`), and record new scans in `ledger`.

    The input may contain any number of paths and versions. Offsets are zero-based, in code points,
    with an exclusive end. Changing or adding a rule rescans the blobs with only that rule.
    """
    if not rules:
        raise ValueError("A scan needs at least one rule")
    spark, rules = docs.sparkSession, list(dict.fromkeys(rules))
    rows = pack_row(docs, blob=blobs.content_hash(text_or_empty(text)))
    input_blobs = materialize(rows.select("blob").distinct())

    def read_ledger() -> DataFrame:
        return prefilter_by_keys(
            blobs.read_parquet_or_empty(spark, ledger, _LEDGER_SCHEMA),
            input_blobs,
            ["blob"],
        )

    completed_scans = (
        read_ledger()
        .groupBy("blob")
        .agg(flatten(collect_set("versions")).alias("done"))
    )
    rule_versions = lit([rule.version for rule in rules])
    pending_versions = coalesce(
        array_except(rule_versions, "done"), rule_versions
    ).alias("versions")
    pending_blobs = input_blobs.join(completed_scans, "blob", "left").select(
        "blob", pending_versions
    )
    pending_blobs = materialize(pending_blobs.where(size("versions") > 0))
    if not pending_blobs.isEmpty():
        new_findings = _scan_blobs(
            blobs.fetch_texts(docs, text_or_empty(text), pending_blobs), rules
        )
        with sparing_disk(spark):
            pending_blobs.join(new_findings, "blob", "left").write.parquet(
                ledger, mode="append"
            )

    findings = materialize_persistent(_current_findings(read_ledger(), rules))
    joined = lookup_join(rows, findings, ["blob"], "left")
    return unpack_row(
        joined.withColumn("findings", coalesce("findings", array())), "findings"
    )
