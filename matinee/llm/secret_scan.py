"""Incrementally scan all file versions for secrets, once per distinct content and rule version.

A *blob* is a text identified by its SHA-256. The ledger is an append-only table. Each row records
which rule versions were run on one blob and their match offsets; the secrets themselves are never
stored. Rows are self-contained, so interrupted or repeated runs leave the ledger consistent.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.llm.corpus import text_or_empty, slice_text_batches
from matinee.llm.groups import join_skewed_groups
from matinee.sources.folders import exists
from matinee.sources.scratch import stored

_LEDGER_SCHEMA = (
    "blob BINARY, versions ARRAY<STRING>,"
    " matches ARRAY<STRUCT<version: STRING, start: BIGINT, end: BIGINT>>"
)


@dataclass(frozen=True)
class Rule:
    """A regex rule that detects one kind of secret using leftmost, non-overlapping matches.

    A match is dropped if its capture ``group`` is shorter than ``min_length`` characters. The
    pattern must be valid in both Python and RE2, so lookaround is unsupported. Case folding and
    character classes use ASCII semantics.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        """Hash of the rule's fields. Changing any field causes the rule to rescan every blob."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span()


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule("private-key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----"),
    Rule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url-password", r"://[A-Za-z0-9._%+-]+:[^\s/@]{3,}@"),
)


class ScanResult(NamedTuple):
    findings: DataFrame
    # Number of (blob, rule version) pairs that were not already in the ledger.
    scanned_pairs: int


def scan_secrets(
    file_versions: DataFrame,
    ledger_path: str,
    key_cols: Sequence[str],
    rules: Sequence[Rule] = RULES,
) -> ScanResult:
    """Update the ledger at ``ledger_path`` and return the findings for every input row.

    ``file_versions`` must contain ``text`` and ``key_cols``, such as a path and a revision. The
    output has one row per input row, including null and duplicate keys, with the key columns and
    ``findings``, a list of ``(kind, start, end)`` with end-exclusive code point offsets. The list
    is sorted by start and then by rule, and is empty for null or empty text. Matches from rule
    versions no longer in ``rules`` remain in the ledger but are not reported.
    """
    spark = file_versions.sparkSession
    hashed_files = file_versions.select(
        F.struct(*key_cols).alias("key"), text_or_empty()
    ).select(
        "*",
        F.unhex(F.sha2("text", 256)).alias("blob"),
        F.xxhash64("key").alias("holder"),
    )
    paths = stored(hashed_files.drop("text"))
    blobs = stored(
        paths.groupBy("blob").agg(
            F.min("holder").alias("holder"), F.count("*").alias("n_paths")
        )
    )

    active_versions = F.lit([rule.version for rule in rules]).cast("array<string>")
    pending_versions = F.array_except(
        active_versions, F.coalesce("versions", F.array())
    )
    pending_blobs = stored(
        blobs.join(_read_ledger(spark, ledger_path), "blob", "left")
        .select("blob", "holder", pending_versions.alias("versions"))
        .where(F.size("versions") > 0)
    )
    # Adding holder to the join key selects one copy per blob and spreads the rest to avoid skew.
    texts = hashed_files.join(pending_blobs, ["blob", "holder"]).dropDuplicates(
        ["blob", "holder"]
    )
    observation = Observation()
    pair_count = F.coalesce(F.sum(F.size("versions")), F.lit(0)).alias("pairs")
    _scan(texts, rules).observe(observation, pair_count).write.parquet(
        ledger_path, mode="append"
    )

    blob_findings = blobs.join(_read_ledger(spark, ledger_path), "blob").select(
        "blob",
        "n_paths",
        _matches_to_findings(F.col("matches"), rules).alias("findings"),
    )
    file_findings = join_skewed_groups(
        paths, stored(blob_findings), ["blob"], size="n_paths", spread_by=["holder"]
    )
    return ScanResult(
        file_findings.select("key.*", "findings"), observation.get["pairs"]
    )


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger and aggregate the scanned rule versions and matches for each blob."""
    entries = spark.read.schema(_LEDGER_SCHEMA).parquet(
        *([path] if exists(spark, path) else [])
    )
    return entries.groupBy("blob").agg(
        *(
            F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
            for name in ("versions", "matches")
        )
    )


def _scan(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan ``texts(blob, versions, text)`` and return the new ledger rows."""
    schema = to_arrow_schema(StructType.fromDDL(_LEDGER_SCHEMA))
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_blobs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            pending_versions = batch["versions"].to_pylist()
            matches = [[] for _ in pending_versions]
            for version, rule in rules_by_version.items():
                pending_rows = np.flatnonzero(
                    [version in versions for versions in pending_versions]
                )
                # Prefilter with RE2, which is fast but does not return match offsets here.
                has_match = pc.match_substring_regex(
                    batch["text"].take(pending_rows), rule.pattern
                )
                for row in pending_rows[has_match.to_numpy(zero_copy_only=False)]:
                    spans = rule.spans(batch["text"][row].as_py())
                    matches[row] += [(version, start, end) for start, end in spans]
            yield pa.record_batch(
                [batch["blob"], pending_versions, matches], schema=schema
            )

    valid_text = F.make_valid_utf8("text").alias("text")
    return texts.select("blob", "versions", valid_text).mapInArrow(
        scan_blobs, _LEDGER_SCHEMA
    )


def _matches_to_findings(matches: Column, rules: Sequence[Rule]) -> Column:
    """Return the matches for ``rules`` as ``(kind, start, end)``, sorted by start, then rule."""
    versions = F.lit([rule.version for rule in rules]).cast("array<string>")
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")

    def to_sort_key(match: Column) -> Column:
        rule_index = (
            F.array_position(versions, match["version"]).cast("int").alias("rule")
        )
        return F.struct(
            match["start"].alias("start"), rule_index, match["end"].alias("end")
        )

    def to_finding(match: Column) -> Column:
        kind = F.element_at(kinds, match["rule"]).alias("kind")
        return F.struct(kind, match["start"].alias("start"), match["end"].alias("end"))

    active_matches = F.filter(
        F.transform(matches, to_sort_key), lambda match: match["rule"] > 0
    )
    return F.transform(F.sort_array(active_matches), to_finding)
