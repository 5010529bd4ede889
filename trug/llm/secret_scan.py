"""Incremental secret scanning across all file versions, using only DataFrame operations.

File contents are treated as blobs addressed by SHA-256. A state table records the rule versions applied to each blob
and their findings. Each run scans only the (blob, rule version) pairs missing from that table, which avoids
rescanning duplicate or unchanged files with unchanged rules, and then joins the findings back to all paths.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trug.llm.columns import temp_column_name
from trug.operators.skew import salted_join
from trug.sources.store import VersionedTable
from trug.workspace import materialize_as_parquet


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds leftmost non-overlapping matches of a Java regex. ``pattern`` must not match an empty string.

    A match is reported as a finding of this ``kind`` if its capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, so that editing a rule triggers a rescan of all blobs."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]

    def matches(self, text: Column) -> Column:
        """Return all matches in order, with ``length``, ``gap`` from the previous one and a finding flag ``counts``."""
        pattern = F.lit(self.pattern)
        parts = F.arrays_zip(
            F.split(text, self.pattern).alias("gap"),
            F.regexp_extract_all(text, pattern, 0).alias("match"),
            F.regexp_extract_all(text, pattern, self.group).alias("value"),
        )
        return F.transform(
            F.filter(parts, lambda part: part["match"].isNotNull()),
            lambda part: F.struct(
                F.lit(self.version).alias("rule"),
                F.length(part["gap"]).alias("gap"),
                F.length(part["match"]).alias("length"),
                (F.length(part["value"]) >= self.min_length).alias("counts"),
            ),
        )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Well-known formats: PEM private keys, JSON web tokens, prefixed service tokens, and passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "service_token",
        r"(?=[gsx])(?:gh[opsru]_|sk_live_|xox[abprs]-)[A-Za-z0-9-]{20,}",
    ),
    SecretRule("url_password", r"://[^\s:/@]{1,256}+:[^\s/@]{3,256}+@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def _blob_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's ``text`` with its pending rules (``due``) and return state rows. Only matches are shuffled."""
    text, pending_rules = F.col("text"), F.col("due")
    rule_matches = [
        F.when(
            F.array_contains(pending_rules, r.version) & text.rlike(r.pattern),
            r.matches(text),
        )
        for r in rules
    ]
    end = F.sum(F.col("col.gap") + F.col("col.length")).over(
        Window.partitionBy("blob", "col.rule").orderBy("pos")
    )
    finding = F.struct(
        "col.rule", (F.col("end") - F.col("col.length")).alias("start"), "end"
    )
    return (
        blobs.select(
            "blob",
            pending_rules,
            F.concat(
                *[F.coalesce(matches, F.array()) for matches in rule_matches]
            ).alias("matches"),
        )
        .dropDuplicates(["blob"])
        .select("blob", pending_rules, F.posexplode_outer("matches"))
        .withColumn("end", end)
        .groupBy("blob", pending_rules.alias("rules"))
        .agg(F.collect_list(F.when(F.col("col.counts"), finding)).alias("findings"))
    )


class BlobScanStore:
    """Persistent scan state: rows of a ``blob`` hash, the versions of the ``rules`` applied, and their ``findings``.

    Only offsets are stored, never the secret values. Each run atomically appends one part.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.parts = VersionedTable(spark, path)

    def scan(
        self,
        versions: DataFrame,
        keys: Sequence[str],
        rules: Sequence[SecretRule] = RULES,
    ) -> DataFrame:
        """Return the ``keys`` (such as path and commit), ``blob`` hash and ``secrets`` for each row of ``versions``.

        ``secrets`` lists the ``kind``, ``start`` and ``end`` of each finding in the full ``text``, sorted by start
        offset and then by position in ``rules``. Findings from different rules may overlap.

        Null text is treated as an empty blob with no secrets. Keys may be null, duplicate rows are preserved, empty
        input returns no rows, and other columns are ignored.
        """
        if not rules:
            raise ValueError("at least one rule is needed")
        rules = list(dict.fromkeys(rules))
        key_col = temp_column_name()
        hashed_versions = versions.select(
            F.struct(*keys).alias(key_col), _blob_hash().alias("blob"), "text"
        )
        blob_refs = materialize_as_parquet(hashed_versions.drop("text"))
        # Join on one representative key per blob, so its duplicates neither skew a partition nor get scanned.
        representatives = materialize_as_parquet(
            self._due(
                blob_refs.groupBy("blob").agg(
                    F.min(F.xxhash64(key_col)).alias("holder")
                ),
                rules,
            )
        )
        pending_blobs = hashed_versions.withColumn("holder", F.xxhash64(key_col)).join(
            representatives, ["blob", "holder"]
        )
        self.parts.commit(_scan_blobs(pending_blobs, rules))
        secrets = F.coalesce("secrets", F.array()).alias("secrets")
        return salted_join(blob_refs, self._secrets(rules), ["blob"], "left").select(
            f"{key_col}.*", "blob", secrets
        )

    def _due(self, blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Filter the distinct ``blobs`` to those with pending rule versions, and list these versions in ``due``."""
        pending_rules = F.lit([rule.version for rule in rules])
        if self.parts.next_version() == 0:
            return blobs.withColumn("due", pending_rules)
        applied_rules = (
            self.parts.read()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        pending_rules = F.array_except(pending_rules, F.coalesce("seen", F.array()))
        return (
            blobs.join(applied_rules, "blob", "left")
            .withColumn("due", pending_rules)
            .filter(F.size("due") > 0)
            .drop("seen")
        )

    def _secrets(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the blobs that have findings for the given rules, each with its sorted ``secrets``."""
        rank = (
            F.array_position(
                F.lit([rule.version for rule in rules]), F.col("rule")
            ).cast("int")
            - 1
        )
        findings = (
            self.parts.read()
            .select("blob", F.inline("findings"))
            .withColumn("rank", rank)
            .filter("rank >= 0")
        )
        kinds = F.lit([rule.kind for rule in rules])
        secrets = F.transform(
            F.sort_array(F.collect_list(F.struct("start", "rank", "end"))),
            lambda finding: F.struct(
                F.get(kinds, finding["rank"]).alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            ),
        )
        return findings.groupBy("blob").agg(secrets.alias("secrets"))
