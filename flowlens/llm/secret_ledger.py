"""Scan every version of every file for secrets, without ever scanning the same content twice.

Content is addressed by its SHA-256, and a rule by a hash of its definition. A ledger records which
pairs of the two have been scanned and what was found. Only built-in functions run, and the ledger
holds offsets but no secrets.
"""

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.values import string_array_literal
from flowlens.llm.columns import wrap_rows, column, text_of, unwrap_rows
from flowlens.llm.spans import SPANS_SCHEMA, find_spans, sort_spans, empty_spans, redact
from flowlens.operators.joins import join_sparse, join_wide
from flowlens.sources.storage import Location, stage_as_parquet
from flowlens.sources.stores import AppendTable

_LEDGER_SCHEMA = f"blob binary, scanned array<string>, findings array<struct<rule:string,spans:{SPANS_SCHEMA}>>"


@dataclass(frozen=True)
class SecretRule:
    """A Java pattern whose matches are secrets if their ``group`` has ``min_length`` characters.

    Every match must contain one of the ``hints``, if there are any. Texts without one are passed over.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Changes whenever the rule does, which makes all content unseen for it."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: Column) -> Column:
        def long_enough(match: Column) -> Column:
            value = (
                F.regexp_extract(match, self.pattern, self.group)
                if self.group
                else match
            )
            return F.length(value) >= self.min_length

        hinted = reduce(or_, map(text.contains, self.hints), F.lit(not self.hints))
        return F.when(
            hinted, find_spans(text, self.kind, self.pattern, long_enough)
        ).otherwise(empty_spans())


# Assignments to a telling name, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        hints=(":", "="),
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}", ("AKIA",)),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# Credentials that their published format gives away.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\w+/=:,\s\\]++|-(?!-))*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
        ("PRIVATE KEY-----",),
    ),
    SecretRule(
        "github", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,})", ("_",)
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", ("xox",)),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", (".eyJ",)),
    SecretRule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", ("://",)),
)


class SecretLedger:
    """What has been scanned so far, kept in a folder that only grows. It has one writer at a time."""

    def __init__(
        self,
        folder: Location,
        rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES,
    ):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("give at least one rule, and each a kind of its own")
        self.rules = tuple(rules)
        self._entries = AppendTable(folder, _LEDGER_SCHEMA)
        self._versions = string_array_literal(rule.version for rule in rules)

    def update(
        self, versions: DataFrame, text: str = "text", path: Sequence[str] = ("doc_id",)
    ) -> int:
        """Scan each blob with the rules that it has not met yet, and return the number of such pairs.

        ``path`` names the columns that tell the versions apart, such as file and commit. They only
        pick which copy of a blob is read, and may be null or repeat. An update that stops midway
        records nothing.
        """
        copies = versions.select(
            F.xxhash64(*map(column, path)).alias("copy"),
            text_of(text).alias("text"),
            _blob_hash(text).alias("blob"),
        )
        history = (
            self._entries.read()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("scanned")).alias("done"))
        )
        unseen = F.array_except(self._versions, F.col("done"))
        done = F.coalesce("done", string_array_literal([]))
        blobs = stage_as_parquet(
            copies.groupBy("blob")
            .agg(
                F.min("copy").alias("first"),
                (F.min("copy") < F.max("copy")).alias("repeated"),
            )
            .join(history, "blob", "left")
            .withColumn("done", done)
        )
        is_due = F.size(unseen) > 0
        is_familiar = F.col("repeated") | (F.size("done") > 0)
        pairs, due, familiar = blobs.agg(
            F.sum(F.size(unseen)), F.count_if(is_due), F.count_if(is_familiar)
        ).first()
        if not pairs:
            return 0

        # The texts meet the shorter list: the blobs to scan, or those that aren't simply new and unique.
        if due <= familiar:
            listed = blobs.where(is_due).select(
                "blob", F.col("first").alias("copy"), "done"
            )
            pending = join_wide(copies, listed, ["blob", "copy"])
        else:
            marked = join_sparse(
                copies, blobs.where(is_familiar).drop("repeated"), ["blob"]
            )
            pending = marked.withColumn("done", done).where(
                is_due & (F.coalesce("first", "copy") == F.col("copy"))
            )
        findings = F.filter(
            F.array(*map(_scan_if_unseen, self.rules)), lambda x: F.size(x["spans"]) > 0
        )
        entries = pending.select(
            "blob", unseen.alias("scanned"), findings.alias("findings")
        )
        self._entries.append(uuid.uuid4().hex, entries.distinct())
        return pairs

    def findings(self) -> DataFrame:
        """Each ``blob`` in which the current rules have found something, with its ``spans``."""
        spans = sort_spans(
            F.flatten(F.collect_list("spans")), [rule.kind for rule in self.rules]
        )
        return (
            self._entries.read()
            .select("blob", F.inline("findings"))
            .where(F.array_contains(self._versions, F.col("rule")))
            .groupBy("blob")
            .agg(spans.alias("spans"))
        )

    def scan(
        self, versions: DataFrame, text: str = "text", path: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger, then add ``blob_id`` and ``spans`` to every version, old or new.

        Spans cover whole matches, by start and then in the order of the rules. Rules are searched
        one by one, so their spans may overlap. A null text is the empty blob, which has no spans.
        Every row stays, repeated or not, and columns with these two names are replaced.
        """
        found = self._with_findings(versions, text, path)
        blob_id = F.lower(F.hex("blob"))
        return unwrap_rows(
            found, blob_id=blob_id, spans=F.coalesce("spans", empty_spans())
        )

    def redact(
        self, versions: DataFrame, text: str = "text", path: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Like :meth:`scan`, but put ``[kind]`` in place of each secret. Other texts stay as they are."""
        original = F.col("row")[text]
        cleaned = redact(F.make_valid_utf8(original), F.col("spans"))
        changes = {text: F.when(F.col("spans").isNull(), original).otherwise(cleaned)}
        return unwrap_rows(self._with_findings(versions, text, path), **changes).select(
            *map(column, versions.columns)
        )

    def _with_findings(
        self, versions: DataFrame, text: str, path: Sequence[str]
    ) -> DataFrame:
        self.update(versions, text, path)
        return join_sparse(
            wrap_rows(versions, blob=_blob_hash(text)),
            stage_as_parquet(self.findings()),
            ["blob"],
        )


def _blob_hash(text: str) -> Column:
    return F.unhex(F.sha2(text_of(text), 256))


def _scan_if_unseen(rule: SecretRule) -> Column:
    spans = F.when(F.array_contains("done", rule.version), empty_spans()).otherwise(
        rule.spans(F.col("text"))
    )
    return F.struct(F.lit(rule.version).alias("rule"), spans.alias("spans"))
