"""Secret scanning with a trigram inverted index, using only built-in Spark functions.

Each rule's pattern is compiled to a Boolean trigram query. The postings of those trigrams are intersected
per document, and the pattern runs only on documents that satisfy its query. A rule with no required trigrams
runs on every document.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import SettingsError
from tillcast.llm.frames import join_lookup_value, add_temp_column, stage, text_or_empty
from tillcast.llm.spans import let, replace_spans, running
from tillcast.llm.trigram_query import MATCH_ALL, Query, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that must never match an empty string. Its ``group`` must capture at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal keys.
CORE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Published formats of service tokens, private keys and credentials embedded in URLs.
RULES = (
    *CORE_RULES,
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("url", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)

_CHUNK_SIZE = 1024
_FINDINGS_SCHEMA = "array<struct<start:int,rule:int,end:int,kind:string>>"


def _posting_id() -> Column:
    """Return a non-null hash of ``doc_id``. Colliding documents share postings, which only adds candidates."""
    return F.xxhash64("doc_id")


def _hash_trigram(trigram: str) -> Column:
    return F.hash(F.lit(trigram))


def _matches_any_trigram(trigrams: Collection[str]) -> Column:
    return F.col("trigram").isin(
        [_hash_trigram(trigram) for trigram in sorted(trigrams)]
    )


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build ``(trigram, document)`` postings from lowercased text, for all byte trigrams or only ``trigrams``.

    Both columns are hashes. With a full index stored in trigram order, new rules read only a few row groups.
    """
    # Split into overlapping chunks so that rows exploded per position stay small, regardless of text length.
    chunks_sql = f"transform(sequence(1, length(bytes) + 1, {_CHUNK_SIZE}), at -> substring(bytes, at, {_CHUNK_SIZE + 2}))"
    postings = (
        docs.select(
            _posting_id().alias("document"),
            F.lower(text_or_empty()).cast("binary").alias("bytes"),
        )
        .selectExpr("document", f"explode({chunks_sql}) AS chunk")
        .selectExpr("*", "explode(sequence(1, greatest(length(chunk) - 2, 1))) AS at")
        .selectExpr("hash(substring(chunk, at, 3)) AS trigram", "document")
    )
    return (
        postings.where(_matches_any_trigram(trigrams)) if trigrams else postings
    ).distinct()


def find_candidate_rules(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return each ``document`` that satisfies at least one query, with the matching rule ids in ``rules``."""

    def has_trigram(trigram: str) -> Column:
        return F.bool_or(F.col("trigram") == _hash_trigram(trigram))

    postings = index.where(_matches_any_trigram(_get_query_trigrams(queries)))
    matched_rule_ids = [
        F.when(query.evaluate(has_trigram), rule_id)
        for rule_id, query in queries.items()
    ]
    rules_by_document = postings.groupBy("document").agg(
        F.array(*matched_rule_ids).alias("rules")
    )
    return rules_by_document.withColumn("rules", F.array_compact("rules")).where(
        F.size("rules") > 0
    )


def _get_query_trigrams(queries: dict[int, Query]) -> set[str]:
    return set().union(*(query.trigrams() for query in queries.values()))


def _find_rule_matches(text: Column, rule_id: int, rule: SecretRule) -> Column:
    """Return a rule's leftmost non-overlapping matches, or null. Offsets are cumulative sums of match and gap lengths."""

    def build_finding(match: Column, end: Column) -> Column:
        return F.struct(end - F.length(match), F.lit(rule_id), end, F.lit(rule.kind))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        end_offsets = running(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            F.try_add,
        )
        secrets = (
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        findings = F.zip_with(matches, end_offsets, build_finding).cast(
            _FINDINGS_SCHEMA
        )
        valid_findings = F.zip_with(
            findings,
            secrets,
            lambda finding, secret: F.when(
                F.length(secret) >= rule.min_length, finding
            ),
        )
        return F.when(F.size(matches) > 0, F.array_compact(valid_findings))

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> tuple[DataFrame, str]:
    if not rules:
        raise SettingsError("A secret scan needs at least one rule.")
    queries = {
        rule_id: query
        for rule_id, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    findings = [
        _find_rule_matches(text_or_empty(), rule_id, rule)
        for rule_id, rule in enumerate(rules)
    ]
    temp_cols = []
    if queries:
        index = (
            build_trigram_index(docs, _get_query_trigrams(queries))
            if index is None
            else index
        )
        docs, candidate_rules_col = join_lookup_value(
            docs,
            _posting_id(),
            *stage(find_candidate_rules(index, queries).toDF("key", "value")),
        )
        temp_cols.append(candidate_rules_col)
        for rule_id in queries:
            findings[rule_id] = F.when(
                F.array_contains(candidate_rules_col, rule_id), findings[rule_id]
            )

    sorted_findings = F.sort_array(F.flatten(F.array_compact(F.array(*findings))))
    spans = F.transform(
        sorted_findings,
        lambda finding: F.struct(
            *(finding[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    docs, spans_col = add_temp_column(docs, spans)
    return docs.drop(*temp_cols), spans_col


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each full match, sorted by start and then by rule.

    ``index`` is the stored output of ``build_trigram_index`` for these documents. If omitted, only the
    postings that the rules need are built. Each row is scanned independently, regardless of its length or
    id. Null or empty text has no secrets, and empty input produces an empty result.
    """
    with_spans, spans_col = _scan_documents(docs, rules, index)
    return with_spans.withColumn("secrets", F.col(spans_col)).drop(spans_col)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace secrets in ``text`` with ``replacement``, preserving all rows and columns. Null text stays null."""
    with_spans, spans_col = _scan_documents(docs, rules, index)
    return with_spans.withColumn(
        "text", replace_spans(F.col("text"), F.col(spans_col), replacement)
    ).drop(spans_col)
