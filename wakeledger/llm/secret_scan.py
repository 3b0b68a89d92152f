"""Detect credentials and use their ownership to distinguish live secrets from copied examples.

A key from documentation appears under many unrelated owners, while a leaked key stays with one
owner, however many of their repositories contain it. Each candidate value is therefore hashed, and
distinct repositories and owners are counted per hash across the corpus. Raw values never leave the
task that found them.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    get,
    lit,
    when,
    xxhash64,
)

from wakeledger.llm.tables import (
    KEY_TYPE,
    column,
    limit_arrow_batch_size,
    pack_columns,
    row_key,
    unpack_columns,
)
from wakeledger.operators.scaling import join_lookup
from wakeledger.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    The value is the last capture group, or the whole match if there are no groups, and must have at
    least ``least`` characters. A ``tentative`` rule is prone to false positives, so it only reports
    matches whose verdict is in ``LIVE_STATUSES``.
    """

    kind: str
    pattern: str
    least: int = 1
    tentative: bool = False


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule(
        "prefixed",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza)[\w-]{20,}",
        tentative=True,
    ),
    SecretRule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", tentative=True),
    SecretRule("bearer", r"\bBearer +([\w.~+/=-]{20,})", tentative=True),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", least=8, tentative=True),
    SecretRule(
        "private_key",
        r"PRIVATE KEY-----\s([A-Za-z0-9+/=\s]{64,})-----END",
        tentative=True,
    ),
)

# Verdicts that indicate a potentially active credential.
LIVE_STATUSES = ("live", "spread")

# Values with lower Shannon entropy, in bits per character, are treated as placeholders.
MIN_ENTROPY = 2.5

_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|changeme|placeholder|your[_-]|x{6}", re.IGNORECASE
)
_DIGEST_LABEL_PATTERN = re.compile(
    r"\b(commit|revision|sha-?\d*|md5|checksum|digest)(sum)?\W{1,4}\Z", re.IGNORECASE
)
_MATCH_SCHEMA = pa.schema(
    {
        "at": pa.int64(),
        "rule": pa.int32(),
        "match_start": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value_hash": pa.string(),
        "harmless": pa.string(),
    }
)


def _is_likely_secret(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= MIN_ENTROPY and not _PLACEHOLDER_PATTERN.search(value)


def _classify_false_positive(rule: SecretRule, match: re.Match) -> str | None:
    """Return the false-positive category implied by the value or its preceding label, if any."""
    if not _is_likely_secret(match[match.re.groups]):
        return "placeholder"
    digest_label = _DIGEST_LABEL_PATTERN.search(
        match.string, max(match.start() - 20, 0), match.start()
    )
    return "digest" if rule.kind == "hex" and digest_label else None


def _iter_matches(texts: pa.Array) -> Iterator[tuple]:
    for rule_idx, rule in enumerate(RULES):
        pattern = re.compile(rule.pattern, re.ASCII)
        # Prefilter with Arrow, which skips the many non-matching texts much faster than Python.
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            for match in pattern.finditer(texts[row_idx].as_py()):
                if len(value := match[pattern.groups]) >= rule.least:
                    value_hash = hashlib.sha256(value.encode()).hexdigest()
                    offsets = match.start(), *match.span(pattern.groups)
                    yield row_idx, rule_idx, *offsets, value_hash, _classify_false_positive(
                        rule, match
                    )


def _extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if matches := list(_iter_matches(batch["text"])):
            match_batch = pa.record_batch(
                [list(values) for values in zip(*matches)], schema=_MATCH_SCHEMA
            )
            metadata = batch.drop_columns("text").take(match_batch["at"])
            names = metadata.column_names + match_batch.column_names[1:]
            yield pa.record_batch(
                metadata.columns + match_batch.columns[1:], names=names
            )


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per value hash.

    ``n_copies`` is the repository count excluding the owner with the most repositories.
    """
    return (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(
            F.sum("count").alias("n_repositories"),
            F.count("*").alias("n_owners"),
            (F.sum("count") - F.max("count")).alias("n_copies"),
        )
    )


def find_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    example_owners: int = 10,
    example_copies: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    witnesses: DataFrame | None = None,
) -> DataFrame:
    """Return one row per match of ``RULES``, using leftmost, non-overlapping matches per kind.

    Each finding has the source row's ``key`` and ``doc_id``, the ``rule`` index and its ``kind``,
    and three code point offsets: ``match_start``, which includes any label such as ``token=``, and
    the value's ``start`` and exclusive ``end``. It also has the ``value_hash``, the value's
    ``n_repositories`` and ``n_owners`` across all kinds, and the first applicable ``verdict``:

    - ``example``: found under at least ``example_owners`` owners, or under at least three owners
      and in at least ``example_copies`` repositories outside its main owner;
    - ``placeholder``: has low entropy or matches a known placeholder pattern;
    - ``digest``: a bare hex string preceded by a label such as "commit" or "sha256";
    - ``live``: found under a single owner;
    - ``spread``: treated as live, but copied to a few other owners.

    ``witnesses`` are additional documents used only for ownership counts, such as duplicates
    removed by an earlier step.

    Null and empty texts produce no findings. Null owners count as one owner, and an owner's null
    repositories count as one repository. Rows with the same id and text are reported once. Other
    columns are ignored, and empty input produces empty output.
    """

    def scan_candidates(df: DataFrame) -> DataFrame:
        texts = limit_arrow_batch_size(df).select(
            row_key(id_col, text_col),
            xxhash64(column(owner_col)).alias("owner"),
            xxhash64(column(repository_col)).alias("repository"),
            column(text_col).alias("text"),
        )
        schema = (
            f"key {KEY_TYPE}, owner bigint, repository bigint, rule int, match_start int,"
            " start int, end int, value_hash string, harmless string"
        )
        return texts.mapInArrow(_extract_candidates, schema)

    candidates = materialize(scan_candidates(docs), "candidates")
    all_candidates = (
        candidates
        if witnesses is None
        else candidates.union(scan_candidates(witnesses))
    )
    ownership = _aggregate_ownership(all_candidates)
    is_widely_copied = (col("n_owners") >= 3) & (col("n_copies") >= example_copies)
    verdict = coalesce(
        when((col("n_owners") >= example_owners) | is_widely_copied, "example"),
        "harmless",
        expr("if(n_owners = 1, 'live', 'spread')"),
    )
    kind = get(lit([rule.kind for rule in RULES]), "rule")
    is_tentative = get(lit([rule.tentative for rule in RULES]), "rule")
    distinct_candidates = candidates.drop("owner", "repository").distinct()
    return (
        join_lookup(
            distinct_candidates,
            materialize(ownership, "ownership"),
            ["value_hash"],
            "inner",
            candidates,
        )
        .withColumns({"doc_id": col("key.doc_id"), "kind": kind, "verdict": verdict})
        .filter(~is_tentative | col("verdict").isin(*LIVE_STATUSES))
        .drop("harmless", "n_copies")
    )


def _redact_spans(texts: pa.Array, spans: pa.Array, mask: str) -> pa.Array:
    def redact_text(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for start, end in sorted((span["start"], span["end"]) for span in text_spans):
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    has_spans = spans.is_valid()
    redacted = map(
        redact_text, texts.filter(has_spans).to_pylist(), spans.drop_null().to_pylist()
    )
    return pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))


def redact_secrets(
    docs: DataFrame,
    findings: DataFrame,
    mask: str = "[REDACTED]",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace each span in ``findings`` with ``mask``, merging overlapping spans.

    All rows and columns are preserved. Texts without findings, including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _redact_spans(texts, spans, mask)

    spans = findings.groupBy("key").agg(
        expr("collect_list(struct(start, end)) AS spans")
    )
    joined = pack_columns(docs, row_key(id_col, text_col)).join(
        materialize(spans, "spans"), "key", "left"
    )
    redacted_text = arrow_udf(redact_batch, "string")(col("row")[text_col], "spans")
    return unpack_columns(limit_arrow_batch_size(joined), {text_col: redacted_text})
