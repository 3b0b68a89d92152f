"""Map labels from other factor lists to standard flows, using curated labels as training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lower, regexp_replace, trim, when

from wakeledger.functions.text import normalize_cas_number
from wakeledger.operators.learning import is_holdout
from wakeledger.operators.scaling import join_lookup
from wakeledger.session import run_concurrently
from wakeledger.sources.inputs import Source, open_inputs
from wakeledger.sources.scratch import materialize

# Full isomer prefixes mapped to their abbreviations.
_ISOMER_PREFIXES = {
    "ortho": "o",
    "meta": "m",
    "para": "p",
    "alpha": "α",
    "beta": "β",
    "gamma": "γ",
}

# Score contributed by each match key type when all records with the key agree on the substance.
MATCH_KEY_WEIGHTS = {"name": 0.35, "code": 0.3, "slip": 0.2, "formula": 0.15}


def _normalize_name(name: Column) -> Column:
    """Normalize a name to lowercase alphanumerics, with its abbreviated isomer prefix first.

    A trailing parenthetical is dropped, unless it is an oxidation state.
    """
    text = regexp_replace(lower(trim(name)), r" *\((?![ivx]+\))[^()]*\)\z", "")
    text = regexp_replace(text, r"\A(.*\p{L}), *(\S+)\z", "$2-$1")
    for prefix, abbreviation in _ISOMER_PREFIXES.items():
        text = regexp_replace(text, rf"\A{prefix}(?=[ -])", abbreviation)
    return regexp_replace(text, r"[^\p{L}\p{N}]", "")


def _extract_match_keys(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``name``, ``code`` and ``formula`` into one (``kind``, ``clue``) row per match key.

    Names that are one typo apart become equal after deleting at most one character from each
    (symmetric delete), so fuzzy matching needs only an equi-join and no pairwise comparison.
    """
    deletion_variants_expr = (
        "transform(sequence(0, length(plain)), at -> overlay(plain, '', at + 1, 1))"
    )
    normalized = df.withColumns(
        {"plain": _normalize_name(col("name")), "code": normalize_cas_number("code")}
    )
    stack_expr = f"""stack(4,
        'name', array(plain),
        'code', array(code),
        'formula', array(regexp_substr(formula, '^[A-Z].*')),
        'slip', array_distinct({deletion_variants_expr})
    ) AS (kind, clues)"""
    keys_by_kind = normalized.selectExpr(*keep_cols, stack_expr)
    return keys_by_kind.selectExpr(*keep_cols, "kind", "explode(clues) AS clue").filter(
        "length(clue) > 1"
    )


def _majority_vote(votes: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Return the most frequent value per key, with its vote share as ``<value_col>_share``."""
    most_frequent = (
        votes.groupBy(*keys, value_col)
        .count()
        .groupBy(keys)
        .agg(
            expr(f"min(struct(-count, {value_col})).{value_col} AS {value_col}"),
            expr(f"max(count) / sum(count) AS {value_col}_share"),
        )
    )
    return materialize(most_frequent, value_col)


def map_source_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a standard flow for every source label, with a holdout set for evaluation.

    Each name, spelling variant, CAS number and formula is mapped to a substance by majority vote
    over the flow list and the curated labels. Contexts are mapped using the curated labels alone.
    Each label is assigned its highest-scoring substance. ``confidence`` ranges from 0 to 1; a label
    with no known match key, or whose substance has no flow in that context, gets no suggestion.

    ``role`` is ``open`` for unmapped labels, ``test`` for about a fifth of the rest, which are
    excluded from voting, and ``train`` otherwise. A high-confidence suggestion that ``disagrees``
    with the curated mapping should be reviewed.
    """
    inputs = open_inputs(spark, source)
    flows = inputs.flow_list.selectExpr(
        "*", "name AS substance", "context AS standard_context"
    )
    is_test = is_holdout(
        inputs.source_labels.dropna(subset="mapped_uuid"), ["label_id"]
    )
    role = when(isnull("mapped_uuid"), "open").when(is_test, "test").otherwise("train")
    labels = inputs.source_labels.withColumn("role", role)
    flow_lookup = flows.selectExpr(
        "flow_uuid AS mapped_uuid", "substance", "standard_context"
    )
    train_labels = join_lookup(
        labels.filter("role = 'train'"), flow_lookup, ["mapped_uuid"], "inner"
    )
    train_labels = materialize(train_labels, "curated")

    flow_names = flows.selectExpr(
        "substance",
        "explode(array(name) || nvl(synonyms, array())) AS name",
        "cas AS code",
        "formula",
    )
    train_examples = flow_names.union(train_labels.select(flow_names.columns))
    substance_lookup, context_lookup = run_concurrently(
        spark,
        lambda: _majority_vote(
            _extract_match_keys(train_examples, "substance"),
            ["kind", "clue"],
            "substance",
        ),
        lambda: _majority_vote(train_labels, ["context"], "standard_context"),
    )
    support = sum(
        weight * expr(f"max(if(kind = '{kind}', substance_share, 0))")
        for kind, weight in MATCH_KEY_WEIGHTS.items()
    )
    best_matches = (
        join_lookup(
            _extract_match_keys(labels, "label_id"),
            substance_lookup,
            ["kind", "clue"],
            "inner",
        )
        .groupBy("label_id", "substance")
        .agg(support.alias("support"))
        .groupBy("label_id")
        .agg(expr("max(struct(support, substance)) AS best"))
    )
    enriched_labels = join_lookup(labels, context_lookup, ["context"]).join(
        best_matches, "label_id", "left"
    )
    target_flows = flows.groupBy("substance", "standard_context").agg(
        F.min("flow_uuid").alias("found")
    )
    return join_lookup(
        materialize(enriched_labels.selectExpr("* EXCEPT (best)", "best.*"), "labels"),
        target_flows,
        ["substance", "standard_context"],
    ).selectExpr(
        "label_id",
        "role",
        "found AS flow_uuid",
        "if(found IS NULL, 0, support * standard_context_share) AS confidence",
        "found != mapped_uuid AS disagrees",
    )
