import re
from collections import Counter
from itertools import permutations, product

import pytest

from tests.builders import configured
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    write_corpus_tables,
    run_reference_sql,
    documents,
    make_edge_case_rows,
    generate_text,
    tokenize_words,
)
from wakeledger.llm.filter_audit import audit_orders, evaluate_filters
from wakeledger.llm.queries import filter_interactions

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def reference_failures(doc_id, text, rows):
    text, words = text or "", tokenize_words(text)
    earlier_texts = [
        row[1] or "" for row in rows if None not in (doc_id, row[0]) and row[0] < doc_id
    ]
    checks = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": text in earlier_texts,
    }
    return {filter_name for filter_name, failed in checks.items() if failed}


def reference_audit(rows, labels):
    """Compute the expected audit by applying every filter order directly to the documents."""
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    counts, total_removed = {}, Counter()
    for source in {row[3] or "" for row in rows}:
        doc_failures = [
            (r[0], reference_failures(*r[:2], rows))
            for r in rows
            if (r[3] or "") == source
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = doc_failures
            for step, filter_name in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_name in failed
                ]
                remaining = [doc for doc in remaining if filter_name not in doc[1]]
                total_removed[source, filter_name] += len(removed)
                counts[source, order, step] = (
                    len(remaining),
                    len(removed),
                    sum(filter_name in failed for _, failed in doc_failures)
                    - len(removed),
                    sum(failed == {filter_name} for _, failed in doc_failures),
                    sum(doc_id in good_ids for doc_id in removed),
                    sum(doc_id in toxic_ids for doc_id in removed),
                )
    return sorted(
        (*key, *metrics, total_removed[key[0], key[1][key[2] - 1]])
        for key, metrics in counts.items()
    )


def test_report_handles_edge_cases_and_threshold_boundaries(spark, tmp_path):
    texts = [
        generate_text(7, 49),
        generate_text(8, 50),
        "\xa0".join(tokenize_words(generate_text(9, 60))),
    ]
    texts += [" ".join(f"w{i % n}" for i in range(100)) for n in (64, 65)]
    texts += ["A" * n + "É\U0001f600" * 47 + "z" * (6 - n) for n in (5, 6)]
    texts += [f"{generate_text(10, 60)} {symbol}" for symbol in "#$%&*|^"]
    for n_words, vocab_size, uppercase, symbol in product(
        (9, 80), (3, 10**6), ("", "W" * 99), " #"
    ):
        texts += [f"{generate_text(11, n_words, vocab_size)} {uppercase}{symbol}"] * 2
    rows = [*make_edge_case_rows(), (30, generate_text(1, 60), "en", "")]
    rows += [(900 - i, text, "en", "abc"[i % 3]) for i, text in enumerate(texts)]
    labels = [(doc_id, doc_id % 2, doc_id % 3) for doc_id in range(860, 899)]
    labels += [
        (4, 1, None),
        (4, 0, 1),
        (4, 0, 1),
        (None, 1, 1),
        (1, None, None),
        (77, 1, 1),
    ]
    folder = write_corpus_tables(
        tmp_path,
        documents=documents(spark, rows, clashing=True).selectExpr(
            "*", "1 AS part", "2 AS good"
        ),
        labels=spark.createDataFrame(labels, LABELS_SCHEMA).selectExpr(
            "*", "1 AS source", "2 AS A"
        ),
    )
    result_df = filter_interactions(spark, folder)
    assert sorted(map(tuple, result_df.collect())) == reference_audit(rows, labels)


def test_report_matches_reference_sql_without_python_udfs_or_cross_joins(
    spark, larger_folder
):
    result_df = filter_interactions(spark, larger_folder)
    assert_same_rows(result_df, run_reference_sql("filter_interactions", larger_folder))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


def test_report_handles_empty_tables(spark, tmp_path):
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    for n_rows in (0, 1):
        docs = documents(spark, ["text"] * n_rows)
        folder = write_corpus_tables(
            tmp_path / str(n_rows), documents=docs, labels=empty_labels_df
        )
        assert filter_interactions(spark, folder).count() == 600 * n_rows


def test_audit_orders_supports_custom_filters(spark):
    rows = [(7, True, False), (7, True, True), (7, True, True), (7, None, False)]
    flags_df = spark.createDataFrame(rows, "year int, `spam.v2` boolean, mask boolean")
    result_df = audit_orders(
        flags_df, ["spam.v2", "mask"], part_col="year", separator=" > "
    )
    assert sorted(result_df.collect()) == [
        ("7", "mask > spam.v2", 1, 2, 2, 0, 0, 2),
        ("7", "mask > spam.v2", 2, 1, 1, 2, 1, 4),
        ("7", "spam.v2 > mask", 1, 1, 3, 0, 1, 4),
        ("7", "spam.v2 > mask", 2, 1, 0, 2, 0, 2),
    ]
    with pytest.raises(ValueError, match="from 1 to 7 filters"):
        audit_orders(flags_df, list("abcdefgh"))


def test_duplicate_filter_handles_skew_with_salting(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, -1, id)) AS text", "'one' AS source"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        flags_df = evaluate_filters(docs, {}, copy_filter="copy")
        assert flags_df.filter("copy").count() == 9_999
        assert "salt" in flags_df._jdf.queryExecution().executedPlan().toString()
