"""Check that document reports return a result per edge-case row and none for an empty table."""

from collections import Counter

import pytest

from tests.llm.corpora import write_corpus_tables, documents, make_edge_case_rows
from wakeledger.llm import queries
from wakeledger.session import parallel_map

# Column names the reports use internally, added to the input to test for name collisions.
INTERNAL_COLUMNS = [
    "ids",
    "decoded",
    "found",
    "held_out",
    "shard",
    "n_words",
    "length",
    "score",
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    edge_case_df = documents(spark, make_edge_case_rows(), clashing=True).selectExpr(
        "*", *(f"0 {name}" for name in INTERNAL_COLUMNS)
    )
    return [
        write_corpus_tables(tmp_path_factory.mktemp("docs"), documents=df)
        for df in (edge_case_df, edge_case_df.limit(0))
    ]


@pytest.mark.parametrize(
    "report",
    [
        queries.sentence_pieces,
        queries.repeated_passages,
        queries.document_shards,
        queries.similar_documents,
        queries.packed_documents,
        queries.secret_findings,
        queries.document_languages,
    ],
)
def test_report_handles_edge_cases_column_collisions_and_empty_tables(
    spark, folders, report
):
    edge_case_results, empty_results = parallel_map(
        spark, lambda folder: report(spark, folder).collect(), folders
    )
    doc_ids = (row.doc_id for row in edge_case_results if not row.asDict().get("piece"))
    assert (
        Counter(doc_ids) == Counter(row[0] for row in make_edge_case_rows())
        and empty_results == []
    )


def test_non_integer_doc_id_raises_descriptive_error(spark, tmp_path):
    docs = spark.createDataFrame([("a-1", "some text")], "doc_id string, text string")
    with pytest.raises(Exception, match="doc_id must hold integers, not a-1"):
        queries.repeated_passages(
            spark, write_corpus_tables(tmp_path, documents=docs)
        ).collect()
