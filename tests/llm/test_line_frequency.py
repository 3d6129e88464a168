from tallymeans.llm import queries, queries_sql
from tallymeans.llm.line_frequency import LineThresholds, remove_frequent_lines
from tests.helpers import assert_matches_sql

MAX_TWO_DOCS_LIMITS = LineThresholds(max_documents=2, max_share=1.0)


def collect_cleaned_docs(docs_df, thresholds):
    return (
        remove_frequent_lines(docs_df, "source", thresholds).orderBy("doc_id").collect()
    )


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.line_frequency_rules(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.LINE_FREQUENCY_RULES, data_dir)


def test_line_frequency_counts_distinct_documents(table):
    rows = [(1, "menu\nmenu\nmenu", "a")] * 3 + [(2, "menu", "a")]
    docs_df = table(rows, "doc_id long, text string, source string")
    assert [
        row.n_removed_lines
        for row in collect_cleaned_docs(docs_df, MAX_TWO_DOCS_LIMITS)
    ] == [0] * 4
    docs_df = table(
        [*rows, (None, "menu", "a")], "doc_id long, text string, source string"
    )
    assert [
        row.n_removed_lines
        for row in collect_cleaned_docs(docs_df, MAX_TWO_DOCS_LIMITS)
    ] == [1, 3, 3, 3, 1]
