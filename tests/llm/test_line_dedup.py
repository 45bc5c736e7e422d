"""Tests for line-level deduplication."""

from reviewlake.llm import queries, sql
from reviewlake.llm.dedup.lines import drop_common_lines
from tests.llm.corpus import (
    assert_equals_sql,
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_documents,
)
from tests.support import records, collect_sorted_tuples

NOTICE = "all rights reserved by nobody"


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_equals_sql(queries.line_dedup(spark, corpus_dir), corpus_dir, sql.LINE_DEDUP)


def test_document_with_max_id_keeps_all_occurrences_of_common_line(spark):
    rows = [
        (1, f"a\n{NOTICE}\n\nb\n"),
        (2, f" {NOTICE.upper()}\r"),
        (3, f"{NOTICE}\n{NOTICE}"),
        (4, None),
    ]
    cleaned_df = drop_common_lines(make_documents(spark, rows))
    assert_conflicting_columns_preserved(records(cleaned_df))
    expected = [
        (1, "a\n\nb\n", 5, 1),
        (2, "", 1, 1),
        (3, f"{NOTICE}\n{NOTICE}", 2, 0),
        (4, "", 1, 0),
    ]
    assert (
        collect_sorted_tuples(
            cleaned_df.select("doc_id", "text", "n_lines", "n_dropped")
        )
        == expected
    )


def test_rows_with_same_id_count_as_one_document(spark):
    rows = [(1, NOTICE), (1, NOTICE), (None, NOTICE), (None, f"x\n{NOTICE}")]
    assert (
        drop_common_lines(make_documents(spark, rows)).filter("n_dropped > 0").isEmpty()
    )
    cleaned_df = drop_common_lines(make_documents(spark, [*rows, (2, NOTICE)]))
    assert collect_sorted_tuples(cleaned_df.select("doc_id", "text")) == [
        (1, ""),
        (1, ""),
        (2, NOTICE),
        (None, ""),
        (None, "x"),
    ]


def test_preserves_line_order_in_large_document(spark):
    unique_lines = [str(number) for number in range(150_000)]
    rows = [(1, f"\n{NOTICE}\n".join(unique_lines)), (2, NOTICE), (3, NOTICE)]
    assert collect_by_id(drop_common_lines(make_documents(spark, rows)))[1][
        "text"
    ] == "\n".join(unique_lines)
