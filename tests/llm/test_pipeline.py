"""Tests for the corpus pipeline, from raw documents to a tokenized mix."""

from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from reviewlake.llm.queries import read_table
from reviewlake.session import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_conflicting_columns_preserved,
    read_table_rows,
    split_words,
)
from tests.llm.test_simhash import reference_groups, reference_simhash
from tests.support import records, collect_sorted_tuples


def max_line_document_frequency(rows: list[dict]) -> int:
    doc_frequencies = Counter(
        line for row in rows for line in set(row["text"].split("\n"))
    )
    return max(
        count for line, count in doc_frequencies.items() if len(line.strip()) >= 20
    )


def test_each_stage_transforms_previous_stage_output(spark, sample_corpus):
    extra_columns = {
        name: lit("mine")
        for name in (
            *CONFLICTING_COLUMNS,
            "score",
            "n_lines",
            "component_id",
            "size",
            "mix_offset",
        )
    }
    stage_dfs = [
        read_table(spark, sample_corpus, "documents").withColumns(extra_columns)
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_corpus)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, cleaned, deduped, mixed, encoded = map(records, stage_dfs)

    retained_ids = {row["doc_id"] for row in filtered}
    label_agreement = Counter(
        (row["doc_id"] in retained_ids) == row["quality"]
        for row in read_table_rows(sample_corpus, "labels")
    )
    assert label_agreement[False] <= 0.01 * label_agreement.total()

    assert {row["doc_id"] for row in cleaned} == retained_ids and all(
        row["n_chars"] == len(row["text"]) for row in cleaned
    )
    assert (
        max_line_document_frequency(filtered)
        > 2
        >= max_line_document_frequency(cleaned)
    )

    groups = reference_groups(
        {row["doc_id"]: reference_simhash(row["text"]) for row in cleaned}, 2
    )
    assert sorted(row["doc_id"] for row in deduped) == sorted(
        set(groups.values())
    ) and len(deduped) < len(cleaned)

    word_counts = [
        sum(len(split_words(row["text"])) for row in rows) for rows in (deduped, mixed)
    ]
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert 1.48 * word_counts[0] < word_counts[1] <= 1.5 * word_counts[0] and set(
        copy_counts.values()
    ) == {1, 2}

    assert Counter(row["doc_id"] for row in encoded) == copy_counts
    assert all(
        row["decodes_to_text"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in encoded
    )
    assert_conflicting_columns_preserved(encoded)


def test_pipeline_handles_edge_case_documents(spark, odd_corpus):
    encoded = records(corpus_pipeline.run(spark, odd_corpus))
    assert encoded and all(row["decodes_to_text"] for row in encoded)


def test_checkpointed_run_resumes_from_failed_stage(
    spark, odd_corpus, sample_corpus, lake, monkeypatch
):
    expected = collect_sorted_tuples(corpus_pipeline.run(spark, odd_corpus))
    stage_mocks = {name: Mock(wraps=stage) for name, stage in corpus_pipeline.STAGES}
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(stage_mocks.items()))
    stage_mocks["source_mix"].side_effect = TimeoutError
    with pytest.raises(TimeoutError):
        corpus_pipeline.run_with_checkpoints(spark, odd_corpus, lake)

    stage_mocks["source_mix"].side_effect = None
    corpus_pipeline.main(
        ["--tables", odd_corpus, "--lake", lake.folder, "--namespace", lake.namespace]
    )
    assert [stage.call_count for stage in stage_mocks.values()] == [1, 1, 1, 2, 1]
    assert (
        collect_sorted_tuples(spark.table(f"{lake.namespace}.after_bpe_encoding"))
        == expected
    )
    with pytest.raises(ValueError, match="a lake of its own"):
        corpus_pipeline.run_with_checkpoints(spark, sample_corpus, lake)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_releases_memory_before_reading_input(spark, stage, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "release_memory", Mock(side_effect=InterruptedError)
    )
    with pytest.raises(InterruptedError):
        stage(spark, None, "")
