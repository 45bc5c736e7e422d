"""Tests for mixing sources according to target weights."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from reviewlake.llm import queries
from reviewlake.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_documents,
    read_table_rows,
    split_words,
)
from tests.support import records, settings, collect_sorted_tuples


def reference_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    uncapped_weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while uncapped_weights:
        budget_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(uncapped_weights.values())
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if weight * budget_per_weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight
                for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del uncapped_weights[source]
    return targets


def test_job_meets_source_targets_with_contiguous_offsets(spark, corpus_dir):
    docs = read_table_rows(corpus_dir, "documents")
    mix_by_id = collect_by_id(queries.source_mix(spark, corpus_dir))
    assert {doc_id: row["size"] for doc_id, row in mix_by_id.items()} == {
        doc["doc_id"]: len(split_words(doc["text"])) for doc in docs
    }
    rows_by_source = defaultdict(list)
    for doc in docs:
        rows_by_source[doc["source"]].append(mix_by_id[doc["doc_id"]])
    source_sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    max_doc_size = max((row["size"] for row in mix_by_id.values()), default=0)

    for source, target in reference_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert all(
            row["source_size"] == source_sizes[source]
            and row["target"] == pytest.approx(target)
            for row in rows
        )
        assert (
            -max(row["size"] for row in rows)
            <= sum(row["taken"] for row in rows) - target
            <= max_doc_size
        )
        copy_counts = {row["taken"] / row["size"] for row in rows if row["size"]}
        assert copy_counts <= {0, 1} or copy_counts <= {1, 2}

    schedule = sorted(
        (offset, row["size"])
        for row in mix_by_id.values()
        for offset in row["mix_offsets"]
    )
    cumulative_sizes = [0, *accumulate(size for _, size in schedule)]
    assert [offset for offset, _ in schedule] == cumulative_sizes[:-1]
    assert 0 <= 1.5 * sum(source_sizes.values()) - cumulative_sizes[-1] <= max_doc_size


def test_every_mix_prefix_matches_weights_regardless_of_partitioning(spark):
    rows = [
        (doc_id, ("hot", "hot", "hot", None, "unwanted")[doc_id % 5], 1 + doc_id % 4)
        for doc_id in range(500)
    ]
    sizes_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix_kwargs = {"weights": {"hot": 1, None: 3}, "budget_share": 0.6, "max_epochs": 3}
    plan_df = plan_mix(sizes_df, **mix_kwargs)
    running_totals = Counter()
    schedule = [
        (offset, row["source"], row["size"])
        for row in records(plan_df)
        for offset in row["mix_offsets"]
    ]
    for _, source, size in sorted(schedule):
        running_totals[source] += size
        assert abs(running_totals["hot"] - running_totals.total() / 4) <= 4
    assert set(running_totals) == {"hot", None} and 746 < running_totals.total() <= 750

    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert collect_sorted_tuples(
            plan_mix(sizes_df.repartition(5), **mix_kwargs)
        ) == collect_sorted_tuples(plan_df)
    assert collect_sorted_tuples(
        plan_mix(sizes_df, **mix_kwargs, seed=1)
    ) != collect_sorted_tuples(plan_df)


def test_handles_duplicate_rows_nulls_and_conflicting_columns(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, None, "x"),
        (3, "", "wordless"),
    ]
    mixed_rows = records(
        mix_sources(
            make_documents(spark, rows, ", source string"),
            [1],
            budget_share=5,
            max_epochs=2,
        )
    )
    assert_conflicting_columns_preserved(mixed_rows)
    assert Counter(row["text"] for row in mixed_rows) == {"a b": 4, "c": 2}
    assert len({row["mix_offset"] for row in mixed_rows}) == 6
