"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its shuffled documents, repeated once per epoch. An entry's virtual finish time
is the cumulative queue size up to and including that entry, divided by the source's target size. Entries
are scheduled by finish time until the budget is exhausted, so every prefix of the mix matches the target
proportions to within one document per source.

Running totals are computed with range-partitioned sorts over narrow rows. No source is confined to a
single task, and the sources table also stays distributed.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reviewlake.llm.frames import (
    ROW_COL,
    column,
    nested_literal,
    pack_columns,
    row_key,
    unpack_columns,
    word_count,
)
from reviewlake.operators.ordered import top_n_per_key
from reviewlake.operators.sizes import get_shuffle_parallelism
from reviewlake.operators.skew import skew_join
from reviewlake.session import create_literal_df, materialize

# Either weights by source name (0 for unlisted sources), or a sequence assigned round-robin to the sorted sources.
SourceWeights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    doc_sizes: DataFrame,
    weights: SourceWeights,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled into the mix, given document sizes in words or tokens.

    The budget is `budget_share` times the total size, allocated by weight. Each target is capped at
    `max_epochs` times its source's size, and the excess is redistributed among the other sources.

    Returns every row with `source_size`, its source's `target`, `mix_offsets` (the start offset of each copy
    in the mix) and `taken` (size times number of copies). These overwrite existing columns of the same names.
    Null is treated as a separate source, sorted last. Rows with zero or null size are never sampled.
    Duplicate rows are queued consecutively. The result is deterministic for the same rows and `seed`.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "A mix needs at least one epoch, and a budget that is not negative."
        )
    source_name = column(source_col).cast("string")
    source_key = struct(
        source_name.isNull().alias("is_null"), source_name.alias("name")
    )
    size = greatest(column(size_col).cast("long"), lit(0))
    rows = materialize(
        pack_columns(doc_sizes, source=source_key, size=size, id=column(id_col))
    )

    sources = materialize(
        rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(
        _add_source_weights(
            add_running_totals(sources, ["source"], "source_size"), weights
        )
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target_size = _compute_target_size(sources, budget, max_epochs)
    sources = sources.select(
        "source",
        "source_size",
        col("before").alias("earlier_sources"),
        target_size.alias("target"),
    )

    shuffled = rows.withColumn("lot", xxhash64(lit(seed), "id"))
    queues = add_running_totals(shuffled, ["source", "lot", "id", "size"], "size").drop(
        "lot", "id"
    )
    queues = materialize(skew_join(queues, sources, "source", origin=rows))

    scheduled = _schedule_documents(queues, budget, max_epochs)
    plan = queues.join(scheduled, "number", "left").withColumn(
        "offsets", coalesce("offsets", array())
    )
    return unpack_columns(
        plan,
        source_size=col("source_size"),
        target=col("target"),
        taken=col("size") * F.size("offsets"),
        mix_offsets=col("offsets"),
    )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Apply `plan_mix` using word counts and return one row per sampled document copy, with its `mix_offset`.

    Sort by `mix_offset` to get the training order. Rows with the same id, text and source are deduplicated
    to one representative row, which is emitted once for every copy sampled from any of them.
    """
    key = struct(
        row_key(id_col, text_col).alias("document"), column(source_col).alias("source")
    )
    doc_sizes = docs.select(
        key.alias("key"),
        column(source_col).alias("source"),
        word_count(text_col).alias("size"),
    )
    plan = plan_mix(
        doc_sizes,
        weights,
        "key",
        budget_share=budget_share,
        max_epochs=max_epochs,
        seed=seed,
    )
    # Cast to the materialized key's exact type so the join reuses the deduplication shuffle.
    deduplicated = top_n_per_key(
        pack_columns(docs, key=key.cast(plan.schema["key"].dataType)),
        ["key"],
        ["key.source"],
        1,
    )
    with_offsets = deduplicated.join(plan.select("key", "mix_offsets"), "key")
    return unpack_columns(
        with_offsets.select(ROW_COL, explode("mix_offsets").alias("offset")),
        mix_offset=col("offset"),
    )


def add_running_totals(
    df: DataFrame, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add a zero-based global row number (`number`) and the sum of `value_col` over preceding rows (`before`).

    Rows are range-partitioned and sorted by `order_cols`. Only per-partition totals are collected to the driver.
    """
    num_partitions = get_shuffle_parallelism(df.sparkSession)
    partitioned = materialize(
        df.repartitionByRange(num_partitions, *order_cols).withColumn(
            "block", spark_partition_id()
        )
    )
    totals = {
        partition_id: sums
        for partition_id, *sums in partitioned.groupBy("block")
        .agg(count("*"), F.sum(value_col))
        .collect()
    }
    row_offset, sum_offset = (
        nested_literal([0, *accumulate(sums)], "array<long>")[col("block")]
        for sums in zip(
            *(
                totals.get(partition_id, (0, 0))
                for partition_id in range(num_partitions)
            )
        )
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        "number": row_offset + row_number().over(running_window) - 1,
        "before": sum_offset + F.sum(value_col).over(running_window) - col(value_col),
    }
    return (
        partitioned.repartitionById(num_partitions, "block")
        .withColumns(running_cols)
        .drop("block")
    )


def _add_source_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    if not weights or min(weights.values() if is_mapping else weights) < 0:
        raise ValueError("A mix needs weights, and none may be negative.")
    if not is_mapping:
        weight_index = (col("number") % len(weights)).cast("int")
        return sources.withColumn(
            "weight", nested_literal(list(weights), "array<double>")[weight_index]
        )
    # Safe to broadcast: the weights already fit in driver memory.
    weight_lookup = broadcast(
        create_literal_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
    )
    weighted = sources.join(
        weight_lookup, col("source.name").eqNullSafe(col("name")), "left"
    )
    return weighted.drop("name").fillna(0.0, "weight")


def _compute_target_size(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Allocate by water-filling: raise the size per unit weight until uncapped sources absorb the remaining budget."""
    weight = col("weight")
    max_size = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= max_size
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_size)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return least(weight * level, max_size)
        level = next_level


def _schedule_documents(queues: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Return the `offsets` in the mix for each document `number` scheduled within the budget."""
    epoch = explode(sequence(lit(0), lit(max_epochs - 1)))
    entries = queues.filter("size > 0 AND target > 0").withColumn("epoch", epoch)
    finish_time = expr(
        "(epoch * source_size + before - earlier_sources + size) / target"
    )
    entries = entries.select(
        finish_time.alias("finish"), col("number").alias("document"), "size"
    )
    scheduled = add_running_totals(entries, ["finish", "document"], "size").filter(
        col("before") + col("size") <= budget
    )
    offsets = sort_array(collect_list("before")).alias("offsets")
    return scheduled.groupBy(col("document").alias("number")).agg(offsets)
