"""The end-to-end pipeline: index the reviews in the CRM exports and generate recommendations from the index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size

from reviewlake.models.inference import Embedder, Model
from reviewlake.plans.features.descriptions import refresh_features
from reviewlake.plans.retrieval.index import (
    EMBEDDED_IN,
    VectorIndex,
    open_description_index,
)
from reviewlake.plans.retrieval.recommend import recommend_for_walk_ins
from reviewlake.plans.retrieval.searches import REQUEST_KEY
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import SnapshotTable, TableSpec
from reviewlake.streaming.medallion import refresh_silver

PRODUCT_INDEX = "product_ft_index"
WALK_IN_ANSWERS = TableSpec(
    "product_ft_answers",
    "Advice for typed preferences, from the newest reviews.",
    key=REQUEST_KEY,
)


def refresh_index(
    car_stream: DataFrame,
    review_stream: DataFrame,
    lake: Lake,
    description_model: Model,
    embedder: Embedder,
) -> VectorIndex:
    """Refresh the silver table, the feature table and its index, in that order. The index is complete on return.

    Each table processes only new changes from its upstream table, so a stage that is already up to date is
    skipped, including when restarting after a crash.
    """
    index = open_description_index(lake, PRODUCT_INDEX, embedder)
    index.require_own_embedder()
    index.follow(
        refresh_features(
            refresh_silver(car_stream, review_stream, lake), description_model, lake
        )
    )
    return index


def refresh_walk_in_answers(
    requests: DataFrame, index: VectorIndex, model: Model, lake: Lake
) -> DataFrame:
    """Store a recommendation per free-text preference; `fresh_hits` counts the hits embedded since the last refresh."""
    table = SnapshotTable(lake, WALK_IN_ANSWERS)
    backlog = table.backlog(index.table)
    answers = recommend_for_walk_ins(
        requests,
        index.rows(),
        index.embedder,
        model,
        lake,
        fetch=index.table.read_covering,
        listed=[EMBEDDED_IN],
    )

    fresh_hits = array_size(
        F.filter(EMBEDDED_IN, lambda version: version > backlog.after)
    )
    # Sum the counts across rows with the same request ID.
    total_fresh_hits = (
        F.sum(fresh_hits).over(Window.partitionBy(*REQUEST_KEY)).cast("int")
    )
    counted_df = answers.withColumn("fresh_hits", total_fresh_hits).fillna(
        0, "fresh_hits"
    )
    columns = (
        *answers.drop("recommendation", EMBEDDED_IN).columns,
        "fresh_hits",
        "recommendation",
    )
    return table.replace(counted_df.select(*columns), covers=[backlog])
