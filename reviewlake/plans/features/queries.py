"""Feature table jobs that run on a directory of exports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reviewlake.functions.vectors import EMBEDDING_COL
from reviewlake.models import hosted, standins
from reviewlake.models.inference import Model, get_embedder_name, infer
from reviewlake.operators.changes import compute_net_changes
from reviewlake.operators.keys import lookup_by_key
from reviewlake.plans import prompts
from reviewlake.plans.features import call_log, descriptions, summaries, upkeep
from reviewlake.plans.medallion import silver
from reviewlake.session import materialize
from reviewlake.sources.exports import read_export, read_exports
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import SnapshotTable, TableSpec

EMBEDDED_DESCRIPTIONS = TableSpec(
    "review_descriptions", "Each review's description and its embedding.", key=("id",)
)

_log = logging.getLogger(__name__)


def feature_table_publish(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    describer: Model = standins.DESCRIBER,
) -> DataFrame:
    """Generate a description for each silver review and publish the `product_ft` table, keyed by review id."""
    lake = lake or Lake.scratch(spark)
    silver_rows = silver.build_current_car_silver_rows(
        *read_exports(spark, data_dir, "cars", "car_reviews")
    )
    return KeyedTable(lake, descriptions.FEATURES).publish(
        descriptions.describe_reviews(silver_rows, describer, lake)
    )


def hosted_model_descriptions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Describe and embed each silver review with the session's hosted models, respecting their rate limits.

    Falls back to a stand-in model if an endpoint is unset; `described_by` and `embedded_by` record the models used.
    """
    lake = lake or Lake.scratch(spark)
    describer = hosted.get_configured_chat_model(spark) or standins.DESCRIBER
    embedder = hosted.get_configured_embedder(lake) or standins.word_counts
    if describer is standins.DESCRIBER or embedder is standins.word_counts:
        _log.warning(
            "spark.reviewlake.chat.url or spark.reviewlake.embedding.url is unset; a stand-in takes over."
        )
    silver_rows = silver.build_current_car_silver_rows(
        *read_exports(spark, data_dir, "cars", "car_reviews")
    )
    described = descriptions.describe_reviews(silver_rows, describer, lake).select(
        "id", "car_name", "automated_description"
    )
    embedded = embedder(materialize(described), "automated_description").select(
        *described.columns,
        lit(describer.name).alias("described_by"),
        lit(get_embedder_name(embedder)).alias("embedded_by"),
        col(EMBEDDING_COL).cast("array<float>"),
    )
    return SnapshotTable(lake, EMBEDDED_DESCRIPTIONS).replace(embedded)


def car_level_features(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the `car_ft` table: one row per car, with its score, specifications and ten latest distinct reviews."""
    profiles = descriptions.build_car_profiles(
        *read_exports(spark, data_dir, "cars", "car_reviews")
    )
    return KeyedTable(lake or Lake.scratch(spark), descriptions.CAR_FEATURES).publish(
        profiles
    )


def description_requests(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    template: str = prompts.DESCRIPTION_TEMPLATE,
) -> DataFrame:
    """Export one description request per silver row as JSON Lines for a batch inference service.

    Each run writes a new directory under `description_requests` in the lake.
    """
    silver_rows = silver.build_silver_rows(
        *read_exports(spark, data_dir, "cars", "car_reviews")
    )
    requests = descriptions.build_batch_requests(silver_rows, template)
    output_dir = (lake or Lake.scratch(spark)).dated_folder("description_requests")
    requests.write.json(output_dir)
    return spark.read.schema(requests.schema).json(output_dir)


def car_review_summaries(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    model: Model = standins.SUMMARISER,
    group_size: int = 20,
) -> DataFrame:
    """Summarise reviews hierarchically in groups of `group_size` and store one summary per car."""
    lake = lake or Lake.scratch(spark)
    exports = read_exports(spark, data_dir, "cars", "car_reviews")
    car_summaries = summaries.summarise_reviews(*exports, model, group_size, lake)
    return SnapshotTable(lake, summaries.SUMMARIES).replace(car_summaries)


def batch_inference(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    model: Model = standins.DIGEST,
) -> DataFrame:
    """Run inference on each feature row's review text and return the reply or error per row."""
    reviews = read_export(spark, data_dir, "car_features").select("id", "car_review")
    return infer(
        reviews, col("car_review"), model, lake or Lake.scratch(spark), keep=["id"]
    )


def descriptions_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the searchable review descriptions from the raw model call log."""
    return call_log.build_descriptions_from_log(
        *read_exports(spark, data_dir, "model_replies", "cars", "car_reviews")
    )


def inference_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reviews that have no valid reply from the description model yet."""
    return call_log.find_undescribed_reviews(
        *read_exports(spark, data_dir, "model_replies", "cars", "car_reviews")
    )


def inference_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the description model's daily calls, failures and token usage."""
    return call_log.daily_usage(read_export(spark, data_dir, "model_replies"))


def feature_table_merge(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Apply the backlog of upserts and deletes to a stored copy of the feature table."""
    table = KeyedTable(lake or Lake.scratch(spark), upkeep.MERGED_FEATURES)
    return upkeep.merge_backlog(
        table, *read_exports(spark, data_dir, "car_features", "feature_writes")
    )


def feature_change_feed(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the backlog's change feed so that consumers can start reading from any commit."""
    features, writes = read_exports(spark, data_dir, "car_features", "feature_writes")
    return upkeep.write_change_feed(features, writes, lake or Lake.scratch(spark))


def feature_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level diff of the feature table before and after applying the full backlog."""
    return compute_net_changes(
        *read_exports(spark, data_dir, "car_features", "feature_writes"), key=["id"]
    )


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lookups to the feature table by key, keeping unmatched lookups."""
    lookups, features = read_exports(spark, data_dir, "feature_lookups", "car_features")
    return lookup_by_key(lookups.select("lookup_id", "id"), features, ["id"])


def feature_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time feature values as of each lookup's timestamp."""
    tables = read_exports(
        spark, data_dir, "feature_lookups", "car_features", "feature_writes"
    )
    return upkeep.features_as_of(
        *tables, columns=["car_name", "car_msrp", "automated_description"]
    )


def stale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feature rows that need a new description because the car catalogue has changed."""
    return upkeep.find_stale_features(
        *read_exports(spark, data_dir, "car_features", "cars")
    )
