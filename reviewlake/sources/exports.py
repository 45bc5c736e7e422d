"""Schemas for the input tables, with batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators.sizes import get_shuffle_parallelism

FILES_PER_BATCH = "spark.reviewlake.filesPerDelivery"
_BATCH_BYTES_PER_TASK = 2**30

_FEATURES_SCHEMA = """car_name string, car_msrp double, car_type string, car_color string, car_seats int,
    car_fuel_type string, car_mpg decimal(4,1), car_drive_train_type string, car_towing_capacity int,
    car_review string, automated_description string"""

SCHEMAS = {
    "cars": """id string, name__c string, msrp_c__c decimal(12,2), current_inventory_c__c int,
        car_type_c__c string, primary_competitor_c__c string, color_c__c string, seats_c__c int,
        fuel_type_c__c string, mpg_c__c decimal(4,1), drive_train_type_c__c string,
        towing_capacity_c__c int, systemmodstamp timestamp_ntz, loaded_at timestamp_ntz""",
    "car_reviews": """id string, car_name__c string, rating__c decimal(3,1), review__c string,
        account__c string, createddate timestamp_ntz, systemmodstamp timestamp_ntz, loaded_at timestamp_ntz""",
    "accounts": """id string, firstname string, lastname string, preferences__c string,
        previous_buyer__c boolean, systemmodstamp timestamp_ntz""",
    "buyer_requests": """request_id bigint, requested_at timestamp_ntz, firstname string, lastname string,
        preference string, query_vector array<float>,
        filters struct<car_type: string, fuel_type: string, max_msrp: double, min_seats: int>""",
    "car_features": f"id string, {_FEATURES_SCHEMA}",
    "feature_writes": f"id string, commit_version bigint, committed_at timestamp_ntz, is_delete boolean, {_FEATURES_SCHEMA}",
    "feature_vectors": "id string, embedding array<float>",
    "preference_vectors": "id string, embedding array<float>",
    "feature_lookups": "lookup_id bigint, id string, looked_up_at timestamp_ntz",
    "model_replies": "call_id bigint, review_id string, called_at timestamp_ntz, http_status int, reply_json string",
    "chat_turns": "session_id bigint, turn int, role string, content string, account_id string, sent_at timestamp_ntz",
    "purchases": """purchase_id bigint, account_id string, request_id bigint, car_name string, price decimal(12,2),
        accessories array<string>, is_cancelled boolean, purchased_at timestamp_ntz""",
}


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_exports(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_export(spark, data_dir, name) for name in names]


def stream_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as an append-only file stream, oldest files first.

    A large backlog is split into micro-batches, which bounds a job's state and the work lost if it is interrupted.
    Each batch reads up to 1 GiB per task, unless `FILES_PER_BATCH` is set to limit the file count instead.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files := spark.conf.get(FILES_PER_BATCH, None):
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", _BATCH_BYTES_PER_TASK * get_shuffle_parallelism(spark)
        )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
