"""Jobs that each apply one corpus operator to a table in `data_dir` and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    length,
    lit,
    raise_error,
    replace,
    sha1,
    sha2,
    size,
    substring,
    to_json,
    transform,
    when,
)

from reviewlake.gateway import FileSystem
from reviewlake.llm.chat.formatting import format_chats
from reviewlake.llm.dedup.exact import find_duplicates
from reviewlake.llm.dedup.lines import drop_common_lines
from reviewlake.llm.dedup.simhash import find_near_duplicates
from reviewlake.llm.frames import let, text_or_empty, word_count
from reviewlake.llm.mixing import plan_mix
from reviewlake.llm.pii.detection import detect_pii
from reviewlake.llm.pii.training import train_tagger
from reviewlake.llm.quality.classifier import (
    THRESHOLD,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from reviewlake.llm.quality.rules import screen_by_rules
from reviewlake.llm.tokens.bpe import decode, encode
from reviewlake.llm.tokens.vocabulary import Vocabulary
from reviewlake.llm.warc.reading import read_archives
from reviewlake.llm.warc.writing import PAGE_ID_FIELD, write_archives
from reviewlake.operators.sizes import ensure_parallelism
from reviewlake.operators.skew import skew_join
from reviewlake.session import materialize, new_scratch_path

# Source weights cycle through 3, 1, 2. The budget is 1.5x the corpus size, with at most two epochs per source.
MIX_CONFIG = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}

# Selects the documents whose labels are held out of training to evaluate the quality classifier.
HOLDOUT_PREDICATE = "crc32(cast(doc_id AS string)) % 4 = 2"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on `docs`, excluding the holdout labels."""
    return fit_quality_model(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(
            f"NOT ({HOLDOUT_PREDICATE})"
        ),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _sha256(text_or_empty("text"), "text")
    )
    return find_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return find_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common lines dropped from each document and hash the remaining text."""
    cleaned_df = drop_common_lines(_read_documents(spark, data_dir))
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("text"), "kept")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the ids and the decoded bytes."""
    vocabulary = Vocabulary.load(rank_file)
    ids = col("token_ids")
    return encode(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        _sha256(_space_separated(ids), "ids"),
        _sha256(decode(ids, vocabulary), "decoded"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, and their offsets in it."""
    sizes_df = _read_documents(spark, data_dir, "source").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    return plan_mix(sizes_df, **MIX_CONFIG).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "mix_offsets"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's pattern-matched PII spans, and list them together with the tagger's spans."""
    docs = _read_documents(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_df = detect_pii(docs, train_tagger(docs))
    counts = map(count_spans, ("email", "ip", "card", "phone"))
    return pii_df.select(
        "doc_id",
        *counts,
        _sha256(format_spans(pattern_spans), "base"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents in the holdout set."""
    docs = _read_documents(spark, data_dir)
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored_df = score_quality(docs, train_quality_model(docs, data_dir))
    return scored_df.select(
        "doc_id", expr(HOLDOUT_PREDICATE).alias("held_out"), "score", predicted
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and the thresholds calibrated for its language."""
    results_df = screen_by_rules(
        _read_documents(spark, data_dir, "lang"), read_table(spark, data_dir, "labels")
    ).verdicts
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results_df.select(
        "doc_id", *signal_cols, "base_failed", "kept", "failed_rules"
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles of each conversation and render it as ChatML."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and summarise each page's record and resolved payload."""
    archive_dir = new_scratch_path(spark)
    write_archives(
        ensure_parallelism(read_table(spark, data_dir, "pages")), archive_dir
    )
    FileSystem(spark, archive_dir).remove_at_exit(archive_dir)

    corruption_error = raise_error(
        format_string("%s in %s at byte %d", "problem", "archive", "offset")
    )
    records_df = read_archives(spark, archive_dir).select(
        col("fields")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        when(col("problem").isNull(), col("record_type"))
        .otherwise(corruption_error)
        .alias("record_type"),
        coalesce("refers_to", "record_id").alias("response"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    records_df = materialize(records_df)
    responses_df = (
        records_df.filter("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "holder")
    )
    resolved_df = skew_join(
        records_df.select("page_id", "record_type", "response"),
        responses_df.distinct(),
        "response",
    )
    refers_to = when(col("record_type") == "revisit", col("holder")).alias("refers_to")
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )


def _space_separated(numbers: Column) -> Column:
    # `to_json` formats numbers twice as fast as a cast, and slicing as binary strips the brackets without a scan.
    comma_separated = let(
        to_json(numbers).cast("binary"),
        lambda array: substring(array, 2, length(array) - 2),
    )
    return replace(comma_separated.cast("string"), lit(","), lit(" "))


def _sha256(content: Column, prefix: str) -> Column:
    return sha2(content, 256).alias(f"{prefix}_sha256")
