"""From raw documents to a tokenized training mix, in five stages.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All but the last preserve the input columns. See each stage's operator for how it handles malformed rows.
All stages share one driver, so each starts by releasing the memory held from earlier stages.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, size

from reviewlake.gateway import get_input_bytes
from reviewlake.llm.dedup.lines import drop_common_lines
from reviewlake.llm.dedup.simhash import drop_near_duplicates
from reviewlake.llm.frames import column, pack_columns, unpack_columns
from reviewlake.llm.mixing import mix_sources
from reviewlake.llm.quality.classifier import drop_low_quality
from reviewlake.llm.queries import MIX_CONFIG, train_quality_model, read_table
from reviewlake.llm.tokens.bpe import decode, encode
from reviewlake.llm.tokens.vocabulary import Vocabulary
from reviewlake.operators.sizes import ensure_parallelism
from reviewlake.session import build_session, materialize, release_memory
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import SnapshotTable, TableSpec

# Lower than the encoder's default because all five stages share driver memory. Does not affect token IDs.
MAX_COMMON_WORDS = 2**18


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the `labels` table."""
    release_memory(spark)
    return drop_low_quality(ensure_parallelism(docs), train_quality_model(docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute `n_chars`. No documents are dropped."""
    release_memory(spark)
    cleaned = drop_common_lines(
        pack_columns(docs, ["text"], doc_id=col("doc_id"), text=col("text"))
    )
    updated = unpack_columns(
        cleaned, text=col("text"), n_chars=length("text").cast("long")
    )
    return updated.select(*map(column, docs.columns))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each SimHash cluster."""
    release_memory(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix. Each appears zero, one or two times."""
    release_memory(spark)
    mix_columns = {name: col(name) for name in ("doc_id", "text", "source")}
    mixed = mix_sources(pack_columns(docs, ["text"], **mix_columns), **MIX_CONFIG)
    return unpack_columns(mixed, text=col("text")).select(*map(column, docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`. `decodes_to_text` flags whether the IDs round-trip to the original text."""
    release_memory(spark)
    vocabulary = Vocabulary.load()
    ids = col("token_ids")
    text = coalesce("text", lit("")).cast("binary")
    checks = {
        "n_tokens": size(ids).cast("long"),
        "decodes_to_text": decode(ids, vocabulary) == text,
    }
    return (
        encode(docs, vocabulary, common_words=MAX_COMMON_WORDS)
        .withColumns(checks)
        .drop("text")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_dedup", dedup_near_copies),
    ("source_mix", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, lake: Lake) -> DataFrame:
    """Like `run`, but checkpoint each result to the `after_<stage>` table and skip completed stages.

    An interrupted run loses at most one stage. A lake is pinned to one input, identified by its path and size.
    """
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    current_input = {
        "folder": sf_dir.rstrip("/"),
        "document_bytes": get_input_bytes(docs),
        "label_bytes": get_input_bytes(labels),
    }
    if (
        pinned_input := lake.pinned("corpus_input", lambda: current_input)
    ) != current_input:
        raise ValueError(
            f"{lake.namespace} holds the stages of {pinned_input}; {current_input} needs a lake of its own."
        )
    for name, stage in STAGES:
        table = SnapshotTable(
            lake, TableSpec(f"after_{name}", f"The corpus after the stage {name}.")
        )
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
        table.register()
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder that holds the tables `documents` and `labels`",
    )
    parser.add_argument(
        "--lake",
        required=True,
        help="the folder for the stages' results; give it again to resume",
    )
    parser.add_argument(
        "--namespace",
        default="corpus",
        help="the catalog database that lists those results",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    encoded = run_with_checkpoints(
        spark, args.tables, Lake(spark, args.namespace, args.lake)
    )
    encoded.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()


if __name__ == "__main__":
    main()
