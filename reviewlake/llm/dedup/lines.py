"""Line-level deduplication of boilerplate shared across documents, such as menus, notices and signatures."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from reviewlake.llm.frames import (
    WHITE_SPACE,
    pack_columns,
    row_key,
    text_or_empty,
    unpack_columns,
)
from reviewlake.operators.skew import skew_join
from reviewlake.session import materialize

# With 128 bits, the collision probability stays below 10**-12 even for 10**13 distinct lines.
_HASH_BYTES = 16


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    min_documents: int = 3,
    min_length: int = 20
) -> DataFrame:
    """Remove each common line from all documents containing it, except the one with the largest id.

    Lines are split on line feeds and normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized
    line is common if it has at least `min_length` code points and occurs in at least `min_documents` documents.

    Returns every row with its text rewritten, adding `n_lines` (the original count) and `n_dropped`. These
    overwrite existing columns of the same names. Null text counts as one empty line and is returned as an
    empty string, as is text with all lines removed. Rows with the same id count as one document. All rows
    with a null id also count as one document, which ranks lowest.

    Only hashes and positions are shuffled to find common lines; the texts are joined once, to the positions to drop.
    """
    rows = pack_columns(
        docs, key=row_key(id_col, text_col), text=text_or_empty(text_col)
    )
    lines = rows.select(
        "key", posexplode(split("text", "\n")).alias("position", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(WHITE_SPACE))).filter(
        length("line") >= min_length
    )
    lines = materialize(
        lines.select("key", "position", _line_hash(col("line")).alias("hash"))
    )

    line_doc_pairs = lines.select("hash", "key.id").distinct()
    common_lines = line_doc_pairs.groupBy("hash").agg(
        count("*").alias("documents"), F.max("id").alias("keeper")
    )
    common_lines = materialize(
        common_lines.filter(col("documents") >= min_documents).drop("documents")
    )
    drop_positions = skew_join(lines, common_lines, "hash").filter(
        ~col("key.id").eqNullSafe(col("keeper"))
    )
    drop_positions = materialize(
        drop_positions.groupBy("key").agg(collect_set("position").alias("dropped"))
    )
    return _reassemble_documents(docs, drop_positions, id_col, text_col)


def _reassemble_documents(
    docs: DataFrame, drop_positions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    rows = pack_columns(docs, key=row_key(id_col, text_col)).join(
        drop_positions, "key", "left"
    )
    text = coalesce(rows.row.getField(text_col), lit(""))
    rows = rows.withColumns(
        {"lines": split(text, "\n"), "dropped": coalesce("dropped", array())}
    )
    keep_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return unpack_columns(
        rows,
        **{
            text_col: array_join(
                transform(keep_positions, lambda position: col("lines")[position]), "\n"
            )
        },
        n_lines=size("lines").cast("long"),
        n_dropped=size("dropped").cast("long"),
    )


def _line_hash(line: Column) -> Column:
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = octet_length(line) == length(line)
    lowercased = when(is_ascii, lower(line))
    lowercased = lowercased.otherwise(
        translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return substring(unhex(sha2(lowercased, 256)), 1, _HASH_BYTES)
