"""Test corpus generators and assertion helpers."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import assert_same_rows, records

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = """row id key hash bytes load bucket fingerprint root lines dropped position layout stratum signals number
    before block lot offset label chat part a.b a`b""".split()

# Synthetic texts that cover the edge cases of every operator.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t\x0b\x0c\r \n\n",
    "one",
    "ONE",
    "one two",
    "One  Two\n",
    "É é İ ß ẞ Σς",
    "é é İ ß ẞ Σς",
    "no break here\x1cor\x85here",
    "é combining 😀 emoji 漢字 \x00 nul",
    "A line that is just long enough\nshort\n\nÄ line that is just long enough",
    "  a LINE that is just long enough\t\r\nshort\nä line that is just long enough\n",
    "a line that is just long enough\na line that is just long enough\nshort\nÄ line that is just long enough",
    "A line that is just long enough",
    "😀" * 19 + "\n" + "😀" * 20,
    "😀" * 20 + "\n" + "😀" * 19,
    "😀" * 19 + "\nx\n" + "😀" * 20,
    "it's <|endoftext|> we'll   see\r\n\r\n  123,456 #*$%&|<> x",
    "la la la la " * 30,
    "a" * 30_000,
    "7" * 3_001 + " " * 700 + "-" * 900,
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate synthetic prose with twelve words per line."""
    rng = random.Random(seed)
    syllables = "an er in on the re ble st ou ti nd wh ea ly".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls, a very long text, and skew: a third of the documents share one text and source."""
    texts = (
        EDGE_CASE_TEXTS
        + [generate_prose(seed) for seed in range(40)]
        + [generate_prose(99, 60_000)]
        + [generate_prose(7)] * 35
        + [None, ""]
    )
    texts += [
        generate_prose(seed).upper().replace(" ", "!! ") for seed in range(100, 110)
    ]
    sources = [None, "b", "B", "é", "", "hot"]
    documents = [
        (
            index - 5,
            text,
            None if index % 3 else "en",
            sources[5 if text == generate_prose(7) else index % 6],
            None,
        )
        for index, text in enumerate(texts)
    ]
    large_html = "<p>" + "é" * 600
    boundary_html = "x" * 1000
    htmls = [
        None,
        "",
        large_html,
        large_html,
        large_html,
        boundary_html,
        boundary_html,
        boundary_html[1:],
        boundary_html[1:],
        "a\r\n\r\nWARC/1.1\r\n\x00",
        generate_prose(1, 50_000),
    ]
    urls = [None, "", "https://example.org/ä b\r\nWARC-Type: x"]
    return {
        "documents": documents,
        "labels": [
            (row[0], None if row[1] is None else int("!!" not in row[1]))
            for row in documents
        ],
        "pages": [
            (index - 2, urls[index % 3], html) for index, html in enumerate(htmls)
        ],
        "conversations": [
            (1, 0, "user", "hello"),
            (1, 0, "user", "hello"),
            (1, None, None, None),
            (2, 5, "tool", ""),
        ],
    }


def write_tables(corpus_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every corpus table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_table_rows(corpus_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def read_texts_by_id(corpus_dir: str) -> dict[int, str]:
    """Read document texts keyed by doc_id without Spark, replacing nulls with empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(corpus_dir, "documents")
    }


def collect_by_id(df: DataFrame, key_col: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict keyed by `key_col`, asserting that the keys are unique."""
    rows = records(df)
    assert len({row[key_col] for row in rows}) == len(rows)
    return {row[key_col]: row for row in rows}


def make_documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a (doc_id, text, ...) DataFrame that also contains all CONFLICTING_COLUMNS."""
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string" + extra_schema
    ).coalesce(3)
    return docs_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    """Assert that the conflicting columns still hold their input values."""
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_equals_sql(df: DataFrame, corpus_dir: str, query: str) -> None:
    """Assert that a DataFrame's schema and rows match a DuckDB query over the corpus tables."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = pa.table(conn.sql(query))
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(records(df), records(expected))
