"""Small test corpora and helpers. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from itertools import zip_longest

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import data_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "1234 ... 56!",
    "no\u00a0break, unit\x1fseparator, nul\x00 and\u2028line",
    "ÀÉÎ İstanbul ΣΊΣΥΦΟΣ ﬁne e\u0301 日本語 😀 ▁marker <s> <|endoftext|>",
    "  leading,   inner and trailing  \n\n",
    "y" * 5000,
    " ".join(f"word{index % 9973}" for index in range(80_000)),
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWER) if lower else text or "",
    )


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "aeioubdgklmnprst"
) -> str:
    """Generate sentences of random words."""
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )
    return (
        " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))
        + "."
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], langs: Sequence[str | None] = ()
) -> DataFrame:
    """Create a documents DataFrame from texts, with ids starting at 0. Without ``langs``, all other columns are null."""
    rows = [
        (doc_id, text, lang, None, None)
        for doc_id, (text, lang) in enumerate(zip_longest(texts, langs))
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


def create_df_with_duplicates_and_conflicts(
    df: DataFrame, *column_names: str
) -> DataFrame:
    """Duplicate every row and add columns whose names collide with output or intermediate columns."""
    return df.union(df).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*column_names, "input_row", "a.b"))
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    """Collect rows into a dict keyed by id, asserting that rows with the same id are equal."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert all(rows_by_id[row[key]] == row for row in rows)
    return rows_by_id


def table(name: str, scale: str = "sf0.001") -> list[dict]:
    """Read a shared test table as a list of dicts."""
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def assert_agrees_with_sql(
    actual_df: DataFrame, query: str, table_name: str, scale: str = "sf0.001"
) -> None:
    """Assert that a DataFrame matches a DuckDB query over ``table_name``, comparing only the query's columns."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir(scale)}/{table_name}.parquet").create_view(
        table_name
    )
    expected = connection.sql(query)
    assert sorted(map(tuple, actual_df.select(expected.columns).collect())) == sorted(
        expected.fetchall()
    )
