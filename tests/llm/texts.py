"""Synthetic text data and helpers for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "  two  spaces  ",
        "trailing ",
        "\ttab\r\nand\vmore\f",
        "nul\0inside",
        "it's 12,345!",
    ),
    *(
        "naïve café — “quoted” 日本語 🙂",
        "no\xa0break\u3000wide\x1c\x85",
        "▁marked▁ ▁word",
        "<s> <|endoftext|> </s>",
    ),
    "x" * 3000,
]

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "id",
    "version",
    "count",
    "hits",
    "covered",
    "start",
    "row",
    "column_0",
    "with.dot",
    "with`tick",
    "_" * 12,
)


def random_words(seed: object, n_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("bdfgklmnprstvaeiou", k=rng.randint(3, 12)))
        for _ in range(n_words)
    ]


def replace_words(
    words: list[str], positions: Iterable[int], tag: object = ""
) -> list[str]:
    position_set = set(positions)
    return [
        f"changed{tag}x{i}" if i in position_set else word
        for i, word in enumerate(words)
    ]


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Build a three-partition DataFrame from ``(id, text)`` rows and add all ``CONFLICTING_COLUMNS``.

    Text given as a list of words is joined with spaces.
    """
    records = [
        {id_col: row_id, "text": " ".join(text) if isinstance(text, list) else text}
        for row_id, text in rows
    ]
    table = pa.Table.from_pylist(
        records, pa.schema({id_col: pa.int64(), "text": pa.string()})
    )
    return (
        spark.createDataFrame(table)
        .select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
        .repartition(3)
    )


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``tests.support.rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
