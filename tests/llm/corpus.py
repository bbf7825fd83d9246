"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.sources.literals import create_literal_df

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "row row_hash identity may_match _key _word _bits _key_hash length size count block copies digest hash shingle "
    "words positions fingerprint root first score held_out kept keep_id item_id piece ids offset sequence_id id tie "
    "draw targets quality toxic languages with.dot"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate random words. Texts from different seeds are very unlikely to share a sequence of words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: nulls, empty and very long texts, unusual characters, extreme ids, duplicate ids and rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f "),
        (903, "12 345 !?"),
        (904, "Éclair au ÇAFÉ 　 日本語 😀 İstanbul K nul\0byte"),
        (905, "x" * 50_000),
        (906, generate_text(906, 120_000)),
        (907, generate_text(907, 40)),
        (907, generate_text(907, 40)),
        (907, generate_text(908, 40)),
        (None, generate_text(907, 40)),
        (None, generate_text(909, 40)),
        (None, None),
        (-(2**63), generate_text(910, 40)),
        (2**63 - 1, generate_text(910, 40)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    return (
        create_literal_df(spark, rows, schema)
        .coalesce(3)
        .select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])
    )


def assert_columns_preserved(result_df: DataFrame, docs: DataFrame) -> None:
    assert result_df.dtypes == docs.dtypes
    assert {row[-len(CONFLICTING_COLUMNS) :] for row in result_df.collect()} == {
        tuple(CONFLICTING_COLUMNS)
    }


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns), strict=True))


def stored(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql_on_table(data_dir: str, table: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()
