"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from fleetspan.runtime import create_local_df

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PROSE = (
    "The harbour was quiet when the first boats came back, and the people who had waited through "
    "the night walked down to meet them. Nobody spoke about the storm. They counted crates, mended "
    "a torn sail, and carried the catch up to the market, where the baker had already opened her "
    "shop.\nBy noon the square smelled of bread and salt, and children were chasing gulls again."
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "  two  spaces \n\n and\ttabs \r\n",
    "don't we'll it's 'quoted' 12345 3.14",
    "no\u00a0 break\u2003 em\u3000 wide\u0085 next \u2028 line \x1c \x1f separators",
    "naïve café e\u0301 \u0301 İstanbul ΟΔΟΣ Straße",
    "日本語のテキスト 한국어 русский العربية",
    "\U0001f600 \U0001f468\u200d\U0001f469\u200d\U0001f467 \x00 nul",
    "<|endoftext|> <|end of word|> <|startoftext|>x",
    "a" * 3000 + " " * 700 + "=" * 900,
]

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key content digest salt _salt kept score reason script n_words n_tokens draws epoch "
    "domain node label tile version kind start paragraph token_ids decoded part class_id a.b "
    "found spans pieces item_id item_ids rank terms leaf tree page position copy root group"
).split()


def words(seed: int, count: int) -> list[str]:
    """Generate random words that are effectively unique to the seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(count)
    ]


def terms(text: str | None) -> list[str]:
    """Tokenize text with ``TERM_PATTERN``, lowercasing only ASCII letters."""
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def make_documents_with_ids(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_local_df(spark, rows, "doc_id bigint, text string").coalesce(2)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` as map columns, which cannot be compared or sorted."""
    map_col = create_map(lit("extra"), lit(1))
    return docs_df.select("*", *(map_col.alias(name) for name in CONFLICTING_COLUMNS))


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> None:
    """Assert that ``df`` matches the DuckDB result on the columns the query returns."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "conversations"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(sql)
        assert sorted(map(tuple, df.select(expected.columns).collect())) == sorted(
            expected.fetchall()
        )
