"""Builders for small test corpora. All text here and in the tests is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from sheetmill.llm.corpus import SCHEMAS

LONG_TEXT = " ".join(f"Word{n % 977}" + "\n" * (n % 50 == 0) for n in range(160_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "\n\nthree little words\n",
    "no\u00a0break and\u2003wide\x1cspaces",
    "ÉCOLE école İstanbul ΟΔΟΣ e\u0301 \u0301x",
    "emoji \U0001f600\U0001f9ea and 日本語のテキスト \x00 nul",
    "it's <|endoftext|> 12,5% done!!",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score rank document row piece digest length fingerprint component_id text_hash keep_bitmap "
    "kept position key_hash count label node"
).split()


def documents(spark, texts, ids=None, partitions=3):
    """Build a DataFrame of ``doc_id`` and ``text``, with IDs starting at 0 by default."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df):
    names = (name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns)
    return df.withColumns({name: create_map(lit(name), lit(1)) for name in names})


def generate_text(seed, num_words, vocabulary=400):
    """Generate text from synthetic words with Zipf-distributed frequencies."""
    rng = random.Random(seed)
    ranks = rng.choices(
        range(vocabulary), [1 / (n + 1) for n in range(vocabulary)], k=num_words
    )
    return " ".join(
        "".join("bdfgklmnpr"[int(digit)] + "a" for digit in str(n)) for n in ranks
    )


def reference_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def connect_corpus_db(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    return connection


def assert_equals_sql(df, sql, data_dir):
    sql_result = connect_corpus_db(data_dir).sql(sql)
    assert df.columns == list(sql_result.columns)
    assert sorted(map(tuple, df.collect())) == sorted(sql_result.fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
