"""Synthetic documents and reference implementations for testing the corpus operators."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from wardlens.llm import queries
from wardlens.llm.tokenizing import get_tokenizer_path
from wardlens.sources.literals import create_literal_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ko ra ri ta to mi mo na no shi".split(),
    "or": "orn eld ist und ach ver gel ber sch lich".split(),
    "zu": "zué bwa lúa dje pié fou gué nzo vu yé".split(),
}

# Column names the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "key row first count size part position number pool stays fingerprint root toxic draw group model finding "
    "n_words item_id before source text_hash vector ids length piece start"
).split() + ["a.b", "a b"]


def generate_text(seed: int, num_words: int = 60, lang: str = "ka") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_literal_df(spark, rows, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
            if name not in df.columns
        }
    )


def to_row_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_token_ids(vocabulary: str, text: str | None) -> list[int]:
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def run_reference_sql(query_name: str, folder: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return sorted(conn.sql(queries.get_reference_sql(query_name)).fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    tokenizer.encode_special_tokens = True
    return tokenizer
