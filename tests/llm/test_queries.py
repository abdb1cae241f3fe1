"""Check the row counts of every corpus query on synthetic edge-case tables and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from wardlens.llm import queries

# The last text is intentionally invalid UTF-8.
TEXTS = [
    None,
    b"",
    b" ",
    b"\0",
    b"x" * 30_000,
    generate_text(1).encode(),
    generate_text(2).encode(),
    b"caf\xe9 \xff\xfe",
]
ROWS = [
    (None, None),
    (None, TEXTS[5]),
    *[(2**63 - 1, TEXTS[6])] * 3,
    *enumerate(TEXTS, start=-3),
]

RESULT_COLUMNS = "held_out score predicted lang_pred n_chars shard slot law ids_crc32 sequence_id query_id rank".split()
TABLES = {
    "documents": (
        "doc_id long, text binary, lang string",
        [(*row, "ka" if row[0] else None) for row in ROWS],
    ),
    "pages": ("page_id long, html binary, url string", [(*row, None) for row in ROWS]),
    "benchmark": ("item_id long, text binary", ROWS),
    "labels": (
        "doc_id long, toxic int",
        [(row[0], [None, 0, 1][i % 3]) for i, row in enumerate(ROWS)],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(None, None), (0, [3e38]), (1, [-3e38]), (2, [1e-45])],
    ),
}

# Packing splits the long text in two; the nearest-neighbor search has one query with two candidates.
EXPECTED_ROW_COUNTS = {
    queries.nearest_embeddings: 2,
    queries.page_main_text: len(ROWS),
    queries.simhash_components: len(ROWS),
    queries.document_languages: len(ROWS),
    queries.balanced_shards: len(ROWS),
    queries.packed_sequences: len(ROWS) + 1,
    queries.toxicity_scores: len(ROWS),
    queries.stored_token_ids: len(ROWS),
    queries.benchmark_contamination: len(ROWS),
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def results(request, spark, tmp_path_factory) -> tuple[bool, dict]:
    """Run the queries concurrently, since a single query leaves cores idle."""
    input_dir = tmp_path_factory.mktemp(request.param)
    has_rows = request.param == "odd"
    for name, (schema, rows) in TABLES.items():
        df = make_documents_df(spark, rows * has_rows, schema)
        string_casts = {
            column: col(column).cast("string")
            for column, dtype in df.dtypes
            if dtype == "binary"
        }
        with_conflicting_columns(
            df.withColumns(string_casts), *RESULT_COLUMNS
        ).write.parquet(f"{input_dir}/{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        return has_rows, {
            query: pool.submit(
                lambda query_fn: query_fn(spark, str(input_dir)).collect(), query
            )
            for query in EXPECTED_ROW_COUNTS
        }


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS, ids=lambda query: query.__name__)
def test_query_returns_expected_row_count(results, query):
    has_rows, futures = results
    rows = futures[query].result()
    assert len(rows) == EXPECTED_ROW_COUNTS[query] * has_rows
    if query in (queries.document_languages, queries.toxicity_scores):
        assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)
