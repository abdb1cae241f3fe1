"""Queries that run each corpus operator on its full input table with production settings.

Each query takes a SparkSession and a folder containing the ``documents``, ``labels``, ``benchmark``,
``pages`` and ``embeddings`` Parquet tables. Large output values are replaced with checksums.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
)

from wardlens.llm import (
    decontamination,
    language_id,
    main_text,
    neighbours,
    packing,
    sharding,
    simhash,
    toxicity,
)
from wardlens.llm.token_files import read_token_files, write_token_files
from wardlens.llm.tokenizing import get_tokenizer_path
from wardlens.operators.sizing import repartition_for_parallelism
from wardlens.sources.scratch import create_scratch_dir, stage

PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
STORAGE_VOCABULARY = "byte_bpe_50k.json"
STORAGE_END_ID = 2
QUERY_SAMPLE_INTERVAL = 20
SHARDS = 8


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL used to test the named query. Not every query has one."""
    return (
        files("wardlens.llm").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, searching the full table."""
    vectors_df = table(spark, folder, "embeddings")
    return neighbours.build_index(vectors_df).search(
        vectors_df.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, with its character count."""
    pages_df = main_text.extract_main_text(
        repartition_for_parallelism(table(spark, folder, "pages"), "page_id")
    )
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest doc_id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(_read_documents(spark, folder))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs_df = _read_documents(spark, folder).withColumn(
        "held_out", _in_fold(0, folds=5)
    )
    predictions_df = language_id.fit_languages(
        docs_df.filter(~col("held_out"))
    ).identify(docs_df)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents, in doc_id order, to eight shards of roughly equal byte size.

    Changing the shard count moves every boundary, so ``grown_shard`` is always null.
    """
    size = sharding.text_size("text")
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    # The sort scans its input twice, so reduce each text to its size and checksum first.
    doc_stats_df = stage(
        table(spark, folder, "documents").select(
            "doc_id", size.alias("size"), checksum.alias("text_crc32")
        )
    )
    sharded_df = sharding.assign_shards(
        doc_stats_df, SHARDS, col("size"), order=doc_stats_df.columns
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        *doc_stats_df.columns, strategy, "shard", "slot", grown_shard
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's sequence id and offset."""
    chunks_df = packing.chunk_documents(
        _read_documents(spark, folder),
        get_tokenizer_path(PACKING_VOCABULARY),
        PACKING_END_ID,
    )
    return packing.pack_chunks(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files in scratch space, then read back each document's location and checksum."""
    token_dir = create_scratch_dir(spark, "tokens")
    write_token_files(
        table(spark, folder, "documents"),
        token_dir,
        get_tokenizer_path(STORAGE_VOCABULARY),
        STORAGE_END_ID,
    )
    return (
        read_token_files(spark, token_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, excluding the 25% ``held_out`` split from training."""
    docs_df = _read_documents(spark, folder).withColumn(
        "held_out", _in_fold(2, folds=4)
    )
    model = toxicity.fit_toxicity(
        docs_df.filter(~col("held_out")), table(spark, folder, "labels")
    )
    return model.score(docs_df).select("doc_id", "held_out", "score", "predicted")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, count the words that overlap benchmark passages and the benchmark items matched."""
    contamination_df = decontamination.find_contamination(
        _read_documents(spark, folder), table(spark, folder, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    item_cols = F.size("item_ids").cast("long").alias("n_items"), sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_for_parallelism(table(spark, folder, "documents"), "doc_id")


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether doc_id hashes to the given fold. A null doc_id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
