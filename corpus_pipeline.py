"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
The four filter stages only drop rows and preserve all input columns. Edge-case handling is defined
by the underlying operators. In summary: the language stage drops text that is null or has no letters,
duplicate rows are reduced to one, a null ``doc_id``, ``lang`` or ``source`` does not cause a row to be
dropped, and every stage accepts empty input.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wardlens.jobs.workspace import Workspace
from wardlens.llm import decontamination, language_id, packing, simhash, toxicity
from wardlens.llm.queries import PACKING_END_ID, PACKING_VOCABULARY, table
from wardlens.llm.tokenizing import get_tokenizer_path
from wardlens.operators.sizing import repartition_for_parallelism
from wardlens.session import get_or_create_session
from wardlens.sources.raw import RawTables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents labeled in ``labels`` and drop all documents predicted to be toxic."""
    return toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels")).drop_toxic(
        repartition_for_parallelism(docs, "doc_id")
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model for each labeled language and drop documents that match none of them."""
    repartitioned_df = repartition_for_parallelism(docs, "doc_id")
    return language_id.fit_languages(repartitioned_df).drop_rejected(repartitioned_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of 4-word shingles, linked at Hamming distance <= 4)."""
    return simhash.drop_near_duplicates(repartition_for_parallelism(docs, "doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` passages."""
    return decontamination.drop_contaminated(
        repartition_for_parallelism(docs, "doc_id"), table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, their checksum, and its position in a packed sequence."""
    chunks_df = packing.chunk_documents(
        repartition_for_parallelism(docs, "doc_id"),
        get_tokenizer_path(PACKING_VOCABULARY),
        PACKING_END_ID,
    )
    return packing.pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next stage to read.

    Results are saved by stage name under ``output``, or in a temporary workspace if it is not set.
    A rerun with the same ``output`` skips stages that already completed for the same input files.
    """
    workspace = Workspace(spark, output) if output else Workspace.temporary(spark)
    docs = table(spark, sf_dir, "documents")
    source_version = RawTables(spark, sf_dir).fingerprint(
        "documents", "labels", "benchmark"
    )
    for name, stage_fn in STAGES:
        release = workspace.output(name).made_from(source_version)
        if release is None:
            with workspace.output(name).publish(source=source_version) as release:
                release.save("rows", stage_fn(spark, docs, sf_dir))
        docs = release["rows"]
        source_version = release.name
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a table of documents."
    )
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder in which each stage keeps its result")
    args = parser.parse_args()
    spark = get_or_create_session("wardlens corpus pipeline")
    run(spark, args.tables, args.output)
    for name, _ in STAGES:
        release = Workspace(spark, args.output).output(name).current()
        print(f"{name}: {release.row_count('rows')} rows, {release.path('rows')}")


if __name__ == "__main__":
    main()
