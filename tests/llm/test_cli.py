"""End-to-end tests for the corpus CLI, chaining one command's output into the next."""

from tests.llm.archives import response, revisit
from wardlens.llm import queries
from wardlens.llm.cli import main
from wardlens.llm.token_files import read_token_files
from wardlens.llm.tokenizing import get_tokenizer_path


def test_chained_commands_produce_packed_sequences_and_token_files(
    spark, small_folder, tmp_path
):
    source = f"{small_folder}/documents.parquet"
    for command, *options in (
        ("toxicity", "--labels", f"{small_folder}/labels.parquet"),
        ("languages",),
        ("dedup", "--max-distance", "3"),
        ("decontaminate", "--benchmark", f"{small_folder}/benchmark.parquet"),
        ("shard", "--shards", "3"),
    ):
        main([command, source, source := str(tmp_path / command), *options])
    filtered_df = spark.read.parquet(source)
    assert {"predicted", "lang_pred", "shard"} < set(
        filtered_df.columns
    ) and 150 < filtered_df.count() < 190

    tokenizer_args = [
        "--tokenizer",
        get_tokenizer_path(queries.STORAGE_VOCABULARY),
        "--end-id",
        "50256",
    ]
    main(["pack", source, str(tmp_path / "packed"), "--tokens", "512", *tokenizer_args])
    main(["tokens", source, str(tmp_path / "token files"), *tokenizer_args])
    sequence_lengths = [
        sum(row.lengths)
        for row in spark.read.parquet(str(tmp_path / "packed")).collect()
    ]
    token_rows = read_token_files(spark, str(tmp_path / "token files")).collect()
    assert (
        max(sequence_lengths) == 512
        and sum(sequence_lengths) == sum(row.n_tokens for row in token_rows)
        and len(token_rows) == filtered_df.count()
    )


def test_extract_search_and_revisits_commands(spark, small_folder, tmp_path):
    def run_command(command: str, source: str, *options: str) -> list:
        main([command, source, str(tmp_path / command), *options])
        return spark.read.parquet(str(tmp_path / command)).collect()

    assert all(
        row.text for row in run_command("extract", f"{small_folder}/pages.parquet")
    )
    embeddings_path = f"{small_folder}/embeddings.parquet"
    assert (
        len(
            run_command(
                "search",
                embeddings_path,
                "--queries",
                embeddings_path,
                "--neighbours",
                "2",
            )
        )
        == 1000
    )
    (tmp_path / "made-up.warc").write_bytes(response("a", 1) + revisit("b", 2))
    assert [
        row.payload for row in run_command("revisits", str(tmp_path / "made-up.warc"))
    ] == [b"body of a"]
