"""The command line: one command per operator, from Parquet input to a new folder with its full output."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.llm import (
    decontamination,
    language_id,
    neighbours,
    packing,
    sharding,
    simhash,
    toxicity,
    warc,
)
from wardlens.llm.main_text import extract_main_text
from wardlens.llm.revisits import resolve_revisits
from wardlens.llm.token_files import write_token_files
from wardlens.session import get_or_create_session


class Commands:
    """Each method is the command of its name, and its docstring is that command's help."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark, self.args = spark, args

    def revisits(self) -> None:
        """Resolve the not-modified revisits in a folder of WARC files."""
        self._write(
            resolve_revisits(
                warc.parse_records(warc.read_archives(self.spark, self.args.input))
            )
        )

    def extract(self) -> None:
        """Replace each page's html by its main text."""
        self._write(extract_main_text(self._read()).drop("html"))

    def toxicity(self) -> None:
        """Learn from the labelled documents, and score all."""
        docs = self._read()
        self._write(
            toxicity.fit_toxicity(
                docs, self._read("labels"), self.args.max_examples
            ).score(docs)
        )

    def languages(self) -> None:
        """Learn from the documents that have a lang, and identify all."""
        docs = self._read()
        self._write(language_id.fit_languages(docs).identify(docs))

    def dedup(self) -> None:
        """Keep one document of each group of near duplicates."""
        self._write(
            simhash.drop_near_duplicates(
                self._read(), max_distance=self.args.max_distance
            )
        )

    def decontaminate(self) -> None:
        """Keep the documents that a benchmark's passages don't contaminate."""
        self._write(
            decontamination.drop_contaminated(self._read(), self._read("benchmark"))
        )

    def search(self) -> None:
        """Find each query's nearest embeddings."""
        self._write(
            neighbours.build_index(self._read()).search(
                self._read("queries"), self.args.neighbours
            )
        )

    def shard(self) -> None:
        """Write the documents as contiguous shards of near-equal bytes."""
        assigned = sharding.assign_shards(
            self._read(), self.args.shards, sharding.text_size("text"), ["doc_id"]
        )
        sharding.write_shards(assigned, self.args.output)

    def pack(self) -> None:
        """Write the documents as packed sequences of token ids."""
        capacity = packing.Capacity(
            self.args.tokens, self.args.pieces, self.args.attention
        )
        pieces = packing.chunk_documents(
            self._read(), self.args.tokenizer, self.args.end_id, capacity
        )
        self._write(packing.assemble_sequences(packing.pack_chunks(pieces, capacity)))

    def tokens(self) -> None:
        """Write the documents as Simple-8b token files."""
        write_token_files(
            self._read(), self.args.output, self.args.tokenizer, self.args.end_id
        )

    def _read(self, option: str = "input") -> DataFrame:
        return self.spark.read.parquet(getattr(self.args, option))

    def _write(self, rows: DataFrame) -> None:
        rows.write.parquet(self.args.output)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m wardlens.llm", description="Prepare a text corpus on Spark."
    )
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add(
        method: Callable[[Commands], None], **numbers: int | None
    ) -> ArgumentParser:
        command = commands.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        command.set_defaults(run=method)
        command.add_argument("input", help="a file or a folder")
        command.add_argument("output", help="a new folder")
        for name, default in numbers.items():
            command.add_argument(
                f"--{name.replace('_', '-')}",
                type=int,
                default=default,
                help="default: %(default)s",
            )
        return command

    for method in (Commands.revisits, Commands.extract, Commands.languages):
        add(method)
    add(Commands.dedup, max_distance=simhash.MAX_DISTANCE)
    add(Commands.shard).add_argument("--shards", type=int, required=True)
    add(Commands.decontaminate).add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )

    command = add(Commands.toxicity, max_examples=toxicity.MAX_EXAMPLES)
    command.add_argument("--labels", required=True, help="a table of doc_id and toxic")

    command = add(Commands.search, neighbours=neighbours.NEIGHBOURS)
    command.add_argument(
        "--queries", required=True, help="a table of vec_id and embedding"
    )

    for command in (
        add(Commands.pack, **vars(packing.Capacity())),
        add(Commands.tokens),
    ):
        command.add_argument(
            "--tokenizer",
            required=True,
            help="a tokenizers file that every machine has at this path",
        )
        command.add_argument(
            "--end-id", type=int, required=True, help="the id that ends each document"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(Commands(get_or_create_session(f"wardlens corpus {args.command}"), args))
