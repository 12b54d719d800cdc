"""``python -m hourlake.llm``: run a text operator on a directory of Parquet tables."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hourlake.llm import plans
from hourlake.session import build_session
from hourlake.sources import files

COMMANDS = {
    "toxicity": plans.toxicity_scores,
    "near-duplicates": plans.near_duplicate_classes,
    "lines": plans.deduplicated_lines,
    "leaks": plans.benchmark_leaks,
    "articles": plans.page_main_texts,
    "chats": plans.reply_ordered_chats,
    "search": plans.nearest_embeddings,
    "mixture": plans.language_mixture,
    "shards": plans.balanced_shards,
    "tokens": plans.token_file_digests,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and write its result as Parquet. Fail fast if the output path exists."""
    parser = ArgumentParser(
        "python -m hourlake.llm", description="Run one text operator."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, plan in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=plan.__doc__, description=plan.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = spark or build_session()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    COMMANDS[args.command](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
