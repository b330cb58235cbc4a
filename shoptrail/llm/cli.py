"""Command-line interface for the corpus operators. Each command reads a Parquet table and writes a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoptrail.cli import SESSION_DEFAULTS, setting
from shoptrail.llm import (
    bit_sliced,
    exact_dedup,
    language_id,
    licenses,
    mixing,
    near_dedup,
    packing,
)
from shoptrail.llm.sentence_dedup import SpanRule, remove_repeated_spans
from shoptrail.llm.suffix_dedup import MATCH_BYTES, remove_repeated_bytes
from shoptrail.llm.tables import get_write_order
from shoptrail.llm.token_store import write_token_store
from shoptrail.llm.tokenizing import Vocabulary
from shoptrail.plans.scratch import scratch_scope
from shoptrail.storage import Folder

Command = Callable[[DataFrame, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one command in a Spark session, applying any ``--conf`` overrides."""
    options = build_parser().parse_args(argv)
    spark_conf = {**SESSION_DEFAULTS, **dict(options.conf)}
    run(
        SparkSession.builder.appName(__package__).config(map=spark_conf).getOrCreate(),
        options,
    )


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command and clean up its intermediate tables. Fail fast if the output path already exists."""
    if Folder(spark, options.output).exists():
        raise SystemExit(f"{options.output} exists already")
    with scratch_scope(spark):
        options.command(spark.read.parquet(options.input), options)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand uses its handler's docstring as help text."""
    parser = ArgumentParser(
        prog=__package__,
        description="Prepare text corpora for language-model training.",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("--input", required=True, help="Parquet table to read")
        subparser.add_argument("--output", required=True, help="new folder to write to")
        subparser.add_argument(
            "--conf",
            type=setting,
            action="append",
            default=[],
            help="Spark setting, as KEY=VALUE",
        )
        return subparser

    def add_numeric_option(
        subparser: ArgumentParser, name: str, default: float, help_text: str
    ) -> None:
        subparser.add_argument(
            name,
            type=type(default),
            default=default,
            help=f"{help_text} (default {default})",
        )

    languages_parser = add_command("languages", _languages)
    languages_parser.add_argument(
        "--labelled",
        help="Parquet table whose lang column to learn from (default: the input)",
    )
    add_numeric_option(
        languages_parser,
        "--min-score",
        language_id.MIN_SCORE,
        "probability that a kept language must exceed",
    )
    add_numeric_option(
        add_command("licenses", _licenses),
        "--threshold",
        licenses.THRESHOLD,
        "least Dice coefficient",
    )
    exact_parser = add_command("exact-dedup", _exact_dedup)
    near_parser = add_command("near-dedup", _near_dedup)
    add_numeric_option(
        near_parser,
        "--threshold",
        near_dedup.Similarity.threshold,
        "least weighted Jaccard similarity",
    )
    add_numeric_option(
        near_parser,
        "--shingle-words",
        near_dedup.Similarity.shingle_words,
        "words in a shingle",
    )
    add_numeric_option(
        add_command("sentence-dedup", _sentence_dedup),
        "--sentences",
        SpanRule.sentences,
        "sentences in a span",
    )
    add_numeric_option(
        add_command("suffix-dedup", _suffix_dedup),
        "--match-bytes",
        MATCH_BYTES,
        "shortest repeat to remove",
    )
    mix_parser = add_command("mix", _mix)
    mix_parser.add_argument(
        "--weight",
        type=weight,
        action="append",
        required=True,
        help="SOURCE=NUMBER; may be repeated",
    )
    mix_parser.add_argument(
        "--budget",
        type=int,
        help="documents in the mix (default: until a source runs out)",
    )
    for subparser in (languages_parser, exact_parser, near_parser, mix_parser):
        subparser.add_argument(
            "--report",
            action="store_true",
            help="write the finding on every document, not those kept",
        )
    pack_parser = add_command("pack", _pack)
    store_parser = add_command("store-tokens", _store_tokens)
    add_numeric_option(
        pack_parser,
        "--max-length",
        packing.MAX_LENGTH,
        "longest sequence, a power of two",
    )
    for subparser in (pack_parser, store_parser):
        subparser.add_argument(
            "--tokenizer",
            type=Path,
            required=True,
            help="JSON file of the tokenizers library",
        )
        subparser.add_argument(
            "--end-id", type=int, required=True, help="id to put after each document"
        )
    search_parser = add_command("search", _search)
    search_parser.add_argument(
        "--queries",
        required=True,
        help="Parquet table of vectors; none finds the row of its own id",
    )
    add_numeric_option(search_parser, "--top", 10, "matches for each query")
    return parser


def weight(text: str) -> tuple[str, float]:
    """Parse ``SOURCE=NUMBER`` into a ``(source, weight)`` pair."""
    source, value = text.rsplit("=", 1)
    return source, float(value)


def _languages(docs: DataFrame, options: Namespace) -> None:
    """Keep the documents that are in one of the labelled languages."""
    training_docs = (
        docs.sparkSession.read.parquet(options.labelled) if options.labelled else docs
    )
    model = language_id.train_language_model(training_docs)
    if options.report:
        language_id.identify_languages(docs, model).write.parquet(options.output)
    else:
        language_id.drop_unidentified(docs, model, options.min_score).write.parquet(
            options.output
        )


def _licenses(docs: DataFrame, options: Namespace) -> None:
    """List the licences that each document states."""
    licenses.scan_licenses(docs, threshold=options.threshold).write.parquet(
        options.output
    )


def _exact_dedup(docs: DataFrame, options: Namespace) -> None:
    """Keep one document of each text, white space aside."""
    operator = (
        exact_dedup.exact_copies if options.report else exact_dedup.drop_exact_copies
    )
    operator(docs).write.parquet(options.output)


def _near_dedup(docs: DataFrame, options: Namespace) -> None:
    """Keep one document of each class of near duplicates."""
    operator = (
        near_dedup.near_duplicates
        if options.report
        else near_dedup.drop_near_duplicates
    )
    operator(
        docs, near_dedup.Similarity.tuned(options.threshold, options.shingle_words)
    ).write.parquet(options.output)


def _sentence_dedup(docs: DataFrame, options: Namespace) -> None:
    """Cut out the runs of sentences that occur earlier in the corpus."""
    remove_repeated_spans(docs, SpanRule(options.sentences)).write.parquet(
        options.output
    )


def _suffix_dedup(docs: DataFrame, options: Namespace) -> None:
    """Cut out the byte strings that an earlier document has too."""
    remove_repeated_bytes(docs, options.match_bytes).write.parquet(options.output)


def _mix(docs: DataFrame, options: Namespace) -> None:
    """Interleave the sources that have a weight, in proportion to it."""
    operator = mixing.fair_schedule if options.report else mixing.mix_sources
    operator(
        docs, mixing.MixTargets(dict(options.weight), options.budget)
    ).write.parquet(options.output)


def _pack(docs: DataFrame, options: Namespace) -> None:
    """Cut the token ids into sequences of power-of-two length, in the order in which the input was written."""
    sequences = packing.pack_by_powers_of_two(
        docs, _load_vocabulary(options), options.max_length, get_write_order(docs)
    )
    sequences.write.parquet(options.output)


def _store_tokens(docs: DataFrame, options: Namespace) -> None:
    """Write the token ids as compressed shards with an index."""
    write_token_store(docs, options.output, _load_vocabulary(options))


def _search(vectors: DataFrame, options: Namespace) -> None:
    """Find the vectors of highest inner product with each query."""
    index = bit_sliced.build_index(bit_sliced.quantize(vectors))
    queries = bit_sliced.quantize(vectors.sparkSession.read.parquet(options.queries))
    bit_sliced.top_inner_products(index, queries, options.top).write.parquet(
        options.output
    )


def _load_vocabulary(options: Namespace) -> Vocabulary:
    return Vocabulary.load(
        options.tokenizer.name, options.end_id, str(options.tokenizer.parent)
    )
