"""Find the collocations of a word-pair corpus, decade by decade."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from wordpairs.analysis.reports import format_report
from wordpairs.functions.words import ALPHABETS
from wordpairs.operators.ranking import top_k_per_decade
from wordpairs.operators.selection import Thresholds, parse_threshold
from wordpairs.plans import stages
from wordpairs.plans.intake import build_page_corpus
from wordpairs.plans.publishing import write_report
from wordpairs.plans.resume import build_extraction_stages, run_stages
from wordpairs.queries.catalog import QUERIES
from wordpairs.session import build_session
from wordpairs.sources.corpus import CORPUS_READERS
from wordpairs.sources.filesystem import require_absent
from wordpairs.sources.scratch import materialize
from wordpairs.sources.stage_text import SCORES, read_stage_text
from wordpairs.sources.stop_lists import BUILT_IN_ENGLISH


def _corpus_from_args(args: argparse.Namespace) -> stages.CorpusInput:
    return stages.CorpusInput(
        args.corpus, args.stop_list, args.format, ALPHABETS[args.alphabet], args.strict
    )


def _thresholds_from_args(args: argparse.Namespace) -> Thresholds:
    return Thresholds(args.min_npmi, args.rel_min_npmi)


def _report_rejected(n_rejected: int, output_dir: str) -> None:
    print(
        f"Lines that do not parse: {n_rejected}, set aside in {output_dir.rstrip('/')}/{stages.REJECTED_FOLDER}"
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """The whole job: from a corpus and a stop list to each decade's sorted collocations."""
    _report_rejected(
        stages.run_extraction(
            spark, _corpus_from_args(args), args.output, _thresholds_from_args(args)
        ),
        args.output,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """The five stages in turn, reusing those that an earlier run finished in the output folder."""
    for outcome in run_stages(
        spark,
        build_extraction_stages(_corpus_from_args(args), _thresholds_from_args(args)),
        args.corpus,
        args.output,
    ):
        print(
            f"{outcome.name}\t{'reused' if outcome.reused else 'ran'}\t{outcome.folder}"
        )


def _count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 1: clean the corpus and count each pair per decade."""
    _report_rejected(
        stages.run_count_stage(spark, _corpus_from_args(args), args.output), args.output
    )


def _add_first_words(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 2: add each first word's count."""
    stages.first_word_stage(spark, args.source, args.output)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 3: prune and score the pairs."""
    stages.score_stage(spark, args.source, args.output)


def _select(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 4: keep the scores that pass a threshold."""
    stages.select_stage(spark, args.source, args.output, _thresholds_from_args(args))


def _sort(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 5: order by decade and falling score."""
    stages.sort_stage(spark, args.source, args.output)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the report of each decade's best saved collocations."""
    top_collocations = top_k_per_decade(
        read_stage_text(spark, args.source, SCORES), args.top
    )
    write_report(materialize(format_report(top_collocations)), args.output)


def _pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a corpus, in the format 'text', from a Parquet table of pages with book_id, year and text."""
    build_page_corpus(spark.read.parquet(args.source), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables and write its result as Parquet."""
    require_absent(spark, args.output)
    QUERIES[args.name](spark, args.tables).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    corpus_args, source_args, query_args, output_args, threshold_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    corpus_args.add_argument(
        "corpus", help="files with lines 'w1 w2<TAB>year<TAB>occurrences'"
    )
    stop_list_help = "text file with one stop word per line, or builtin:<language>; default: %(default)s"
    corpus_args.add_argument(
        "stop_list", nargs="?", default=BUILT_IN_ENGLISH, help=stop_list_help
    )
    corpus_args.add_argument(
        "--format",
        choices=CORPUS_READERS,
        default="sequencefile",
        help="default: %(default)s",
    )
    corpus_args.add_argument(
        "--alphabet", choices=ALPHABETS, default="english", help="default: %(default)s"
    )
    corpus_args.add_argument(
        "--strict",
        action="store_true",
        help="fail on a clean pair with an unreadable number",
    )
    source_args.add_argument("source", help="folder to read")
    query_args.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query_args.add_argument("tables", help="folder that holds the input tables")
    output_args.add_argument("output", help="folder to write")
    threshold_args.add_argument(
        "--min-npmi", type=parse_threshold, required=True, help="lowest score to keep"
    )
    threshold_args.add_argument(
        "--rel-min-npmi",
        type=parse_threshold,
        required=True,
        help="lowest share of the decade's score sum to keep",
    )

    parser = argparse.ArgumentParser(prog="wordpairs", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("extract", _extract, corpus_args, output_args, threshold_args)
    add_command("run", _run, corpus_args, output_args, threshold_args)
    add_command("count", _count, corpus_args, output_args)
    add_command("add-first-words", _add_first_words, source_args, output_args)
    add_command("score", _score, source_args, output_args)
    add_command("select", _select, source_args, output_args, threshold_args)
    add_command("sort", _sort, source_args, output_args)
    add_command("report", _report, source_args, output_args).add_argument(
        "--top", type=int, default=10, help="pairs per decade"
    )
    add_command("pages", _pages, source_args, output_args)
    query_parser = add_command("query", _query, query_args, output_args)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the command. Exit with a non-zero status on any failure."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(), args)
    except (FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"wordpairs: {error}") from error
