"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output documents, and the input table directory. Its result is
written to shared storage as Parquet and read back, so an executor failure never recomputes more than one stage. With
a work folder, the same holds for an application failure.

Every stage reads only `doc_id` and `text`, handles texts of any length without truncation, and returns empty output for
empty input. All but the last preserve their input columns, regardless of name or type.
"""

import argparse
from collections.abc import Callable
from functools import partial
from hashlib import sha256
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when
from pyspark.sql.types import IntegralType

from wordpairs.llm.decontamination import (
    to_completion_items,
    drop_contaminated,
    find_leaks,
)
from wordpairs.llm.near_dedup import drop_near_duplicates
from wordpairs.llm.overlap import FULL, QUESTION
from wordpairs.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from wordpairs.llm.quality import drop_low_quality, fit_quality_rules
from wordpairs.llm.queries import CASED_TOKENIZER, END_ID, SEQUENCE_TOKENS
from wordpairs.llm.substring_dedup import remove_repeated_passages
from wordpairs.llm.tokenizing import resolve_tokenizer_path
from wordpairs.plans.resume import Stage, run_stages
from wordpairs.session import build_session
from wordpairs.sources.filesystem import TemporaryFolder, require_absent
from wordpairs.sources.scratch import scratch_scope, shared_folder
from wordpairs.sources.tables import Tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks (e.g. null or empty text) or a rule fitted on the `labels` table.

    Filtering depends only on the text, so duplicate rows are kept or dropped together and null ids have no effect.
    """
    return drop_low_quality(
        docs, fit_quality_rules(docs, Tables(spark, sf_dir).read("labels"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact copies, duplicate rows and near duplicates (five-word shingles, similarity 0.8).

    Each group keeps the row with the smallest id, with nulls ordered last. All null and empty texts are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 35-word spans and drop documents left with no words, such as duplicate rows.

    Null, empty and shorter texts are unchanged. If `n_chars` is an integer column, it is recomputed for modified texts,
    or set to null if the length overflows its type.
    """
    deduped_df = remove_repeated_passages(docs).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns and isinstance(
        length_type := docs.schema["n_chars"].dataType, IntegralType
    ):
        new_length = length("text").try_cast(length_type)
        row = row.withField(
            "n_chars",
            when(col("n_removed") > 0, new_length).otherwise(col("original.n_chars")),
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak an item from the `benchmark` table, including question-only leaks.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, and null ids have no effect.
    """
    leaks = find_leaks(
        docs, to_completion_items(Tables(spark, sf_dir).read("benchmark"))
    )
    return drop_contaminated(docs, leaks, kinds=(FULL, QUESTION))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 1,024-token sequence.

    A null or empty text yields one piece containing only the end token id. Duplicate rows and rows with a null id are
    each packed, and other columns are dropped.
    """
    return pack_pieces(
        tokenize_into_pieces(
            docs, resolve_tokenizer_path(CASED_TOKENIZER), SEQUENCE_TOKENS, END_ID
        ),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def _run_and_write_stage(
    stage: Callable, sf_dir: str, spark: SparkSession, source: str, output: str
) -> None:
    with scratch_scope(spark):
        stage(spark, spark.read.parquet(source), sf_dir).write.parquet(output)


def _run_with_temp_dir(tables: Tables) -> str:
    spark = tables.spark
    source = tables.path("documents")
    previous_dir = None
    for name, stage in STAGES:
        temp_dir = TemporaryFolder(spark, shared_folder(spark))
        _run_and_write_stage(
            stage, tables.folder, spark, source, f"{temp_dir.path}/{name}"
        )
        if previous_dir:
            previous_dir.remove()
        source = f"{temp_dir.path}/{name}"
        previous_dir = temp_dir
    return source


def _run_with_checkpoints(tables: Tables, work_folder: str) -> str:
    dependencies = {
        "quality_rules": {"side_inputs": (tables.path("labels"),)},
        "decontamination": {"side_inputs": (tables.path("benchmark"),)},
        "packing": {
            "parameters": sha256(
                Path(resolve_tokenizer_path(CASED_TOKENIZER)).read_bytes()
            ).hexdigest()
        },
    }
    stages = [
        Stage(
            name,
            partial(_run_and_write_stage, stage_fn, tables.folder),
            **dependencies.get(name, {}),
        )
        for name, stage_fn in STAGES
    ]
    *_, last_result = run_stages(
        tables.spark, stages, tables.path("documents"), work_folder
    )
    return last_result.folder


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's intermediate results are deleted when it finishes.

    With a `work_folder`, outputs are checkpointed and later runs skip completed stages whose inputs are unchanged.
    Otherwise, each output is written to scratch space and deleted as soon as the next stage completes.
    """
    tables = Tables(spark, sf_dir)
    return spark.read.parquet(
        _run_with_checkpoints(tables, work_folder)
        if work_folder
        else _run_with_temp_dir(tables)
    )


def main() -> None:
    """Run the pipeline and write one row per training sequence. Started again, it reuses the finished stages."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--work-folder", help="where the stages' outputs stay; by default OUTPUT.stages"
    )
    args, spark = parser.parse_args(), build_session()
    require_absent(spark, args.output)
    pieces = run(
        spark, args.tables, args.work_folder or f"{args.output.rstrip('/')}.stages"
    )
    assemble_sequences(pieces).write.parquet(args.output)


if __name__ == "__main__":
    main()
