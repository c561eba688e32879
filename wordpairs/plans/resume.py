"""Run the five stages as a pipeline that can resume after an interruption.

A stage writes to `<work folder>/<stage>/<fingerprint>-<attempt>`. The fingerprint covers the stage's
parameters and input file listing, so a changed input reruns that stage and all downstream stages. An
incomplete attempt is neither read nor deleted: the next attempt writes to a new folder.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from wordpairs.operators.selection import Thresholds
from wordpairs.plans.stages import (
    CorpusInput,
    run_count_stage,
    first_word_stage,
    score_stage,
    select_stage,
    sort_stage,
)
from wordpairs.sources.filesystem import is_complete, list_names
from wordpairs.sources.stop_lists import BUILT_IN_PREFIX


@dataclass(frozen=True)
class Stage:
    """A job from a source path to an output folder, with the parameters and side inputs its result depends on."""

    name: str
    run: Callable[[SparkSession, str, str], object]
    parameters: object = None
    side_inputs: tuple[str, ...] = ()


@dataclass(frozen=True)
class StageOutcome:
    """A completed stage's output folder, and whether it was reused from an earlier run."""

    name: str
    folder: str
    reused: bool


def build_extraction_stages(corpus: CorpusInput, thresholds: Thresholds) -> list[Stage]:
    """Build the five stages that turn a corpus into sorted collocations."""

    def run_count(spark: SparkSession, source: str, output: str) -> int:
        return run_count_stage(spark, replace(corpus, path=source), output)

    stop_list_paths = (
        () if corpus.stop_list.startswith(BUILT_IN_PREFIX) else (corpus.stop_list,)
    )
    return [
        Stage("count", run_count, corpus, side_inputs=stop_list_paths),
        Stage("add-first-words", first_word_stage),
        Stage("score", score_stage),
        Stage("select", partial(select_stage, thresholds=thresholds), thresholds),
        Stage("sort", sort_stage),
    ]


def _fingerprint(spark: SparkSession, stage: Stage, source: str) -> str:
    """Hash the stage parameters and the input files' paths, sizes and modification times, without reading the files."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([source, *stage.side_inputs])
    )
    listing_summary = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(
        repr((tuple(listing_summary), stage.parameters)).encode()
    ).hexdigest()[:16]


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], source: str, work_folder: str
) -> Iterator[StageOutcome]:
    """Run each stage on the previous stage's output and yield its outcome once complete. A failure aborts the run."""
    for stage in stages:
        stage_folder = f"{work_folder}/{stage.name}"
        fingerprint = _fingerprint(spark, stage, source)
        attempts = (
            f"{stage_folder}/{name}"
            for name in list_names(spark, stage_folder)
            if name.startswith(fingerprint)
        )
        completed_attempt = next(
            (folder for folder in attempts if is_complete(spark, folder)), None
        )
        output = completed_attempt or f"{stage_folder}/{fingerprint}-{uuid4().hex[:8]}"
        if not completed_attempt:
            stage.run(spark, source, output)
        yield StageOutcome(stage.name, output, reused=bool(completed_attempt))
        source = output
