"""Detect collocations that are spelling artifacts: proper names, headings, split words and OCR errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    xxhash64,
)

from wordpairs.functions.words import fold_case
from wordpairs.operators.counting import explode_by_word
from wordpairs.operators.joins import DECADE_PAIR_KEY, PAIR_KEY
from wordpairs.sources.scratch import materialize

SUSPECT_FLAGS = ("doubled", "letter_run", "all_capitals", "name_like")


def flag_suspects(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the `SUSPECT_FLAGS` columns. A capitalised pair is `name_like` if it never occurs in lower case in its decade."""
    spelling = concat_ws(" ", *PAIR_KEY)
    observed_pairs = counts.filter("c12 > 0").selectExpr(
        "decade", "w1 AS lower1", "w2 AS lower2", "true AS seen_in_lower_case"
    )
    lowercased = pairs.withColumns(
        {"lower1": fold_case("w1"), "lower2": fold_case("w2")}
    )
    return lowercased.join(
        observed_pairs, ["decade", "lower1", "lower2"], "left"
    ).select(
        *pairs.columns,
        expr("lower1 = lower2 AS doubled"),
        concat_ws(" ", "lower1", "lower2").rlike(r"([a-z])\1{3}").alias("letter_run"),
        (~spelling.rlike("[a-z]")).alias("all_capitals"),
        (
            spelling.rlike(r"\A[A-Z][a-z]+ [A-Z][a-z]+\z")
            & isnull("seen_in_lower_case")
        ).alias("name_like"),
    )


def find_suspect_collocations(collocations: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the collocations with at least one of the `SUSPECT_FLAGS` set."""
    return flag_suspects(collocations.select(*DECADE_PAIR_KEY, "npmi"), counts).filter(
        " OR ".join(SUSPECT_FLAGS)
    )


def with_whole_word(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Add the concatenated pair as `whole_word`, and its `whole_count` from the materialized `word_counts`."""
    whole_word_counts = words.selectExpr(
        "decade", "word AS whole_word", "c1 + c2 AS whole_count"
    )
    joined = pairs.withColumn("whole_word", concat(*PAIR_KEY)).join(
        whole_word_counts, ["decade", "whole_word"], "left"
    )
    return joined.selectExpr(
        *pairs.columns, "whole_word", "coalesce(whole_count, 0) AS whole_count"
    )


def find_split_words(collocations: DataFrame, words: DataFrame) -> DataFrame:
    """Return the collocations that occur more often as a single word, and so were probably split by OCR."""
    return with_whole_word(
        collocations.select(*DECADE_PAIR_KEY, "c12", "npmi"), words
    ).filter("whole_count > c12")


def find_single_edit_variants(vocabulary: DataFrame) -> DataFrame:
    """Pair each `target` with every `variant` at edit distance 1, given distinct `word` rows with an `is_target` flag.

    Each word is keyed by itself and by its single-letter deletions, so words one edit apart share a join key.
    The words per key are bounded by the number of possible insertions, regardless of corpus size. Keys and
    words are shuffled as hashes, since a word has one key per letter; the final comparison is exact.
    """
    words = materialize(vocabulary.withColumn("id", xxhash64("word")))
    # Deleting any letter in a run of repeated letters gives the same key, so only delete the first.
    deletion_positions = words.selectExpr(
        "*", "explode(sequence(0, length(word))) AS at"
    ).filter("at = 0 OR substring(word, at, 1) <> substring(word, at + 1, 1)")
    deletion_keys = deletion_positions.selectExpr(
        "id", "is_target", "xxhash64(left(word, at) || substring(word, at + 2)) AS key"
    )
    # Force a sort-merge join: the planner estimates only one key per word and might otherwise broadcast the keys.
    target_keys = (
        deletion_keys.filter("is_target")
        .selectExpr("key", "id AS target_id")
        .hint("merge")
    )
    candidate_ids = (
        deletion_keys.select("key", "id")
        .join(target_keys, "key")
        .filter("id <> target_id")
        .drop("key")
        .distinct()
    )
    candidates = candidate_ids.join(
        words.selectExpr("id", "word AS variant"), "id"
    ).join(words.selectExpr("id AS target_id", "word AS target"), "target_id")
    return candidates.filter("levenshtein(variant, target, 1) = 1").select(
        "target", "variant"
    )


def find_ocr_variants(
    counts: DataFrame, collocations: DataFrame, min_length: int = 5, min_ratio: int = 5
) -> DataFrame:
    """Map pairs to a collocation that is one edit away and at least `min_ratio` times as frequent.

    Spelling variants are computed once over the vocabulary. Each collocation is then expanded into its candidate
    OCR errors, which are joined on the full pair key to avoid comparing a common word's partners pairwise.
    """
    observed_pairs = counts.filter("c12 > 0").select(*DECADE_PAIR_KEY, "c12")
    targets = collocations.filter(col("c12") >= min_ratio).select(
        *DECADE_PAIR_KEY, "c12"
    )
    word_rows = explode_by_word(
        observed_pairs.withColumn("is_target", lit(False)).union(
            targets.withColumn("is_target", lit(True))
        )
    )
    vocabulary = (
        word_rows.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(F.max("is_target").alias("is_target"))
    )
    variants = find_single_edit_variants(vocabulary).filter(
        fold_case("target") != fold_case("variant")
    )
    target_words = explode_by_word(
        targets.selectExpr(
            *DECADE_PAIR_KEY, "struct(-c12 AS negated_count, w1, w2) AS target"
        )
    )
    candidates = target_words.join(
        variants.withColumnRenamed("target", "word"), "word"
    ).selectExpr(
        "decade",
        "IF(is_first, variant, partner) AS w1",
        "IF(is_first, partner, variant) AS w2",
        "target",
    )
    matches = observed_pairs.join(candidates, DECADE_PAIR_KEY).filter(
        f"c12 <= -target.negated_count DIV {min_ratio}"
    )
    best_matches = matches.groupBy(*DECADE_PAIR_KEY, "c12").agg(
        F.min("target").alias("target")
    )
    return best_matches.selectExpr(
        *DECADE_PAIR_KEY,
        "c12",
        "target.w1 AS target_w1",
        "target.w2 AS target_w2",
        "-target.negated_count AS target_c12",
    )


def group_case_variants(counts: DataFrame, collocations: DataFrame) -> DataFrame:
    """Group the spellings of a collocation that differ only in case, and pick the most frequent one."""
    spellings = counts.filter("c12 > 0").selectExpr(
        *DECADE_PAIR_KEY, "c12", "false AS is_mark"
    )
    # Union in a zero-count marker row for each selected spelling to avoid a join.
    marker_rows = collocations.selectExpr(*DECADE_PAIR_KEY, "0L", "true")
    groups = (
        spellings.union(marker_rows)
        .withColumn("spelling", concat_ws(" ", *PAIR_KEY))
        .groupBy("decade", *(fold_case(column).alias(column) for column in PAIR_KEY))
        .agg(
            expr("count_if(NOT is_mark) AS n_spellings"),
            expr("count_if(is_mark) AS n_selected"),
            F.sum("c12").alias("c12"),
            expr("min(struct(-c12 AS negated_count, spelling)) AS usual"),
        )
    )
    return groups.filter("n_spellings >= 2 AND n_selected >= 1").selectExpr(
        "* EXCEPT (usual)",
        "usual.spelling AS usual_spelling",
        "-usual.negated_count / c12 AS usual_share",
    )
