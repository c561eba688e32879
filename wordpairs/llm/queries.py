"""Queries that run each operator on its full input table, read from a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
)

from wordpairs.llm.bottom_k import ShingleSimilarity
from wordpairs.llm.byte_bpe import encode_and_decode, read_ranks
from wordpairs.llm.decontamination import (
    to_completion_items,
    contamination_report,
    find_leaks,
)
from wordpairs.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filters,
    flag_standard_failures,
    with_label_flags,
)
from wordpairs.llm.mirrors import article_digest, flag_mirrors
from wordpairs.llm.near_dedup import cluster_near_duplicates
from wordpairs.llm.packing import tokenize_into_pieces, pack_pieces
from wordpairs.llm.phrases import frequent_phrases, score_phrases, top_phrases
from wordpairs.llm.ppm import ppm_scores
from wordpairs.llm.quality import fit_quality_rules, judge_quality
from wordpairs.llm.substring_dedup import remove_repeated_passages
from wordpairs.llm.token_counts import count_tokens
from wordpairs.llm.token_files import read_token_files, write_token_files
from wordpairs.llm.tokenizing import resolve_tokenizer_path
from wordpairs.llm.toxicity import fit_toxicity, score_toxicity
from wordpairs.llm.unigram import unigram_scores
from wordpairs.llm.url_filter import classify_urls
from wordpairs.llm.words import extract_words
from wordpairs.sources.filesystem import exists
from wordpairs.sources.scratch import scratch_path
from wordpairs.sources.tables import Tables

SEQUENCE_TOKENS = 1024
END_ID = 2
CASED_TOKENIZER = "byte_bpe_50k.json"
FOLDED_TOKENIZER = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"

URL_RULES_SQL = """
SELECT * FROM (VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
) AS rules (host, path, verdict)
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("documents")


def _is_held_out(n_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to the first of `n_folds` folds. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a PPM model and a word-unigram baseline, both trained on 90% of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(10)
    unigram = unigram_scores(docs, ~held_out)
    ppm = ppm_scores(docs, ~held_out).dropDuplicates(["key"])
    scores = unigram.join(ppm, "key").withColumn("doc_id", col("key.doc_id"))
    return scores.select(
        "doc_id", held_out.alias("held_out"), *unigram.columns[1:], *ppm.columns[1:]
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and a digest of its remaining words."""
    remaining_words = concat_ws(" ", extract_words(coalesce("text", lit(""))))
    deduped = remove_repeated_passages(_read_documents(spark, data_dir), window=35)
    return deduped.select(
        "original.doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks benchmark items with their answers, and which it fully or partly contains."""
    docs = _read_documents(spark, data_dir)
    items = to_completion_items(Tables(spark, data_dir).read("benchmark"))
    return contamination_report(docs, find_leaks(docs, items))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(CASED_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write range-coded token files and read back each document's location, length and checksum."""
    output_path = scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        output_path,
        resolve_tokenizer_path(FOLDED_TOKENIZER),
        END_ID,
    )
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their three-word shingle sets, with a threshold of 0.85."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), ShingleSimilarity(shingle_words=3, percent=85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 80% of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(5)
    model = fit_toxicity(docs, Tables(spark, data_dir).read("labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "language"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences and return each piece's sequence, offset and token id checksum."""
    pieces = tokenize_into_pieces(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(CASED_TOKENIZER),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by its matching rule, falling back to its aliases, and flag mirrors.

    Aliases come from the links that the pages declare, and from the `redirects` table if it exists.
    """
    tables = Tables(spark, data_dir)
    digest = article_digest(col("html")).alias("article")
    redirects = (
        tables.read("redirects") if exists(spark, tables.path("redirects")) else None
    )
    return flag_mirrors(
        classify_urls(
            tables.read("pages"), spark.sql(URL_RULES_SQL), redirects, [digest]
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base checks and the rules learned from the labels."""
    docs = _read_documents(spark, data_dir)
    verdicts = judge_quality(
        docs, fit_quality_rules(docs, Tables(spark, data_dir).read("labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    return encode_and_decode(
        _read_documents(spark, data_dir), read_ranks(resolve_tokenizer_path(RANK_FILE))
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five filters removes per language and filter order, including good and toxic text counts."""
    failures = with_label_flags(
        flag_standard_failures(_read_documents(spark, data_dir)),
        Tables(spark, data_dir).read("labels"),
    )
    return audit_filters(
        failures,
        STANDARD_FILTERS,
        {"good_lost": col("good"), "toxic_lost": col("toxic")},
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words, among those occurring at least 100 times."""
    ranked = top_phrases(
        score_phrases(frequent_phrases(_read_documents(spark, data_dir)))
    )
    return ranked.selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "head_count AS l",
        "tail_count AS r",
        "n",
        "score",
    )
