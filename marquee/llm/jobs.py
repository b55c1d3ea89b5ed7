"""Corpus jobs over a folder of tables: ``documents.parquet``, ``benchmark.parquet``.

Each job applies one operator with production parameters to the whole
documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import find_contamination
from marquee.llm.jaccard_join import group_by_shared_shingles
from marquee.llm.language_id import fit_language_model, held_out, predict_language
from marquee.llm.license_scan import find_licenses
from marquee.llm.line_dedup import drop_repeated_lines
from marquee.llm.quality_rules import judge_quality
from marquee.llm.secret_scan import BASE_RULES, find_secrets, span_list
from marquee.llm.simhash import group_near_duplicates
from marquee.llm.source_mix import mix_sources
from marquee.llm.substring_dedup import drop_repeated_passages
from marquee.llm.token_counts import count_tokens
from marquee.sources.feed import read_named

#: Weights that the sources get in order of their names, over and over.
SOURCE_WEIGHTS = [3, 1, 2]
CORPUS_SHARE = 1.5
MOST_COPIES = 2.0


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return group_near_duplicates(read_named(spark, tables_dir, "documents"), shingle=4, max_bits=4)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that carry a licence text or notice, with the licences found."""
    return find_licenses(read_named(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark, with the items found."""
    return find_contamination(read_named(spark, tables_dir, "documents"), read_named(spark, tables_dir, "benchmark"))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, adding up to the document's tokens."""
    return count_tokens(read_named(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter."""
    docs = read_named(spark, tables_dir, "documents")
    out = held_out(F.col("doc_id"))
    model = fit_language_model(docs.where(~out))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    mix = mix_sources(read_named(spark, tables_dir, "documents"), SOURCE_WEIGHTS, CORPUS_SHARE, MOST_COPIES)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "chance", "source")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    judged = judge_quality(read_named(spark, tables_dir, "documents"), lang_col="lang")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "broken_rules")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that repeat a passage from before, and a digest of the rest."""
    return drop_repeated_passages(read_named(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat a passage of three lines from before."""
    return drop_repeated_lines(read_named(spark, tables_dir, "documents").select("doc_id", "text"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of credentials in every document, with counts and a digest of the basic kinds."""
    found = find_secrets(read_named(spark, tables_dir, "documents"))
    basic = [r.name for r in BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(basic))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in basic],
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shingles and group of every document, linked where four shingles in five are shared."""
    return group_by_shared_shingles(read_named(spark, tables_dir, "documents"))
