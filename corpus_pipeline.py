"""From raw documents to a training mix.

Five stages follow one another; each works on all that the one before has kept
and leaves its result as a Parquet table in shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import find_contamination
from marquee.llm.jobs import CORPUS_SHARE, MOST_COPIES, SOURCE_WEIGHTS
from marquee.llm.language_id import UNKNOWN, fit_language_model, predict_language
from marquee.llm.line_dedup import drop_repeated_lines
from marquee.llm.row_keys import row_key
from marquee.llm.simhash import group_near_duplicates
from marquee.llm.source_mix import mix_sources
from marquee.sources.feed import read_named
from marquee.sources.storage import new_run_id, shared_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing language labels.

    If no document is labelled there is nothing to learn from: only texts
    without a letter go, and the labels stay null.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs.select(*COLUMNS).where(F.col("text").rlike(r"\p{L}"))
    found = predict_language(docs.select(*COLUMNS), model)
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_repeated_line_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages of lines; documents with nothing else in them go."""
    cut = drop_repeated_lines(docs.select(*COLUMNS))
    some = (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.where(some).withColumn("n_chars", n_chars.cast("long")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of every near-duplicate group, once; documents without an id come last."""
    keyed = docs.select(*COLUMNS, F.struct(F.col("doc_id").isNull().alias("no_id"), row_key().alias("row")).alias("key"))
    groups = group_near_duplicates(keyed, shingle=4, max_bits=4, id_col="key")
    first = groups.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    keyed = docs.select(*COLUMNS, row_key().alias("key"))
    leaks = find_contamination(keyed, read_named(spark, sf_dir, "benchmark"), id_col="key")
    return keyed.join(leaks.select("key").distinct(), "key", "left_anti").select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, each with its ``copies``, its ``size`` in words and the words ``taken`` in all copies."""
    keyed = docs.select(*COLUMNS, F.struct(row_key().alias("row"), "source").alias("key"))
    mix = mix_sources(keyed, SOURCE_WEIGHTS, CORPUS_SHARE, MOST_COPIES, id_col="key").where("copies > 0")
    # Exact copies share their draw, so any one of their rows will do.
    counts = mix.select("key", "copies", "size", "taken").dropDuplicates(["key"])
    return keyed.join(counts, "key").select(*COLUMNS, "copies", "size", "taken")


STAGES = [
    ("language", identify_language),
    ("line_dedup", drop_repeated_line_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each run writes to a folder of its own."""
    docs, root = read_named(spark, sf_dir, "documents"), f"{shared_root(spark)}/corpus/{new_run_id()}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
