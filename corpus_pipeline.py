"""A training corpus from raw documents: known language, no repeated line runs, no
near-duplicates, no benchmark items, and token ids in the end.

Each stage is a function of (spark, docs, tables_dir). Its result is written as
Parquet and read again by the next stage, so a lost executor never costs more than
the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm import decontamination, line_runs, merge_dropout, near_duplicates, word_language
from storeledger.session import cut_lineage, new_work_dir
from storeledger.sources.tables import read_table

#: Stands for a null id where rows are matched.
NULL_ID = -(1 << 63)


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and all other columns in one, so that no name clashes with
    those of an operator."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("other_columns"))


def unpacked(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` again; ``n_chars``, if there is one, counts the text anew."""
    column = {"n_chars": F.length("text").cast(like.schema["n_chars"].dataType)} if "n_chars" in like.columns else {}
    return docs.select(*[column[c].alias(c) if c in column else F.col(c) if c in ("doc_id", "text") else F.col("other_columns")[c].alias(c)
                         for c in like.columns])


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised; the model learns from their labels.

    A null text, or one without letters, has no language and goes. Null and repeated
    ids don't matter. Without any label no language is known, and all rows go.
    """
    return word_language.with_known_language(docs, word_language.train(docs))


def unique_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the line runs that repeat earlier ones. A document of which
    nothing is left goes.

    Null and empty texts stay. Rows with the same id and text are treated alike.
    """
    left = line_runs.remove_repeated_runs(packed(docs))
    return unpacked(left.where((F.size("removed_runs") == 0) | (F.trim("text") != "")), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group; texts link from a similarity of 0.8.

    The one with the smallest id stays, and a null id comes last. Rows with the same id
    and text are one document. Texts without words are alike with no other and stay.
    """
    key, place = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash")), ["doc_key", "text_hash"]
    groups = near_duplicates.near_duplicate_groups(docs, near_duplicates.Search(percent=80)).where("group_id is not null")
    groups = cut_lineage(groups.select("group_id", F.coalesce("doc_id", F.lit(NULL_ID)).alias("doc_key"), "text_hash", key.alias("place")).distinct())
    first = groups.groupBy("group_id").agg(F.min("place").alias("first"))
    others = cut_lineage(groups.join(first, "group_id").where("place != first").select(*place))
    keyed = packed(docs).withColumns({"doc_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)), "text_hash": F.xxhash64("text")})
    return unpacked(keyed.join(others, place, "left_anti").dropDuplicates(place), docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Null and empty texts hold none and stay."""
    return unpacked(decontamination.remove_contaminated(packed(docs), read_table(spark, tables_dir, "benchmark")), docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, encoded with merge-dropout. A null or empty text has
    none; every row stays."""
    return merge_dropout.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("known language", known_language),
    ("unique lines", unique_lines),
    ("near duplicates", one_of_each),
    ("decontamination", no_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
