"""The operators applied to a folder of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm import compression_bands, decontamination, importance_resampling, line_runs, merge_dropout, near_duplicates, repeated_bytes
from storeledger.llm import shard_tree, similar_sets, token_records, vector_clusters, web_archive, word_language
from storeledger.session import new_work_dir
from storeledger.sources.tables import read_table


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place among 16 shards, and its place once a 17th joins."""
    placed = shard_tree.shard_documents(read_table(spark, tables_dir, "documents"), shard_tree.topology(16), shard_tree.topology(17))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records and report each one from the files."""
    folder = new_work_dir(spark, "token-records")
    manifest = token_records.write_token_records(
        read_table(spark, tables_dir, "documents"), folder, _vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_records.read_token_records(manifest, folder, with_ids=False).drop("ids")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, encoded with merge-dropout."""
    return merge_dropout.encode_documents(read_table(spark, tables_dir, "documents"), _vocabulary("piece_bpe_32k.model"))


def document_compression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, repetition and compression verdict of every document."""
    return compression_bands.compression_quality(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = word_language.train(docs.where(~held_out))
    found = word_language.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_words", "n_switches")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, index them by URL, and read every page back by its URL."""
    pages = read_table(spark, tables_dir, "pages")
    folder = new_work_dir(spark, "web-archive")
    captures = web_archive.write_archives(pages, folder, date="1970-01-01T00:00:00Z")
    index = web_archive.build_index(captures, folder)
    return web_archive.read_records(web_archive.look_up(pages, index), folder, with_payload=False).drop("payload", "url")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the line runs that repeat earlier ones."""
    return line_runs.remove_repeated_runs(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What byte-level deduplication removes from every document, and a digest of the rest."""
    return repeated_bytes.remove_repeated_bytes(read_table(spark, tables_dir, "documents")).drop("rest")


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, and how far it lies from the centroid."""
    return vector_clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter of the documents that is drawn for its likeness to the benchmark texts."""
    drawn = importance_resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that links between similar texts hold together."""
    return similar_sets.similar_groups(read_table(spark, tables_dir, "documents"))
