"""Search for benchmark items inside documents, by containment of word shingles.

An item is short and a document may be long, so their similarity as sets is near
zero even when the document holds the whole item. The search therefore asks for
containment. A document's MinHash signature splits the hash space into buckets and
keeps the smallest shingle hash of each. Documents are partitioned by size, and a
larger size gets more buckets in proportion: the chance that a shingle of an item
survives into the signature is then the same for short and long documents. The
number of buckets follows from the smallest item and the accepted miss probability.

An item with a shingle in a document's signature is a candidate. Its containment is
then counted on the full texts, shingle by shingle. All steps are built-in column
functions and joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.session import cut_lineage

WORDS = 5
#: Most rows of a narrow table that is sent to every executor; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Items of fewer words are no leak inside a longer text.
SHORTEST = 3
NULL_ID = -(1 << 63)
DOC = ["doc_key", "text_hash"]


def words(text: Column) -> Column:
    """Lower-case words of letters, marks and digits; none for a null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def shingles(tokens: str, one: Callable[[Column], Column], width: int = WORDS) -> Column:
    """``one`` of every ``width`` words in a row. Fewer words form a single shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - (width - 1), F.lit(1)))
    return F.when(F.size(tokens) > 0, F.transform(starts, lambda i: one(F.slice(tokens, i, width)))).otherwise(F.array())


def text_of(tokens: Column) -> Column:
    return F.concat_ws(" ", tokens)


def signature(hashes: Column, extra_bits: int) -> Column:
    """The smallest hash of each bucket. There are between 1 and 2 times
    ``2 ** extra_bits`` buckets for each shingle."""

    def smallest(ordered: Column) -> Column:
        unused = F.greatest(F.lit(1), F.lit(64 - extra_bits) - F.ceil(F.log2(F.size(ordered) + F.lit(1)))).cast("int")
        # Buckets are hash prefixes, so each one is a stretch of the sorted list.
        return F.filter(ordered, lambda h, i: (i == 0) | (
            F.call_function("shiftrightunsigned", h, unused) != F.call_function("shiftrightunsigned", F.get(ordered, i - 1), unused)))

    # A list of one list: the sorted hashes are computed once and then named.
    return F.get(F.transform(F.array(F.sort_array(hashes)), smallest), F.lit(0))


def buckets_needed(least_shared: int, miss: float) -> int:
    """Bits of extra buckets so that ``least_shared`` shingles are all lost with at
    most the probability ``miss``."""
    for bits in range(24):
        load = 2.0 ** -bits
        if (1 - (1 - math.exp(-load)) / load) ** least_shared <= miss:
            return bits
    return 24


def small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def keyed(docs: DataFrame) -> DataFrame:
    """Add a document key that also works for null and repeated ids."""
    return docs.drop(*DOC).withColumns({"doc_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)), "text_hash": F.xxhash64("text")})


def matches(docs: DataFrame, items: DataFrame, least: float, miss: float) -> DataFrame:
    """The pairs of ``contained_items``, with the document's key."""
    known = (items.select(F.col("item_id").cast("long").alias("item_id"), words(F.col("text")).alias("words"))
             .select("item_id", F.sort_array(F.array_distinct(shingles("words", text_of))).alias("parts"))
             .where(F.size("parts") > 0).groupBy("parts").agg(F.min("item_id").alias("item_id"), F.count("*").alias("n_items")))
    known = cut_lineage(known.select("item_id", "n_items", F.size("parts").alias("n_shingles"), F.xxhash64("parts").alias("item"), F.explode("parts").alias("shingle")))
    width = F.size(F.split("shingle", " "))
    brief = (width >= SHORTEST) & (width < WORDS)
    size = known.agg(F.count("*").alias("rows"), F.min(F.when(~brief, F.col("n_shingles"))).alias("least"),
                     F.collect_set(F.when(brief, width)).alias("widths")).first()
    brief_items, known = known.where(brief), known.where(~brief)
    bits = buckets_needed(math.ceil(least * (size["least"] or 1)), miss)

    texts = keyed(docs.select("doc_id", "text")).withColumn("words", words(F.col("text")))
    signed = texts.select(*DOC, F.explode(signature(shingles("words", F.xxhash64), bits)).alias("hash"))
    wanted = known.select(F.xxhash64(F.split("shingle", " ")).alias("hash"), "item").distinct()
    found = cut_lineage(signed.join(small(wanted, size["rows"]), "hash").select(*DOC, "item").distinct())

    candidates = found.select(*DOC).distinct()
    full = texts.join(small(candidates, found.count()), DOC, "left_semi")
    parts = full.select(*DOC, F.explode(F.array_distinct(shingles("words", text_of))).alias("shingle"))
    shared = parts.join(small(known, size["rows"]), "shingle").distinct().groupBy(*DOC, "item").agg(
        F.count("*").alias("n_shared"), *[F.first(c).alias(c) for c in ("item_id", "n_shingles", "n_items")])
    share = F.col("n_shared") / F.col("n_shingles")
    found = shared.where(share >= least).select(*DOC, "item_id", share.alias("containment"), "n_shared", "n_shingles", "n_items")
    if not size["widths"]:
        return found
    # A brief item is one shingle of its own width, so every run of that many words is compared with it.
    runs = F.array_distinct(F.flatten(F.array(*[shingles("words", text_of, w) for w in sorted(size["widths"])])))
    whole = texts.select(*DOC, F.explode(runs).alias("shingle")).join(small(brief_items, size["rows"]), "shingle").dropDuplicates([*DOC, "item"])
    return found.unionByName(whole.select(*DOC, "item_id", F.lit(1.0).alias("containment"), F.lit(1).cast("long").alias("n_shared"), "n_shingles", "n_items"))


def contained_items(docs: DataFrame, items: DataFrame, least: float = 0.8, miss: float = 1e-6) -> DataFrame:
    """Which ``items`` (``item_id``, ``text``) lie in which ``docs`` (``doc_id``,
    ``text``): those with at least ``least`` of their 5-word shingles in it.

    Returns ``doc_id``, ``item_id``, ``containment``, ``n_shared``, ``n_shingles``
    and ``n_items``. Items with the same shingles are one, under their smallest id;
    ``n_items`` counts them. An item of 3 or 4 words is found wherever these words
    follow each other, one of 1 or 2 words only in a text of the same words. Null and empty texts match nothing. Document rows with the same id
    and text count as one; a null id stays null. Other columns are not read.
    """
    found = matches(docs, items, least, miss)
    return found.select(F.nullif(F.col("doc_key"), F.lit(NULL_ID)).alias("doc_id"), *found.columns[2:])


def remove_contaminated(docs: DataFrame, items: DataFrame, least: float = 0.8, miss: float = 1e-6) -> DataFrame:
    """``docs`` with all their columns, without the rows that hold an item. Columns
    called ``doc_key`` or ``text_hash`` are dropped."""
    found = cut_lineage(matches(docs, items, least, miss).select(*DOC).distinct())
    return keyed(docs).join(small(found, found.count()), DOC, "left_anti").drop(*DOC)
