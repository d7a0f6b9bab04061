"""Find benchmark passages in training documents, with column functions only.

A document word is hit if it lies in ten consecutive words that a benchmark
item also has.  Ten words that start anywhere hold a whole block of five at
every sixth word, so documents are screened by these blocks alone against a
broadcast set of the benchmark's five-word runs.  Only the documents that
share one are then compared window by window, on the words themselves.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.llm.tables import broadcast_if_small, join_frequent, written

WINDOW = 10
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_list(text: Column) -> Column:
    """Lower-case words: runs of letters and digits, and of all beyond ASCII. Null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def _runs(words: Column, length: int, step: int, make) -> Column:
    """``make(start, run)`` for runs of ``length`` words that start at every ``step``-th word."""
    last = F.floor((F.size(words) - length) / step).cast("int")
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: make(i * step, F.slice(words, i * step + 1, length)))


def _block(window: int) -> tuple[int, int]:
    """Length and step of blocks of which any ``window`` words hold a whole one."""
    length = (window + 1) // 2
    return length, window - length + 1


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    Takes (doc_id, text) and (item_id, text); an item of fewer than
    ``window`` words is one window, one without words none.  Returns per row
    of ``docs``: doc_id, n_words, n_hit, n_items (items whose windows occur),
    items_sha256 (of their ids, sorted as text and joined by commas) and
    contaminated.  Items without an item_id hit words but aren't counted.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    items = written(
        benchmark.select("item_id", word_list(F.col("text")).alias("words")).filter(F.size("words") > 0)
        .withColumn("window", F.least(F.size("words"), F.lit(window))), "items")
    lengths = sorted(r[0] for r in items.select("window").distinct().collect())  # window numbers at most

    blocks = [F.array().cast("array<bigint>")]
    item_blocks = [F.array().cast("array<bigint>")]
    for length in lengths:
        size, step = _block(length)
        blocks.append(_runs(F.col("words"), size, step, lambda _, run: F.xxhash64(run)))
        item_blocks.append(F.when(F.col("window") == length, _runs(F.col("words"), size, 1, lambda _, run: F.xxhash64(run)))
                           .otherwise(F.array().cast("array<bigint>")))
    screened = written(
        docs.withColumn("words", word_list(F.col("text")))
        .select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), F.concat(*blocks).alias("blocks")), "screened")
    known = written(items.select(F.explode(F.concat(*item_blocks)).alias("block")).distinct(), "blocks")
    suspects = written(
        screened.select("text_key", F.explode("blocks").alias("block")).join(broadcast_if_small(known), "block", "left_semi")
        .select("text_key").distinct(), "suspects")

    of_length = lambda length, words: F.array_join(words, " ")
    item_windows = F.concat(F.array().cast("array<string>"), *(
        F.when(F.col("window") == length, _runs(F.col("words"), length, 1, of_length)).otherwise(F.array().cast("array<string>"))
        for length in lengths))
    wanted = written(
        items.select("item_id", "window", F.explode(item_windows).alias("run"))
        .groupBy("run", "window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")), "windows")
    windows = F.concat(F.array().cast("array<struct<start:int,run:string>>"), *(
        _runs(F.col("words"), length, 1, lambda i, run: F.struct(i.alias("start"), F.array_join(run, " ").alias("run")))
        for length in lengths))
    hits = (
        docs.join(broadcast_if_small(suspects), "text_key", "left_semi").dropDuplicates(["text_key"])
        .withColumn("words", word_list(F.col("text"))).select("text_key", F.explode(windows).alias("at"))
        .select("text_key", "at.start", "at.run").join(broadcast_if_small(wanted), "run")
        .groupBy("text_key").agg(
            F.size(F.array_distinct(F.flatten(F.collect_list(F.sequence(F.col("start"), F.col("start") + F.col("window") - 1)))))
            .cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    # Copies of one text share its row, and may be most of the documents.
    found = join_frequent(screened.select("doc_id", "text_key", "n_words"), written(hits, "hits"), "text_key", "left")
    found_items = F.coalesce("items", F.array().cast("array<string>"))
    return found.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.size(found_items).cast("long").alias("n_items"),
        F.sha2(F.array_join(found_items, ","), 256).alias("items_sha256"), (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
