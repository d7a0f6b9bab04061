"""Prepare training documents: filter by language, drop near copies and benchmark passages, mix sources, tokenise."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.llm import decontamination, language, mixing, ngram_join, token_files
from runwatch.llm.jobs import SOURCE_POWER, tokenizer_file
from runwatch.llm.tables import broadcast_if_small, written

LEAST_SCORE = 0.5


def _with_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` and its texts, both with a key of each row's own in ``row_key`` and ``doc_id``.

    The key is a hash of the row's place in the files that ``docs`` is read from, so it is the
    same however the rows are dealt to tasks.  Other tables are written first.
    """
    place = ("_metadata.file_path", "_metadata.row_index")
    try:
        docs.select(*place).schema
    except AnalysisException:
        docs = written(docs, "docs")
    key = F.xxhash64(*place)
    return docs.select(F.struct(*docs.columns).alias("doc"), key.alias("row_key")), docs.select(key.alias("doc_id"), "text", "lang")


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of ``keyed`` but for those whose key is the doc_id of a row of ``rejected``."""
    rejected = written(rejected.select(F.col("doc_id").alias("row_key")), "rejected")
    return keyed.join(broadcast_if_small(rejected), "row_key", "left_anti").select("doc.*")


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is clearly in one of the languages that ``docs`` is labelled with.

    Null texts and those without a letter go.  Each row is judged by itself, whether or not others have its doc_id.
    """
    keyed, texts = _with_keys(docs)
    found = language.predict(texts, language.fit(texts))
    return _without(keyed, found.filter((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < LEAST_SCORE)))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies; those without words all stay.

    Rows that share a doc_id but not their text are different documents.
    """
    keyed, texts = _with_keys(docs)
    return _without(keyed, ngram_join.similar_documents(texts, size=5, percent=80).filter("component_id != doc_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no ten consecutive words with a benchmark item; null texts stay."""
    keyed, texts = _with_keys(docs)
    found = decontamination.find_benchmark_words(texts, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
    return _without(keyed, found.filter("contaminated"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or dropped so that sources weigh by the square root of their size, in random order.

    Rows are drawn by their doc_id and text, so only exact copies share a draw; null texts weigh nothing.
    """
    return mixing.mix_sources(docs, mixing.tempered_weights(docs, SOURCE_POWER))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files in the order of the mix, read back document by document; a null text is its end id alone."""
    return token_files.tokenise(docs, tokenizer_file(), sort=False)


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_each),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
