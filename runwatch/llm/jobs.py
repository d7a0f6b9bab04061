"""Corpus jobs over a folder of tables, each a function of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.llm import decontamination, language, mixing, ngram_join, pages, personal, placement, quality, secrets, token_files, vector_codes
from runwatch.llm.spans import digest

SHARDS = [f"shard-{i:03d}" for i in range(256)]
SOURCE_POWER = 0.5


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, with copied examples told from live-looking ones."""
    return secrets.find_secrets(_table(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that benchmark items also have, ten in a row."""
    return decontamination.find_benchmark_words(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter."""
    docs = _table(spark, root, "documents")
    model = language.fit(docs.filter(~language.held_out(F.col("doc_id"))))
    return language.predict(docs, model).select(
        "doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it is fit for training."""
    return quality.assess(_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, disguised identifiers included."""
    return personal.find_personal_data(_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents in order of doc_id, read back document by document."""
    return token_files.tokenise(_table(spark, root, "documents"), tokenizer_file())


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy groups of all documents: three-word shingles, similarity 0.9 or more."""
    return ngram_join.similar_documents(_table(spark, root, "documents"), size=3, percent=90)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document written to its shard, and the shard of each."""
    return placement.place(_table(spark, root, "documents"), SHARDS)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract(_table(spark, root, "pages"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents repeated so that large sources weigh less: by the square root of their size."""
    docs = _table(spark, root, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs, SOURCE_POWER))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte code of every embedding, its error, and a digest of the codebooks."""
    codes, codebooks = vector_codes.encode(_table(spark, root, "embeddings"))
    return vector_codes.with_label_errors(codes).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(",".join(map(str, codebooks.ravel().tolist())))).alias("codebooks_sha256"))
