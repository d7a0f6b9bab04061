"""Language identification by known words, backing off to shorter and shorter character runs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.llm.tables import broadcast_if_small, map_arrow, written
from runwatch.llm.words import Chunk, chunks, cut, span_hashes

TEXTS_PER_LANGUAGE = 2_000
ENTRIES = 50_000
SLICES = 256
RUNS = (4, 3, 2, 1)
SMOOTHING = 0.5
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


@dataclass
class _Text:
    """Letters-only words of a chunk, in lower case."""

    rows: int
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: object


def _texts(column: pa.Array) -> Iterator[tuple[int, _Text]]:
    for chunk in chunks(pc.utf8_lower(column)):
        start, end, first = cut(_letters()[chunk.chars], chunk.offsets)
        yield chunk.row, _Text(chunk.rows, start, end, first, span_hashes(chunk.chars))


def _runs(text: _Text, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character runs of a length in the given words, and the word of each."""
    count = np.maximum(text.end[words] - text.start[words] - length + 1, 0)
    word = np.repeat(words, count)
    start = text.start[word] + np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
    return text.hashes(start, start + length), word


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (length 0) and character runs per language, summed within each chunk."""
    for batch in batches:
        langs = batch["lang"].to_pylist()
        for row, text in _texts(batch["text"]):
            names, lang_of = np.unique(np.array(langs[row : row + text.rows], object).astype(str), return_inverse=True)
            row_of = np.repeat(np.arange(text.rows), np.diff(text.first))
            every = np.arange(len(text.start))
            found = [(0, text.hashes(text.start, text.end), every)] + [(n, *_runs(text, every, n)) for n in RUNS]
            for length, hashes, word in found:
                lang = lang_of[row_of[word]]
                for i, name in enumerate(names):
                    keys, n = np.unique(hashes[lang == i], return_counts=True)
                    yield pa.record_batch({"lang": pa.array([str(name)] * len(keys), pa.string()), "length": pa.array([length] * len(keys), pa.int32()),
                                           "key": pa.array(keys.view(np.int64)), "n": pa.array(n.astype(np.int64))})


@dataclass
class LanguageModel:
    """Log share of each language per known word and character run; tables are sorted by hash."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    def look_up(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the scores of those."""
        keys, scores = self.tables[length]
        if not len(keys):
            return np.zeros(len(hashes), bool), np.zeros((0, len(self.languages)), np.float32)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[at] == hashes
        return known, scores[at[known]]


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, entries: int = ENTRIES) -> LanguageModel:
    """Learn word and character-run frequencies from (doc_id, text, lang).

    At most ``texts_per_language`` texts are read per language, chosen by a
    hash of the doc_id, and the ``entries`` most frequent words and runs of each
    length and language are kept, so the model's size is bounded whatever the input and
    no language loses its words to a larger one.
    Rows without a language or text are ignored.
    """
    chosen = labelled.filter("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("place"))
    # First within slices of each language, so that no task ranks all texts of a large one.
    for group in (["lang", F.pmod("place", F.lit(SLICES))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("place", "doc_id"))
        chosen = chosen.withColumn("rank", rank).filter(F.col("rank") <= texts_per_language).drop("rank")
    chosen = chosen.select("doc_id")
    texts = labelled.select("doc_id", "text", "lang").join(broadcast_if_small(written(chosen, "chosen")), "doc_id", "left_semi")
    counts = map_arrow(texts.filter("lang is not null"), _counts, "lang string, length int, key long, n long")
    counts = written(counts.groupBy("length", "key", "lang").agg(F.sum("n").alias("n")), "counts")
    place = F.row_number().over(Window.partitionBy("lang", "length").orderBy(F.desc("n"), "key"))
    frequent = counts.withColumn("place", place).filter(F.col("place") <= entries).select("length", "key").distinct()
    kept = written(counts.join(frequent, ["length", "key"], "left_semi"), "kept")
    totals = {(r["lang"], r["length"]): r["n"] for r in counts.groupBy("lang", "length").agg(F.sum("n").alias("n")).collect()}
    languages = sorted({lang for lang, _ in totals})
    if not languages:
        return LanguageModel([], {})
    tables = {}
    for length in (0, *RUNS):
        best = kept.filter(F.col("length") == length).groupBy("key").agg(
            *(F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).alias(f"n{i}") for i, x in enumerate(languages))).toPandas()
        keys = best["key"].to_numpy(np.int64, copy=True).view(np.uint64)
        n = best[[f"n{i}" for i in range(len(languages))]].to_numpy(np.float64)
        share = np.log(n + SMOOTHING) - np.log([totals.get((x, length), 0) + SMOOTHING * (len(keys) + 1) for x in languages])
        share -= np.logaddexp.reduce(share, axis=1, keepdims=True)
        by = np.argsort(keys)
        tables[length] = keys[by], share[by].astype(np.float32)
    return LanguageModel(languages, tables)


def _score(model: LanguageModel, text: _Text) -> np.ndarray:
    """Sum of the scores of each row's words, per language."""
    words = np.arange(len(text.start))
    scores = np.zeros((len(words), len(model.languages)), np.float32)
    known, found = model.look_up(0, text.hashes(text.start, text.end))
    scores[known] = found
    words = words[~known]
    for length in RUNS:
        if not len(words):
            break
        hashes, word = _runs(text, words, length)
        known, found = model.look_up(length, hashes)
        word = word[known]
        n = np.bincount(word, minlength=len(scores))
        if len(word):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            scores[word[first]] = np.add.reduceat(found, first, axis=0) / n[word[first]][:, None]
        words = words[n[words] == 0]
    sums = np.concatenate((np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0, dtype=np.float64)))
    return sums[text.first[1:]] - sums[text.first[:-1]]


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for row, text in _texts(batch["text"]):
                lettered = np.diff(text.first) > 0
                best, score = np.full(text.rows, len(names) - 1), np.zeros(text.rows)
                if model.languages:
                    sums = _score(model, text)
                    best = np.where(lettered, sums.argmax(axis=1), best)
                    score = np.where(lettered, 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1), 0)
                yield pa.record_batch([*(c.slice(row, text.rows) for c in batch.columns[:-1]), pa.array(names[best], pa.string()), pa.array(score)],
                                      names=[*batch.schema.names[:-1], "lang_pred", "score"])

    return run


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Most likely language of each text and its probability: doc_id, lang_pred, score.

    Each word adds its score per language.  A word that the model doesn't
    know adds the mean of its known runs of four characters, else of three,
    two or one.  A null text or one without letters is ``und`` with score 0,
    as is every text if the model has no languages; of equal scores the first
    language by name wins.
    """
    return map_arrow(docs.select("doc_id", "text"), _predict(model), "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column, fold: int = 2, folds: int = 4) -> Column:
    """Whether a document is kept from training, by the CRC-32 of its doc_id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
