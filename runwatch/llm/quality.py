"""Quality rules: exact text statistics, and the distance of a text's histograms from its language's."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.llm.tables import map_arrow, written
from runwatch.llm.words import Chunk, Words, chunks, cut, is_space, lowered, mix, span_hashes, words

# Frequent function words of some languages; those of others are taken from the corpus.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it as was with be by on not he this are or his from at",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au avec",
}
FREQUENT_WORDS = 20
# A language with fewer texts has no reference of its own, nor has a text without a language.
LEAST_TEXTS = 5
# From this share of characters beyond ASCII on, a text without a reference may be in any script and is not judged by its characters.
OTHER_SCRIPT = 0.3
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.32
MAX_WORD_DISTANCE = 0.6

_WORDS = sorted({w for own in COMMON_WORDS.values() for w in own.split()})
# Lower and upper case, digits, white space, sentence marks, the symbols above, other ASCII, and all beyond ASCII.
_CLASSES = 8


def _class_table() -> np.ndarray:
    table = np.full(128, 6, np.int64)
    for i, members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\v\f\r", ".,;:!?'\"()-", SYMBOLS)):
        table[[ord(c) for c in members]] = i
    return table


_CLASS_OF = _class_table()


def _repeated_words(found: Words, hashes: np.ndarray, rows: int) -> np.ndarray:
    """Words of each row that lie in a window of words which the row has twice or more."""
    n = np.diff(found.first)
    row = np.repeat(np.arange(rows), n)
    starts = np.flatnonzero(np.arange(len(row)) + REPEAT_WINDOW <= found.first[1:][row]) if len(row) else np.zeros(0, np.int64)
    window = mix(row[starts].astype(np.uint64) + np.uint64(1))
    for i in range(REPEAT_WINDOW):
        window = window * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + i]
    order = np.argsort(window)
    equal = window[order][1:] == window[order][:-1]
    again = np.zeros(len(starts), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    step = np.zeros(len(row) + 1, np.int64)
    np.add.at(step, starts[again], 1)
    np.add.at(step, starts[again] + REPEAT_WINDOW, -1)
    return np.bincount(row[np.cumsum(step[:-1]) > 0], minlength=rows)


def _repeated_lines(chunk: Chunk, hashes) -> np.ndarray:
    """Lines of each row that hold a word and equal an earlier line."""
    start, end, first = cut(chunk.chars != 10, chunk.offsets)
    marks = np.concatenate(([0], np.cumsum(~is_space(chunk.chars))))
    filled = marks[end] > marks[start]
    row = np.repeat(np.arange(chunk.rows), np.diff(first))[filled]
    _, once = np.unique(mix(row.astype(np.uint64)) + hashes(start[filled], end[filled]), return_index=True)
    return np.bincount(row, minlength=chunk.rows) - np.bincount(row[once], minlength=chunk.rows)


def _histogram(row: np.ndarray, kind: np.ndarray, rows: int, kinds: int) -> np.ndarray:
    return np.bincount(row * kinds + kind, minlength=rows * kinds).reshape(rows, kinds)


def _word_keys() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the common words in order, and the word of each."""
    column = next(chunks(pa.array(_WORDS)))
    hashes = words(column).hash
    order = np.argsort(hashes)
    return hashes[order], order


def _lists(table: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]), pa.array(table.ravel().astype(np.int64)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word, given by its hash, occurs in the texts of each language."""
    for batch in batches:
        for chunk in chunks(batch["text"]):
            found = words(chunk)
            langs = np.array(batch["lang"].slice(chunk.row, chunk.rows).to_pylist(), object)
            row = np.repeat(np.arange(chunk.rows), np.diff(found.first))
            for lang in set(langs):
                word, n = np.unique(found.hash[(langs == lang)[row]], return_counts=True)
                yield pa.record_batch({"lang": pa.array([lang] * len(word), pa.string()), "word": word.view(np.int64), "n": n.astype(np.int64)})


def frequent_words(docs: DataFrame) -> dict[str, np.ndarray]:
    """Sorted hashes of the most frequent words of each language of ``docs`` that has enough texts and no list above."""
    langs = docs.filter(~F.col("lang").isin(*COMMON_WORDS)).groupBy("lang").count().filter(F.col("count") >= LEAST_TEXTS)
    found = {r["lang"]: [] for r in langs.collect()}  # a row for each language
    if not found:
        return {}
    counts = map_arrow(docs.filter(F.col("lang").isin(*found)).select("text", "lang"), _count_words, "lang string, word long, n long")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    counts = counts.groupBy("lang", "word").agg(F.sum("n").alias("n")).withColumn("place", place).filter(F.col("place") <= FREQUENT_WORDS)
    for r in counts.collect():
        found[r["lang"]].append(r["word"])
    return {lang: np.sort(np.array(own, np.int64).view(np.uint64)) for lang, own in found.items()}


def _measure(batches: Iterator[pa.RecordBatch], frequent: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    keys, word = _word_keys()
    rest = len(keys) + FREQUENT_WORDS
    for batch in batches:
        for chunk in chunks(batch["text"]):
            rows, chars = chunk.rows, chunk.chars
            found = words(chunk)
            exact = span_hashes(chars)
            row = np.repeat(np.arange(rows), np.diff(chunk.offsets))
            classes = _histogram(row, np.where(chars < 128, _CLASS_OF[np.minimum(chars, 127)], 7), rows, _CLASSES)
            at = np.minimum(np.searchsorted(keys, found.hash), len(keys) - 1)
            common = np.where(keys[at] == found.hash, word[at], rest)
            in_row = np.repeat(np.arange(rows), np.diff(found.first))
            langs = np.array(batch["lang"].slice(chunk.row, rows).to_pylist() if frequent else [], object)
            for lang in frequent.keys() & set(langs):
                own = frequent[lang]
                mine = np.flatnonzero((langs == lang)[in_row] & (common == rest) & np.isin(found.hash, own))
                common[mine] = len(keys) + np.searchsorted(own, found.hash[mine])
            yield pa.record_batch({
                "doc_id": batch["doc_id"].slice(chunk.row, rows), "lang": batch["lang"].slice(chunk.row, rows),
                "n_words": np.diff(found.first).astype(np.int64),
                "word_chars": np.bincount(in_row, weights=found.end - found.start, minlength=rows).astype(np.int64),
                "n_symbols": classes[:, 5].astype(np.int64), "n_dup_lines": _repeated_lines(chunk, exact).astype(np.int64),
                "n_repeat_words": _repeated_words(found, exact(found.start, found.end), rows).astype(np.int64),
                "classes": _lists(classes), "common": _lists(_histogram(in_row, common, rows, rest + 1))})


def _totals(batches: Iterator[pa.RecordBatch], known: set[str]) -> Iterator[pa.RecordBatch]:
    """Histogram sums of each language that has a reference, for each batch."""
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        table = np.hstack([_matrix(batch[c]) for c in ("classes", "common")])
        for lang in known & set(langs):
            yield pa.record_batch({"lang": [lang], "sums": _lists(table[langs == lang].sum(axis=0, keepdims=True))})


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def divergence(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row's distribution from a reference; 0 for empty rows."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.broadcast_to(reference / max(reference.sum(), 1), p.shape)
    middle = (p + q) / 2

    def part(x: np.ndarray) -> np.ndarray:
        return (x * np.log2(np.divide(x, middle, out=np.ones_like(middle), where=x > 0))).sum(axis=1)

    return np.where(counts.sum(axis=1) > 0, np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1)), 0)


def _judge(references: dict[str, np.ndarray], min_words: int, max_class: float, max_word: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array([x if x in references else None for x in batch["lang"].to_pylist()], object)
            classes, common = _matrix(batch["classes"]), _matrix(batch["common"])
            class_distance, word_distance = np.zeros(len(langs)), np.zeros(len(langs))
            strange = np.array([x is None for x in langs], bool) & (classes[:, 7] < OTHER_SCRIPT * classes.sum(axis=1))
            if references and strange.any():
                class_distance[strange] = np.min([divergence(classes[strange], r[:_CLASSES]) for r in references.values()], axis=0)
            for lang in references.keys() & set(langs):
                own = langs == lang
                class_distance[own] = divergence(classes[own], references[lang][:_CLASSES])
                word_distance[own] = divergence(common[own], references[lang][_CLASSES:])
            n, again = batch["n_words"].to_numpy(), batch["n_repeat_words"].to_numpy()
            failed = (n < 10) | (100 * again > 20 * n)
            far = (n >= min_words) & ((class_distance > max_class) | (word_distance > max_word))
            kept = [c for c in batch.schema.names if c not in ("lang", "classes", "common")]
            yield pa.record_batch([*(batch[c] for c in kept), *map(pa.array, (failed, ~failed & ~far, class_distance, word_distance))],
                                  names=[*kept, "base_failed", "kept", "class_distance", "word_distance"])

    return run


_MEASURES = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def assess(docs: DataFrame, min_words: int = MIN_WORDS, max_class: float = MAX_CLASS_DISTANCE, max_word: float = MAX_WORD_DISTANCE) -> DataFrame:
    """Statistics and a verdict for each text of (doc_id, text, lang).

    A text fails outright with fewer than 10 words, or with more than a fifth
    of them in repeated five-word windows.  A text of ``min_words`` or more
    is also dropped if its character classes or its common words are
    distributed too unlike all texts of its language.  If the language is null or
    has fewer than LEAST_TEXTS texts, its words aren't judged, and its characters
    only if they are mostly ASCII, by the language that they are most like.  Null texts
    have no words.  Returns the statistics, base_failed, kept and both distances.
    """
    frequent = frequent_words(docs)
    known = {*COMMON_WORDS, *frequent}
    measured = written(
        map_arrow(docs.select("doc_id", "text", "lang"), partial(_measure, frequent=frequent),
                  _MEASURES.replace("doc_id long", "doc_id long, lang string") + ", classes array<long>, common array<long>"), "measured")
    sums = map_arrow(measured.select("lang", "classes", "common"), partial(_totals, known=known), "lang string, sums array<long>")
    sums = sums.select("lang", F.posexplode("sums").alias("at", "n")).groupBy("lang", "at").agg(F.sum("n").alias("n"))
    references: dict[str, np.ndarray] = {}
    for r in sums.collect():  # a row for each histogram bin of each language
        references.setdefault(r["lang"], np.zeros(_CLASSES + len(_WORDS) + FREQUENT_WORDS + 1))[r["at"]] = r["n"]
    return map_arrow(measured, _judge(references, min_words, max_class, max_word),
                     _MEASURES + ", base_failed boolean, kept boolean, class_distance double, word_distance double")
