"""Quality rules for documents: fixed limits, then boosted trees over text statistics.

The statistics of every whole text are written once.  Trees with monotonic
constraints (more repetition or more symbols never raise a score) are fitted on
a bounded sample of labelled documents and score all rows of that table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordscale.llm import arrays, boosting

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SAMPLE_ROWS = 20_000
KEEP_SCORE = 0.5

#: Name, and whether the score may only rise (+1) or only fall (-1) with it.
FEATURES = {
    "words_log": 0,
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "dup_lines_per_line": -1,
    "repeat_share": -1,
    "upper_share": -1,
    "digit_share": 0,
    "punctuation_per_word": 0,
    "words_per_line": 0,
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_LINE = np.arange(256) != 0x0A


def _class(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


_UPPER = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: Of each byte value, whether it counts as: start of a character in a word, symbol,
#: capital, letter, digit, punctuation.
_CLASSES = np.stack(
    [
        arrays.NOT_SPACE & ((np.arange(256) & 0xC0) != 0x80),
        _class("#*$%&|<>"),
        _UPPER,
        _UPPER | _class("abcdefghijklmnopqrstuvwxyz"),
        _class("0123456789"),
        _class("!\"'(),-./:;?@[]_{}"),
    ],
    axis=1,
).astype(np.int64)


def _own(owner: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one owner."""
    return arrays.mix(h + arrays.mix(owner.astype(np.uint64)))


def _repeated(owner: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Which hashes occur at least twice with the same owner."""
    keys = _own(owner, h)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts and features of each text (nulls count as empty)."""
    words = arrays.find_words(texts, arrays.NOT_SPACE)
    n, count = len(texts), words.counts
    by_byte = np.stack([np.bincount(words.raw[a:b], minlength=256) for a, b in zip(words.text_at, words.text_at[1:])])
    chars, symbols, uppers, letters, digits, punctuation = (by_byte @ _CLASSES).T

    text = np.repeat(np.arange(n), count)
    starts = arrays.ranges(words.first[:-1], np.maximum(count - REPEAT_WINDOW + 1, 0))
    windows = arrays.ngrams(words.hashes(lower=False), REPEAT_WINDOW)[starts]
    again = starts[_repeated(text[starts], windows)]
    covered = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + REPEAT_WINDOW, -1)
    repeated = np.bincount(text[np.cumsum(covered[:-1]) > 0], minlength=n)

    lines = arrays.find_words(texts, _LINE)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    owner = np.repeat(np.arange(n), lines.counts)[filled]
    n_lines = np.bincount(owner, minlength=n)
    _, one = np.unique(_own(owner, lines.hashes(lower=False)[filled]), return_index=True)
    dup_lines = n_lines - np.bincount(owner[one], minlength=n)

    some, letters = np.maximum(count, 1), np.maximum(letters, 1)
    return {
        "n_words": count,
        "word_chars": chars,
        "n_symbols": symbols,
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeated,
        "words_log": np.log1p(count),
        "chars_per_word": chars / some,
        "symbols_per_word": symbols / some,
        "dup_lines_per_line": dup_lines / np.maximum(n_lines, 1),
        "repeat_share": repeated / some,
        "upper_share": uppers / letters,
        "digit_share": digits / np.maximum(chars, 1),
        "punctuation_per_word": punctuation / some,
        "words_per_line": count / np.maximum(n_lines, 1),
    }


def document_statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the counts as long and the features as double."""
    id_type = documents.schema[id_col].dataType.simpleString()
    schema = ", ".join(
        [f"{id_col} {id_type}", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in FEATURES)]
    )

    def work(part: pa.RecordBatch) -> dict:
        stats = text_statistics(part.column("text"))
        return {id_col: part.column(id_col)} | {
            c: v.astype(np.int64 if c in COUNTS else np.float64) for c, v in stats.items()
        }

    return arrays.map_slices(documents.select(F.col(id_col), F.col(text_col).alias("text")), work, schema)


def fit_quality_trees(statistics: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> boosting.Trees:
    """Trees fitted on the statistics of at most ``sample_rows`` labelled documents.

    ``labels`` has doc_id and quality (0 or 1); rows with a null are left out.
    The sample is the labelled rows with the smallest hashes of their ids.
    """
    labelled = labels.select("doc_id", F.col("quality").cast("double").alias("_quality")).dropna()
    sample = (
        statistics.join(labelled, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_quality")
        .limit(sample_rows)
        .select(*FEATURES, "_quality")
        .toPandas()
    )
    x = sample[list(FEATURES)].to_numpy(dtype=float)
    return boosting.fit(x, sample["_quality"].to_numpy(dtype=float), list(FEATURES.values()))


def judge_documents(statistics: DataFrame, model: boosting.Trees, keep_score: float = KEEP_SCORE) -> DataFrame:
    """Per document its counts, ``base_failed``, the trees' ``score`` and ``kept``.

    A text of fewer than 20 words, or with more than 30 % of its words in
    repeated passages, fails whatever the trees say; so empty and null texts fail.
    """

    def run(batches):
        for batch in batches:
            x = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in FEATURES], axis=1)
            keep = [batch.column(c) for c in ("doc_id", *COUNTS)]
            yield pa.RecordBatch.from_arrays([*keep, pa.array(model.score(x))], ["doc_id", *COUNTS, "score"])

    id_type = statistics.schema["doc_id"].dataType.simpleString()
    scored = statistics.select("doc_id", *COUNTS, *FEATURES).mapInArrow(
        run, ", ".join([f"doc_id {id_type}", *(f"{c} long" for c in COUNTS), "score double"])
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= keep_score)
    )
