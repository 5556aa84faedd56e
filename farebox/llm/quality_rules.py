"""Rules that reject low-quality texts, run as a short-circuit cascade.

Each rule is timed on a sample of texts and its rejections are counted there. The
cascade runs the rules in falling order of rejections per second, each only on the
texts that all earlier ones passed. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.sampling import draw
from farebox.llm.words import SPACE, Words, mix, slices

#: Texts on which the order of the rules is chosen.
SAMPLE = 1000
WINDOW = 8
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_FOLLOWS = np.zeros(256, bool)
_FOLLOWS[0x80:0xC0] = True


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two bounds."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def many_symbols(w: Words) -> np.ndarray:
    """More than one of ``#*$%&|<>`` to ten words."""
    return 10 * per_text(_SYMBOL[w.data], w.text_at) > np.diff(w.first)


def mostly_capitals(w: Words) -> np.ndarray:
    """More than half of the letters, of all scripts, are capitals."""
    if (w.data < 0x80).all():
        chars, bounds = w.data, w.text_at
    else:
        chars = np.frombuffer(w.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum(per_text(~_FOLLOWS[w.data], w.text_at))])
    used = np.bincount(chars)
    letter, upper = np.zeros((2, len(used)), bool)
    for code in np.flatnonzero(used).tolist():
        letter[code], upper[code] = chr(code).isalpha(), chr(code).isalpha() and chr(code).isupper()
    return 2 * per_text(upper[chars], bounds) > per_text(letter[chars], bounds)


def many_exclamations(w: Words) -> np.ndarray:
    """More than one exclamation mark to five words."""
    return 5 * per_text(w.data == ord("!"), w.text_at) > np.diff(w.first)


def stuttering(w: Words) -> np.ndarray:
    """More than three of ten words equal the word before them."""
    same = np.zeros(len(w.hashes), bool)
    same[1:] = w.hashes[1:] == w.hashes[:-1]
    same[w.first[:-1][w.first[:-1] < len(same)]] = False
    return 10 * per_text(same, w.first) > 3 * np.diff(w.first)


def odd_word_length(w: Words) -> np.ndarray:
    """Words of fewer than 2 or more than 20 characters on average."""
    n, chars = np.diff(w.first), per_text(~SPACE[w.data] & ~_FOLLOWS[w.data], w.text_at)
    return (chars < 2 * n) | (chars > 20 * n)


RULES: dict[str, Callable[[Words], np.ndarray]] = {
    f.__name__: f for f in (many_symbols, mostly_capitals, many_exclamations, stuttering, odd_word_length)
}


def order_rules(texts: pa.Array, rules: dict[str, Callable] = RULES) -> list[str]:
    """The rules' names, those with most rejections per second on ``texts`` first."""
    if not len(texts):
        return list(rules)
    words, worth = Words(texts, lower=False), {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = int(rule(words).sum())
        worth[name] = rejected / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=lambda name: -worth[name])


def passes(texts: pa.Array, order: list[str], rules: dict[str, Callable] = RULES) -> np.ndarray:
    """Which texts no rule rejects; a rejected text meets no further rule."""
    alive = np.arange(len(texts))
    words = None
    for name in order:
        if not len(alive):
            break
        words = words or Words(texts.take(pa.array(alive)), lower=False)
        rejected = rules[name](words)
        if rejected.any():
            alive, words = alive[~rejected], None
    kept = np.zeros(len(texts), bool)
    kept[alive] = True
    return kept


def repeated_lines(w: Words) -> np.ndarray:
    """Per text the lines with a word that equal an earlier line of the text."""
    n = len(w.data)
    text = np.zeros(n + 1, bool)
    text[w.text_at] = True
    text[1:] |= w.data == 0x0A
    bounds = np.flatnonzero(text)
    ends = bounds[1:] - (w.data[bounds[1:] - 1] == 0x0A)
    starts = bounds[:-1]
    with_word = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    owner = np.searchsorted(w.text_at, starts, "right") - 1
    repeated = _earlier(mix(w.range_hashes(starts, ends) + owner.astype(np.uint64)))
    return np.bincount(owner[repeated], minlength=len(w.text_at) - 1)


def _earlier(keys: np.ndarray) -> np.ndarray:
    """Which keys stood earlier in the array too."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def repeated_words(w: Words) -> np.ndarray:
    """Per text the words in ``WINDOW``-word windows that the text holds twice or more."""
    grams = w.ngrams(WINDOW)
    owner = np.repeat(np.arange(len(w.first) - 1), np.diff(w.first))
    at = np.flatnonzero(owner[: len(grams)] == owner[WINDOW - 1 :]) if len(grams) else np.zeros(0, np.int64)
    keys = mix(grams[at] + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(owner) + 1, np.int64)
    np.add.at(change, at[twice], 1)
    np.add.at(change, at[twice] + WINDOW, -1)
    return per_text(np.cumsum(change[:-1]) > 0, w.first)


def sampled_order(docs: DataFrame) -> list[str]:
    """The order of the rules for the texts of ``docs``, from a sample drawn by a hash of their id."""
    sample = draw(docs.select("doc_id", "text"), "doc_id", SAMPLE).where("length(text) < 100000")
    return order_rules(pa.array([r.text for r in sample.collect()], pa.string()))


def verdicts(texts: pa.Array, order: list[str]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of the texts, their repeated words, and whether the base checks fail and the text is kept."""
    w = Words(texts, lower=False)
    n, repeats = np.diff(w.first), repeated_words(w)
    failed = (n < 20) | (100 * repeats > 30 * n)
    kept = ~failed
    kept[kept] = passes(texts.filter(pa.array(kept)), order)
    return w, repeats, failed, kept


def apply_rules(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the counts that the base checks need, and the verdict.

    n_words; word_chars, the characters in words; n_symbols, the characters
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, words in eight-word windows that the text holds twice or more;
    base_failed, fewer than 20 words or more than three of ten words repeated so;
    kept, whether neither the base checks nor a rule reject the text. A null text
    counts as empty, and fails."""
    docs = docs.select("doc_id", "text")
    order = sampled_order(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w, repeats, failed, kept = verdicts(batch.column("text"), order)
            columns = [
                np.diff(w.first),
                per_text(~SPACE[w.data] & ~_FOLLOWS[w.data], w.text_at),
                per_text(_SYMBOL[w.data], w.text_at),
                repeated_lines(w),
                repeats,
                failed,
                kept,
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return docs.mapInArrow(
        run,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean",
    )


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any other columns) that ``apply_rules`` keeps."""
    order = sampled_order(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(verdicts(batch.column("text"), order)[3]))

    return docs.mapInArrow(run, docs.schema)
