"""Languages of texts and of the spans within them.

1. The script of a word's letters narrows the languages it can be in to those that
   were seen in this script.
2. A word's score in a language is the log-probability of its byte four-grams there.
3. Viterbi's algorithm finds the best language for each word, where each change of
   language costs a penalty, so runs of words form spans and single odd words don't.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.sampling import draw
from farebox.llm.words import SPACE, Words, slices

#: The model is fitted in one process, on up to so many documents of each language, of up to so many characters each.
TRAINING_DOCS = 400
TRAINING_CHARS = 50_000
SWITCH_PENALTY = 12.0
_BITS = 17
_GAPS = SPACE.copy()
_GAPS[[b for b in range(128) if not chr(b).isalpha() and b != ord("'")]] = True
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: First UTF-8 bytes of the letters of each script.
SCRIPTS = {
    "Latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCB)],
    "Greek": [0xCE, 0xCF],
    "Cyrillic": [*range(0xD0, 0xD5)],
    "Hebrew": [0xD7],
    "Arabic": [*range(0xD8, 0xDC)],
    "Indic and Thai": [0xE0],
    "Kana": [0xE3],
    "Han": [*range(0xE4, 0xEA)],
    "Hangul": [*range(0xEA, 0xEE)],
}
_SCRIPT = np.full(256, -1, np.int8)
for _number, _bytes in enumerate(SCRIPTS.values()):
    _SCRIPT[_bytes] = _number


def _features(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """A number for the four bytes from each byte on, and the script of each word (-1: none known)."""
    low = _LOWER[np.where(_GAPS[w.data], 0x20, w.data)]
    padded = np.concatenate([low, np.full(3, 0x20, np.uint32)])
    n = len(low)
    four = padded[:n] | padded[1 : n + 1] << 8 | padded[2 : n + 2] << 16 | padded[3 : n + 3] << 24
    grams = (four * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
    script = np.maximum.reduceat(_SCRIPT[w.data], w.starts) if len(w.starts) else np.zeros(0, np.int8)
    return grams, script


@dataclass
class LanguageModel:
    """Log-probabilities by four-gram and language, and the languages seen in each script."""

    languages: list[str]
    table: np.ndarray
    in_script: np.ndarray

    def word_scores(self, w: Words) -> np.ndarray:
        """A row per word, a column per language."""
        if not len(w.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        grams, script = _features(w)
        spans = np.stack([w.starts, w.ends], axis=1).ravel()
        found = np.empty((len(w.starts), len(self.languages)), np.float32)
        for k in range(len(self.languages)):
            found[:, k] = np.add.reduceat(np.append(self.table[k][grams], np.float32(0)), spans)[::2]
        return np.where(self.in_script[script], found, found - np.float32(100))


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language number of each word; text i has the words ``first[i]:first[i + 1]``.

    All texts take their steps together, the longest ones first in the arrays.
    Among equal paths the one that stays, or else the lower number."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = first[:-1][order], sizes[order]
    steps = int(sizes.max(initial=0))
    active = np.searchsorted(-sizes, -np.arange(steps), "left")
    labels, own, back = np.zeros(len(scores), np.int16), np.arange(scores.shape[1], dtype=np.int16), []
    value = np.zeros((len(starts), scores.shape[1]), np.float32)
    for t in range(steps):
        k = active[t]
        value = value[:k]
        best = value.argmax(axis=1).astype(np.int16)
        switched = value[np.arange(k), best] - np.float32(penalty * (t > 0))
        stay = value >= switched[:, None]
        back.append(np.where(stay, own, best[:, None]))
        value = np.where(stay, value, switched[:, None]) + scores[starts[:k] + t]
        value -= value.max(axis=1, keepdims=True)
        ended = int(active[t + 1]) if t + 1 < steps else 0
        labels[starts[ended:k] + t] = value[ended:].argmax(axis=1)
    for t in range(steps - 1, 0, -1):
        k = active[t]
        at = starts[:k] + t
        labels[at - 1] = back[t][np.arange(k), labels[at]]
    return labels


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Count four-grams and scripts by language."""
    names = sorted(set(languages))
    counts, scripts = np.zeros((len(names), 1 << _BITS)), np.zeros((len(names), len(SCRIPTS) + 1))
    for k, name in enumerate(names):
        w = Words(pa.array([t for t, x in zip(texts, languages) if x == name], pa.string()), gaps=_GAPS)
        if len(w.starts):
            grams, script = _features(w)
            counts[k] = np.bincount(grams[~_GAPS[w.data]], minlength=1 << _BITS)
            scripts[k] = np.bincount(script.astype(np.int64) + 1, minlength=len(SCRIPTS) + 1)
    table = np.log((counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * (1 << _BITS)))
    in_script = (scripts > 0.02 * scripts.sum(axis=1, keepdims=True)).T[1:]
    # A script of no language, and a word of no known script, can be in any.
    in_script[~in_script.any(axis=1)] = True
    return LanguageModel(names, table.astype(np.float32), np.vstack([in_script, np.ones(len(names), bool)]))


def train(docs: DataFrame, most: int = TRAINING_DOCS, most_chars: int = TRAINING_CHARS) -> LanguageModel:
    """Fit on up to ``most`` documents (doc_id, text, lang) of each language, drawn by a hash of their id.

    Only texts of up to ``most_chars`` characters are drawn, which bounds the memory of the fit.
    The caller chooses which documents may be learned from. Null texts and languages
    teach nothing."""
    usable = docs.where(F.col("lang").isNotNull() & (F.length("text") <= most_chars))
    rows = draw(usable.select("doc_id", "text", "lang"), "doc_id", most, by="lang").toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel, spans: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): lang_pred and score.

    ``lang_pred`` is the language with most bytes of words, ``score`` its share of
    them. A text that is null or has no letter is ``und`` with score 0. With ``spans``
    there is one row per span of one language instead: doc_id, lang, start, length
    (bytes of the UTF-8 text). A model that has seen no language finds none: all texts
    are ``und``, and there are no spans."""
    if not model.languages:
        nothing = docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
        no_spans = docs.select("doc_id", F.lit("und").alias("lang"), *(F.lit(0).cast("long").alias(c) for c in ("start", "length")))
        return no_spans.where("false") if spans else nothing

    def scored(batch: pa.RecordBatch) -> Iterator[tuple]:
        for part in slices(iter([batch])):
            w = Words(part.column("text"), gaps=_GAPS)
            yield part, w, model.word_scores(w)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first, scores, starts, sizes, sure = [], [np.zeros(1, np.int64)], [], [], [], []
            for part, w, found in scored(batch):
                text = np.repeat(np.arange(part.num_rows), np.diff(w.first))
                ids.append(part.column("doc_id"))
                first.append(w.first[1:] + first[-1][-1])
                scores.append(found)
                starts.append((w.starts - w.text_at[text]).astype(np.int32))
                sizes.append((w.ends - w.starts).astype(np.int32))
                plain = np.zeros(len(w.data) + 1, np.int64)
                np.cumsum((_SCRIPT[w.data] == 0) & (w.data < 0x80), out=plain[1:])
                letters = np.diff(plain[w.text_at]) > 0
                for k in np.flatnonzero(~letters):
                    letters[k] = any(map(str.isalpha, part.column("text")[int(k)].as_py() or ""))
                sure.append(letters)
            if not ids:
                continue
            doc_ids, first, starts, sizes = pa.concat_arrays(ids), np.concatenate(first), np.concatenate(starts), np.concatenate(sizes)
            labels = viterbi(np.concatenate(scores), first)
            text = np.repeat(np.arange(len(doc_ids)), np.diff(first))
            if spans:
                opens = np.ones(len(labels), bool)
                opens[1:] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
                at = np.flatnonzero(opens)
                last = np.append(at[1:], len(labels))[: len(at)] - 1
                columns = [doc_ids.take(pa.array(text[at])), names.take(pa.array(labels[at])),
                           pa.array(starts[at].astype(np.int64)), pa.array((starts[last] + sizes[last] - starts[at]).astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "start", "length"])
                continue
            k = len(model.languages)
            share = np.bincount(text * k + labels, sizes, len(doc_ids) * k).reshape(-1, k)
            total, best = share.sum(axis=1), share.argmax(axis=1)
            known = np.concatenate(sure) & (total > 0)
            score = np.where(known, share.max(axis=1) / np.maximum(total, 1), 0.0)
            best = np.where(known, best, k)
            yield pa.RecordBatch.from_arrays([doc_ids, names.take(pa.array(best)), pa.array(score)], ["doc_id", "lang_pred", "score"])

    names = pa.array([*model.languages, "und"])
    schema = "doc_id long, lang string, start long, length long" if spans else "doc_id long, lang_pred string, score double"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
