"""Toxicity of documents by multiple-instance learning on their sentences.

Only documents carry labels. A sentence's probability comes from the weights of its
words; the document is toxic unless all its sentences are clean (noisy-or):
``p = 1 - prod(1 - p_sentence)``. Training on document labels through this formula
puts the weight on the words of the sentences that explain the label, so the model
also points out the sentences that offend.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.config import broadcast_if_small
from farebox.llm.sampling import draw
from farebox.llm.words import SPACE, Words, slices

#: Labelled documents of each class that the model is fitted on, at most.
TRAINING_DOCS = 1500
#: Longer texts are left out of the fit, which runs in one process, unless it is told otherwise; all are scored.
TRAINING_CHARS = 50_000
_GAPS = SPACE.copy()
_GAPS[[b for b in range(128) if not chr(b).isalnum() and b != ord("'")]] = True
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True


class Sentences:
    """Words of texts by sentence; ``starts`` are first words, ``first`` as in ``Words``."""

    def __init__(self, texts: pa.Array):
        self.words = w = Words(texts, gaps=_GAPS)
        closed = np.searchsorted(w.starts, np.flatnonzero(_ENDS[w.data]))
        bounds = np.unique(np.concatenate([closed, w.first]))
        self.starts = bounds[:-1] if len(bounds) else bounds
        self.first = np.searchsorted(self.starts, w.first)


@dataclass
class ToxicityModel:
    """Weights of word hashes, sorted by hash, and the logit of a sentence without any."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text its score and the worst sentence's score, start and length in bytes."""
        s = Sentences(texts)
        w, n = s.words, len(texts)
        score, worst, start, length = np.zeros(n), np.zeros(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
        if not len(s.starts):
            return score, worst, start, length
        at = np.minimum(np.searchsorted(self.hashes, w.hashes), len(self.hashes) - 1)
        z = np.add.reduceat(np.where(self.hashes[at] == w.hashes, self.weights[at], 0.0), s.starts) + self.bias
        clean = -np.logaddexp(0, z)
        full = np.flatnonzero(np.diff(s.first))
        score[full] = -np.expm1(np.add.reduceat(clean, s.first[full]))
        top = np.maximum.reduceat(z, s.first[full])
        # The first sentence that reaches its text's maximum.
        owner = np.repeat(np.arange(len(full)), np.diff(s.first)[full])
        at_top = np.flatnonzero(z == top[owner])
        place = at_top[np.unique(owner[at_top], return_index=True)[1]]
        ends = np.append(s.starts[1:], len(w.starts)) - 1
        worst[full] = 1 / (1 + np.exp(-top))
        start[full] = w.starts[s.starts[place]] - w.text_at[full]
        length[full] = w.ends[ends[place]] - w.starts[s.starts[place]]
        return score, worst, start, length


def fit(texts: list[str], toxic: list[int], steps: int = 300, least: int = 3) -> ToxicityModel:
    """Fit the noisy-or model; words of fewer than ``least`` texts have no weight.

    Without texts of both classes every sentence scores 0.0001."""
    y = np.array(toxic, float)
    none = ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), float(np.log(1e-4)))
    if not len(y) or y.min() == y.max():
        return none
    s = Sentences(pa.array(texts, pa.string()))
    w = s.words
    text = np.repeat(np.arange(len(texts)), np.diff(w.first))
    sentence = np.searchsorted(s.starts, np.arange(len(w.starts)), "right") - 1
    hashes, word = np.unique(w.hashes, return_inverse=True)
    in_texts = np.bincount(np.unique(word.astype(np.int64) * len(texts) + text) // len(texts), minlength=len(hashes))
    used = in_texts >= least
    if not used.any():
        return none
    number = np.cumsum(used) - 1
    keep = used[word]
    word, sentence = number[word[keep]], sentence[keep]
    hashes, count = hashes[used], len(s.starts)
    full = np.flatnonzero(np.diff(s.first))
    owner = np.repeat(np.arange(len(full)), np.diff(s.first)[full])
    label = y[full]

    # Adam on the likelihood, with a pull of unneeded weights to zero.
    theta, mean, square = np.zeros(len(hashes) + 1), 0.0, 0.0
    theta[-1] = -5.0
    rate, pull = 0.1, 2e-4
    for step in range(1, steps + 1):
        z = np.bincount(sentence, theta[:-1][word], count) + theta[-1]
        p = 1 / (1 + np.exp(-z))
        log_clean = np.minimum(np.add.reduceat(-np.logaddexp(0, z), s.first[full]), -1e-9)
        slope = np.where(label == 1, -np.exp(log_clean) / -np.expm1(log_clean), 1.0)
        by_sentence = slope[owner] * p / len(full)
        gradient = np.append(np.bincount(word, by_sentence[sentence], len(hashes)), by_sentence.sum())
        gradient[:-1] += pull * np.sign(theta[:-1])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(hashes, theta[:-1], float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS, most_chars: int = TRAINING_CHARS) -> ToxicityModel:
    """Fit on up to ``most`` toxic and ``most`` clean documents, drawn by a hash of their id.

    Of these, texts of up to ``most_chars`` characters are used, which bounds the memory of the fit.
    ``labels`` has doc_id and toxic (0, 1 or null: not used). Which documents may be
    learned from is for the caller to choose through ``labels``."""
    labels = labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null")
    drawn = broadcast_if_small(draw(labels, "doc_id", most, by="toxic"), 2 * most)
    rows = (
        docs.select("doc_id", "text")
        .where(F.length("text") <= most_chars)
        .join(drawn, "doc_id")
        .select("doc_id", "text", "toxic")
        .toPandas()
        .sort_values(["doc_id", "text"])
    )
    return fit(rows["text"].tolist(), rows["toxic"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): score, and the sentence most likely to offend.

    ``worst_start`` and ``worst_length`` are bytes of the UTF-8 text. A text that is
    null or has no words scores 0 and has a worst sentence of length 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = model.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found)], names)

    names = ["doc_id", "score", "worst_score", "worst_start", "worst_length"]
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, score double, worst_score double, worst_start long, worst_length long"
    )


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` (text and any other columns) that score below ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(model.score(batch.column("text"))[0] < limit))

    return docs.mapInArrow(run, docs.schema)
