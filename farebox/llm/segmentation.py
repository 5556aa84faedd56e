"""The n best segmentations of texts into SentencePiece pieces, and back.

All segmentations of a text are paths through its piece lattice; a path scores the
sum of its pieces' scores. No piece has a blank after another character, so all paths
meet at each word, and the text's lattice is a chain of word lattices.

Viterbi's algorithm goes forward through a word's lattice and gives the best score up
to every position. The best other path costs the least that any piece off the best
path costs. Only the n - 1 words of a text where this costs least can change in its n
best segmentations. There an A* search goes backward from the end of the word; the
forward scores are the exact cost of what is still ahead, so paths come out best
first. The n best combinations of these words are the text's n best segmentations.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.words import slices

#: Distinct words that a worker remembers; beyond that it forgets the older half.
REMEMBERED = 300_000
#: Words of up to so many characters are searched together, so many at a time.
SHORT, TOGETHER = 48, 16_384
BLANK = "▁"
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
_BASE, _HEAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(44)
_MODELS: dict[str, "PieceLattice"] = {}


class PieceLattice:
    """The pieces of a SentencePiece model and their scores."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ordinary = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.normalize = model.normalize
        self.pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in ordinary}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text_of = [b"" if model.is_control(i) else model.id_to_piece(i).encode() for i in range(model.vocab_size())]
        for b, i in enumerate(self.bytes):
            self.text_of[i] = bytes([b])
        self.longest = max(map(len, self.pieces))
        #: What a character without a piece of its own scores; it becomes its bytes.
        self.unknown = min(score for _, score in self.pieces.values()) - 10.0
        self.known: dict[str, tuple[bytes, float, float]] = {}
        hashes = np.array([self._hash(piece) for piece in self.pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array([i for i, _ in self.pieces.values()], np.int32)[order]
        self.scores = np.array([score for _, score in self.pieces.values()])[order]
        self.hash_heads = np.zeros(1 << 20, bool)
        self.hash_heads[hashes >> _HEAD] = True

    @staticmethod
    def _hash(piece: str) -> int:
        total = 0
        for character in piece:
            total = (total * int(_BASE) + ord(character) + 1) % 2**64
        return total

    def edges(self, word: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """For each position the pieces that end there: start, score, ids."""
        found, pieces = [[] for _ in range(len(word) + 1)], self.pieces
        for start in range(len(word)):
            for end in range(start + 1, min(len(word), start + self.longest) + 1):
                piece = pieces.get(word[start:end])
                if piece:
                    found[end].append((start, piece[1], piece[:1]))
                elif end == start + 1:
                    found[end].append((start, self.unknown, tuple(self.bytes[b] for b in word[start].encode())))
        return found

    @staticmethod
    def forward(edges: list) -> list[float]:
        """The best score from the start to each position."""
        best = [0.0]
        for ending in edges[1:]:
            best.append(max([best[start] + score for start, score, _ in ending]))
        return best

    def n_best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """Up to ``n`` segmentations of a word, best first: score and ids."""
        edges = self.edges(word)
        best, order, found = self.forward(edges), count(), []
        # Among equal paths the one nearest the start of the word, so that ties end soon.
        heap = [(-best[-1], len(word), next(order), 0.0, None)]
        while heap and len(found) < n:
            _, at, _, behind, path = heapq.heappop(heap)
            if not at:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((behind, tuple(ids)))
                continue
            for start, score, piece in edges[at]:
                heapq.heappush(heap, (-(best[start] + score + behind), start, next(order), score + behind, (piece, path)))
        return found

    def best(self, word: str) -> tuple[bytes, float, float]:
        """The best segmentation's ids and score, and what the second best scores less."""
        edges = self.edges(word)
        best, end = self.forward(edges), len(word)
        path, at, loss, behind = [], end, float("inf"), [float("-inf")] * end + [0.0]
        on_path = set()
        while at:
            start, score, piece = max(edges[at], key=lambda e: best[e[0]] + e[1])
            on_path.add((start, at))
            path.append(piece)
            at = start
        for at in range(end, 0, -1):
            after = behind[at]
            for start, score, _ in edges[at]:
                behind[start] = max(behind[start], after + score)
                if (start, at) not in on_path:
                    loss = min(loss, best[end] - (best[start] + score + after))
        return np.array([i for piece in path[::-1] for i in piece], "<u4").tobytes(), best[end], loss

    def learn(self, words: list[str]) -> None:
        """Remember what ``best`` gives for each word; short words are searched side by side."""
        short = sorted((w for w in words if len(w) <= SHORT), key=len, reverse=True)
        for lo in range(0, len(short), TOGETHER):
            self._learn_together(short[lo : lo + TOGETHER])
        for word in words:
            if word not in self.known:
                self.known[word] = self.best(word)

    def _learn_together(self, words: list[str]) -> None:
        """``best`` for words in order of falling length, as arrays over all of them.

        Words with a character that has no piece are left out."""
        sizes = np.array([len(w) for w in words])
        longest, n = int(sizes[0]), len(words)
        active = [int(np.searchsorted(-sizes, -at, "right")) for at in range(longest + 1)]
        letters = np.zeros((n, longest), np.uint64)
        letters[np.arange(longest) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        letters = np.ascontiguousarray(letters.T) + np.uint64(1)

        # edges[end][length]: the words that have this piece there, its scores and ids.
        edges: list[dict[int, tuple]] = [{} for _ in range(longest + 1)]
        for start in range(longest):
            total = np.zeros(active[start + 1], np.uint64)
            for end in range(start + 1, min(longest, start + self.longest) + 1):
                total = total[: active[end]] * _BASE + letters[end - 1, : active[end]]
                rows = np.flatnonzero(self.hash_heads[total >> _HEAD])
                at = np.minimum(np.searchsorted(self.hashes, total[rows]), len(self.hashes) - 1)
                same = self.hashes[at] == total[rows]
                if same.any():
                    edges[end][end - start] = rows[same], self.scores[at[same]], self.ids[at[same]]

        best = np.full((longest + 1, n), -np.inf)
        best[0] = 0.0
        length, piece = np.zeros((longest + 1, n), np.int32), np.zeros((longest + 1, n), np.int32)
        for end in range(1, longest + 1):
            for size in sorted(edges[end], reverse=True):
                rows, scores, ids = edges[end][size]
                total = best[end - size, rows] + scores
                higher = total > best[end, rows]
                rows = rows[higher]
                best[end, rows], length[end, rows], piece[end, rows] = total[higher], size, ids[higher]
        top = best[sizes, np.arange(n)]

        # Backward: the pieces of the best path, and the best score through any other piece.
        behind = np.full((longest + 1, n), -np.inf)
        behind[sizes, np.arange(n)] = 0.0
        on_path, second = np.isfinite(behind), np.full(n, -np.inf)
        for end in range(longest, 0, -1):
            rows = np.flatnonzero(on_path[end])
            on_path[end - length[end, rows], rows] = True
            for size, (rows, scores, _) in edges[end].items():
                after = behind[end, rows]
                behind[end - size, rows] = np.maximum(behind[end - size, rows], after + scores)
                through = best[end - size, rows] + scores + after
                through[on_path[end, rows] & (length[end, rows] == size)] = -np.inf
                second[rows] = np.maximum(second[rows], through)

        taken = on_path[1:].T
        raw = piece[1:].T[taken].astype("<u4").tobytes()
        ends = (4 * np.cumsum(taken.sum(axis=1))).tolist()
        for word, lo, hi, score, other in zip(words, [0, *ends], ends, top.tolist(), second.tolist()):
            if score > -np.inf:
                self.known[word] = raw[lo:hi], score, score - other

    def segment_all(self, texts: list[str], n: int) -> list[list[tuple[float, bytes, bool]]]:
        """``segment`` for each text, and whether each segmentation decodes to the same text as the best one."""
        words = [_WORD.findall(self.normalize(text)) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(self.known.items(), REMEMBERED // 2, None))
        self.learn(list(set().union(*words) - self.known.keys()))
        return [self._combine(own, n) for own in words]

    def segment(self, text: str, n: int) -> list[tuple[float, bytes]]:
        """Up to ``n`` segmentations of a text, best first: score and ids (little-endian, 32 bits)."""
        return [(score, raw) for score, raw, _ in self.segment_all([text], n)[0]]

    def _combine(self, words: list[str], n: int) -> list[tuple[float, bytes, bool]]:
        known = self.known
        found = [known[w] for w in words]
        parts = [f[0] for f in found]
        losses = np.array([f[2] for f in found])
        change = np.argsort(losses, kind="stable")[: n - 1]
        total = sum(f[1] for f in found)
        # Combinations of the alternatives of these words, cheapest first.
        combined = [(0.0, {})]
        for k in change.tolist():
            if losses[k] == np.inf:
                break
            options = self.n_best(words[k], n)
            combined = heapq.nsmallest(
                n,
                (
                    (loss + options[0][0] - score, {**chosen, k: ids} if i else chosen)
                    for loss, chosen in combined
                    for i, (score, ids) in enumerate(options)
                ),
                key=lambda c: c[0],
            )
        out = []
        for loss, chosen in combined:
            own, same = parts.copy() if chosen else parts, True
            for k, ids in chosen.items():
                same = same and self._written(ids) == self._written(np.frombuffer(parts[k], "<u4").tolist())
                own[k] = np.array(ids, "<u4").tobytes()
            out.append((total - loss, b"".join(own), same))
        return out

    def _written(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.text_of.__getitem__, ids))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the blank that the model puts before it."""
        return self._written(ids.tolist()).decode("utf-8", "replace").replace(BLANK, " ").removeprefix(" ")


def lattice(path: str) -> PieceLattice:
    """This worker's lattice for a model file."""
    if path not in _MODELS:
        _MODELS[path] = PieceLattice(path)
    return _MODELS[path]


def best_segmentations(docs: DataFrame, model: str, n: int = 4, keep_ids: bool = False) -> DataFrame:
    """Up to ``n`` rows per row of ``docs`` (doc_id, text), best segmentation first.

    doc_id, rank (from 1), score, n_pieces, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), round_trip (whether the ids decode to the text) and,
    with ``keep_ids``, the ids. Segmentations of equal score stand in a fixed order. A
    null or empty text has one segmentation without pieces, of score 0. A blank sign
    (U+2581) in a text decodes as a blank."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(model)
        for batch in slices(batches):
            rows = []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, text, found in zip(batch.column("doc_id").to_pylist(), texts, pieces.segment_all(texts, n)):
                whole = pieces.decode(np.frombuffer(found[0][1], "<u4")) == text.replace(BLANK, " ")
                for rank, (score, raw, same) in enumerate(found, 1):
                    ids = np.frombuffer(raw, "<u4")
                    rows.append((doc_id, rank, score, len(ids), zlib.crc32(raw), whole and same, ids if keep_ids else None))
            columns = list(zip(*rows)) or [()] * 7
            kept = len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[:kept], types)], names)

    names = ["doc_id", "rank", "score", "n_pieces", "ids_crc32", "round_trip"] + ["ids"] * keep_ids
    types = [pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int32())]
    schema = "doc_id long, rank int, score double, n_pieces long, ids_crc32 long, round_trip boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * keep_ids)
