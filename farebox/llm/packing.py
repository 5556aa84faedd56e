"""Pack token sequences online with the sum-of-squares rule.

Each task packs the documents of its partition as they come. A document is cut
into full windows and a rest. The rest goes to the fill level that keeps the sum of
the squared numbers of open windows per level smallest, which keeps all levels
about equally stocked, so that most later rests find a window they fill exactly.
An array holds the number of open windows at each level. When many windows are open,
and at the end, the emptiest are cut up to fill the others, so memory is bounded.
What then remains of a task, less than one window, is cut into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from farebox.llm.tokens import encoder
from farebox.llm.words import slices

#: Open windows that a task holds before it closes them all.
MOST_OPEN = 4096

Piece = tuple  # (row of the document, start, ids)


class SumOfSquares:
    """Windows of ``width`` tokens, filled online; ``closed`` collects finished ones."""

    def __init__(self, width: int):
        self.width = width
        self.count = np.zeros(width + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(width + 1)]
        self.closed: list[list[Piece]] = []

    def level(self, size: int) -> int:
        """The fill level, 0 for a new window, at which ``size`` tokens add least to the sum of squares."""
        after = self.count[size:].copy()
        after[-1] = 0
        rise = 2 * (after - self.count[: self.width - size + 1]) + 2
        rise[0] = 2 * after[0] + 1
        rise[-1] -= 1
        rise[1:][self.count[1 : self.width - size + 1] == 0] = np.iinfo(np.int64).max
        # Among equals the fullest window.
        return len(rise) - 1 - int(np.argmin(rise[::-1]))

    def add(self, document: object, ids: np.ndarray) -> None:
        """Place one document."""
        full = len(ids) - len(ids) % self.width
        for at in range(0, full, self.width):
            self.closed.append([(document, at, ids[at : at + self.width])])
        rest = len(ids) - full
        if not rest:
            return
        level = self.level(rest)
        window = self.open[level].pop() if level else []
        self.count[level] -= level > 0
        window.append((document, full, ids[full:]))
        if level + rest == self.width:
            self.closed.append(window)
        else:
            self.open[level + rest].append(window)
            self.count[level + rest] += 1
            if self.count.sum() > MOST_OPEN:
                self.close()

    def close(self) -> None:
        """Finish all open windows: the emptiest are cut up to fill the fullest."""
        windows = [w for level in self.open[::-1] for w in level]
        self.open = [[] for _ in range(self.width + 1)]
        self.count[:] = 0
        room = [self.width - sum(len(p[2]) for p in w) for w in windows]
        lo, hi = 0, len(windows) - 1
        while lo < hi:
            while room[lo] and windows[hi]:
                document, start, ids = windows[hi].pop()
                cut = max(0, len(ids) - room[lo])
                windows[lo].append((document, start + cut, ids[cut:]))
                if cut:
                    windows[hi].append((document, start, ids[:cut]))
                room[lo] -= len(ids) - cut
                room[hi] += len(ids) - cut
            if not room[lo]:
                self.closed.append(windows[lo])
                lo += 1
            if not windows[hi]:
                hi -= 1
        if lo == hi and windows[lo]:
            self._in_powers_of_two(windows[lo])

    def _in_powers_of_two(self, window: list[Piece]) -> None:
        left = sum(len(p[2]) for p in window)
        while left:
            size = 1 << (left.bit_length() - 1)
            left -= size
            part = []
            while size:
                document, start, ids = window.pop(0)
                part.append((document, start, ids[:size]))
                if len(ids) > size:
                    window.insert(0, (document, start + size, ids[size:]))
                size -= len(part[-1][2])
            self.closed.append(part)


_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]


def pack(docs: DataFrame, tokenizer: str, width: int = 2048, end: int = 1, keep_ids: bool = True) -> DataFrame:
    """Pieces of the documents (doc_id, text) in sequences of at most ``width`` tokens.

    A document's tokens are its text's ids by the tokenizer file, then ``end``; a
    null or empty text has only ``end``. One row per piece: doc_id, start and
    length in the document's tokens, ids_crc32 (of the ids as little-endian unsigned
    32-bit numbers), doc_tokens, sequence_id, offset in the sequence and, with
    ``keep_ids``, the ids. Each token lies in one piece, and the pieces of a
    sequence follow each other without gaps. Sequence ids are unique, not gapless.
    Repeated rows are packed as often as they come; null ids are kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number = SumOfSquares(width), TaskContext.get().partitionId() << 32

        def finished() -> pa.RecordBatch:
            nonlocal number
            rows = []
            for window in packer.closed:
                offset = 0
                for (doc_id, total), start, ids in window:
                    raw = ids.tobytes()
                    rows.append((doc_id, start, len(ids), zlib.crc32(raw), total, number, offset, ids if keep_ids else None))
                    offset += len(ids)
                number += 1
            packer.closed = []
            columns = list(zip(*rows)) or [()] * 8
            types = [pa.int64()] * 7 + [pa.list_(pa.int32())]
            kept = len(_COLUMNS) if keep_ids else len(_COLUMNS) - 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[:kept], types)], _COLUMNS[:kept])

        for batch in slices(batches):
            found = encoder(tokenizer).encode(batch.column("text").to_pylist(), end)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), found):
                packer.add((doc_id, len(ids)), ids)
            yield finished()
        packer.close()
        yield finished()

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * keep_ids)
