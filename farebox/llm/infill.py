"""Fill-in-the-middle training texts: prefix, middle and suffix in another order.

A text is cut at two units, a unit being a run of ASCII letters or any other single
character. Which units follows from a hash of the document's id, so every run cuts
alike. Units are found in the bytes of many texts at once; ``CodePoints`` turns the
byte positions of the cuts into code points.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.code_points import CodePoints
from farebox.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: Units are counted for blocks of so many bytes; only blocks with a cut are looked at again.
_BLOCK = 1 << 12


class Units:
    """The units of texts that follow each other in ``data``, text ``i`` being ``data[text_at[i]:text_at[i + 1]]``."""

    def __init__(self, data: np.ndarray, text_at: np.ndarray):
        letter = _LETTER[data]
        self.starts = np.empty(len(data), bool)
        self.starts[:1] = True
        np.logical_and(letter[1:], letter[:-1], out=self.starts[1:])
        np.logical_not(self.starts[1:], out=self.starts[1:])
        self.starts[text_at[:-1][text_at[:-1] < len(data)]] = True
        self.starts &= (data & 0xC0) != 0x80
        blocks = np.arange(0, len(data), _BLOCK)
        counts = np.add.reduceat(self.starts, blocks, dtype=np.int64) if len(data) else np.zeros(0, np.int64)
        self.before_block = np.concatenate([[0], np.cumsum(counts)])
        self.first = np.array([self._before(at) for at in text_at.tolist()])

    def _before(self, at: int) -> int:
        block = at // _BLOCK
        return int(self.before_block[block]) + int(np.count_nonzero(self.starts[block * _BLOCK : at]))

    def start(self, unit: int) -> int:
        """The byte at which ``unit``, counted over all texts, starts; the end of the data for the one after the last."""
        if unit == self.before_block[-1]:
            return len(self.starts)
        block = int(np.searchsorted(self.before_block, unit, "right")) - 1
        inside = np.flatnonzero(self.starts[block * _BLOCK : (block + 1) * _BLOCK])
        return block * _BLOCK + int(inside[unit - self.before_block[block]])


def _draws(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4], "big") for k in (0, 4, 8, 12)]


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Turn ``percent`` of the documents (doc_id, text) into fill-in-the-middle texts.

    One row per row of ``docs``: doc_id, n_units, form, prefix_chars and middle_chars
    (code points) and the new text. Form ``psm`` has prefix, suffix, middle, each after
    its marker; ``suffix_first`` percent of the changed texts have form ``spm``, with the
    suffix first. Form ``plain`` is the text as it was, with null for both lengths; texts
    that are empty or hold a marker always have it. A null text counts as empty, and
    a null doc_id hashes like an empty one. Repeated rows come out alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            _, offsets, raw = texts.buffers()
            at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
            view = memoryview(raw or b"")[at[0] : at[-1]]
            at = at - at[0]
            data = np.frombuffer(view, np.uint8)
            units = Units(data, at)
            marked = pc.match_substring_regex(texts, MARKERS).to_pylist()
            forms, new, cuts = [], [], np.zeros((len(texts), 3), np.int64)
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                lo, hi = int(at[i]), int(at[i + 1])
                first, n = int(units.first[i]), int(units.first[i + 1] - units.first[i])
                one, two, changed, order = _draws(doc_id, seed)
                if not n or marked[i] or changed % 100 >= percent:
                    forms.append("plain")
                    new.append(bytes(view[lo:hi]))
                    continue
                a, b = (units.start(first + k) for k in sorted((one % (n + 1), two % (n + 1))))
                cuts[i] = lo, a, b
                prefix, middle, suffix = (bytes(view[x:y]) for x, y in ((lo, a), (a, b), (b, hi)))
                forms.append("spm" if order % 100 < suffix_first else "psm")
                parts = [(SUFFIX, suffix), (PREFIX, prefix)] if forms[-1] == "spm" else [(PREFIX, prefix), (SUFFIX, suffix)]
                new.append(b"".join(marker.encode() + part for marker, part in (*parts, (MIDDLE, middle))))
            lengths = np.diff(CodePoints(data).chars(cuts), axis=1)
            plain = np.array([f == "plain" for f in forms])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(units.first)),
                    pa.array(forms),
                    pa.array(lengths[:, 0], mask=plain),
                    pa.array(lengths[:, 1], mask=plain),
                    pa.array(new, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "text"],
            )

    schema = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, text string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def original_text(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``text`` of ``form`` from.

    A changed text holds each marker once, and no marker can arise where two parts meet."""
    part = F.split(text, MARKERS, 4)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(text)
    )
