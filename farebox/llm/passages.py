"""Passages that repeat across documents, found by banded MinHash of paragraphs.

1. A paragraph is a line. Its signature is the lowest hash of its five-word shingles
   under several hash functions, cut into bands; ``tune_bands`` chooses the fewest that
   find nearly all pairs at the threshold and hardly any unrelated ones. Paragraphs that
   collide in a band are joined, their exact Jaccard similarity decides, and similar
   ones form clusters (connected components). A cluster stays in its document with the
   smallest id and is marked for removal in all others.
2. Text copied into the middle of a line is found by the same means: every run of as
   many words as a passage needs is a paragraph too, whose signature is the lowest hash
   of its eight-word groups. Neighbouring runs mostly share this group, their anchor, so
   there is one row for about seven words. Anchors that collide are joined with the words
   around them. Where these are equal in two documents, all runs at the anchor are. Only
   where they differ, mostly at the ends of a copy, are the runs compared one by one.
   Together they reach from the first to the last word that two documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.config import write_and_reload
from farebox.llm.graph import connected_components
from farebox.llm.ngram_join import similar_components
from farebox.llm.words import Words, mix, powers, slices

SHINGLE = 5
MIN_WORDS = 8
#: Executors get the rows to look at again as a table of bits, about eight for each row and
#: two to this many at most. Two rows can share a bit, which costs time but changes no result.
MOST_MARK_BITS = 30
_PLACE = ["doc_id", "word", "words", "start", "length"]
_PLACE_SCHEMA = "doc_id long, word int, words int, start int, length int"


def tune_bands(similarity: float, recall: float = 0.998, unrelated: float = 0.1, false: float = 0.01) -> tuple[int, int]:
    """(bands, rows) of the shortest signature that finds a pair at ``similarity`` with ``recall``.

    Of pairs at the similarity ``unrelated`` at most the share ``false`` may collide, since
    chains of them would join paragraphs that have nothing in common."""
    fits = [
        (bands * rows, bands, rows)
        for rows in range(1, 17)
        for bands in range(1, 257)
        if 1 - (1 - similarity**rows) ** bands >= recall and 1 - (1 - unrelated**rows) ** bands <= false
    ]
    return min(fits)[1:]


def _runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words ``starts[i]:ends[i]`` for each i."""
    base = 0xC2B2AE3D27D4EB4F
    power, inverse = powers(base, len(hashes)), powers(pow(base, -1, 2**64), len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def _paragraphs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each line with ``MIN_WORDS`` words or more."""
    breaks = np.searchsorted(words.starts, np.flatnonzero(words.data == 0x0A))
    bounds = np.unique(np.concatenate([breaks, words.first]))
    lo, hi = bounds[:-1], bounds[1:]
    long = hi - lo >= MIN_WORDS
    return lo[long], hi[long]


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the runs of ``length`` words that lie in one text.

    Returns the first word of each run and the number of its anchor; for each anchor the hash
    of its group, and first word and end of all that the runs around it can reach."""
    group = min(MIN_WORDS, length)
    reach = length - group
    low, span = words.ngrams(group), 1
    at = np.arange(len(low))
    while span <= reach:
        step = min(span, reach + 1 - span)
        later = low[step:] < low[:-step]
        low, at = np.where(later, low[step:], low[:-step]), np.where(later, at[step:], at[:-step])
        span += step
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    runs = np.flatnonzero(words.first[owner + 1] - np.arange(len(owner)) >= length)
    at, low = at[runs], low[runs]
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    anchor, text = at[new], owner[at[new]]
    lo, hi = np.maximum(words.first[text], anchor - reach), np.minimum(words.first[text + 1], anchor + length)
    return runs, np.cumsum(new) - 1, low[new], lo, hi


def _places(words: Words, doc_ids: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> list[np.ndarray]:
    """The columns ``_PLACE`` of the words ``lo[i]:hi[i]``."""
    text = np.searchsorted(words.first, lo, "right") - 1
    start = words.starts[lo]
    columns = lo - words.first[text], hi - lo, start - words.text_at[text], words.ends[hi - 1] - start
    return [doc_ids[text], *(c.astype(np.int32) for c in columns)]


def _earlier(keys: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest document with the same key, and whether it is an earlier one than the row's own."""
    order = np.lexsort((doc_ids, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    lowest = np.empty(len(keys), np.int64)
    lowest[order] = doc_ids[order][new][np.cumsum(new) - 1]
    return lowest, lowest < doc_ids


def _shared_rows(keys: np.ndarray, around: np.ndarray, place: list[np.ndarray]) -> pa.RecordBatch:
    """Rows to be joined by ``key``. Those that an earlier document of this batch holds too are done, and spread evenly."""
    doc_ids = place[0]
    kept, done = _earlier(mix(keys ^ mix(around)), doc_ids)
    keys = np.where(done, mix(mix(doc_ids.view(np.uint64)) + np.arange(len(keys), dtype=np.uint64)), keys)
    columns = [pa.array(keys.view(np.int64)), pa.array(around.view(np.int64)), pa.array(kept, mask=~done), *map(pa.array, place)]
    return pa.RecordBatch.from_arrays(columns, ["key", "around", "kept_doc_id", *_PLACE])


_SHARED_SCHEMA = f"key long, around long, kept_doc_id long, {_PLACE_SCHEMA}"


def _mark(around: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """What stands for a place of a document in the table of bits."""
    return mix(around.view(np.uint64) ^ mix(doc_ids.view(np.uint64)))


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            _, _, groups, lo, hi = _anchors(words, length)
            place = _places(words, batch.column("doc_id").to_numpy(), lo, hi)
            yield _shared_rows(groups, _runs(words.hashes, lo, hi), place)

    return run


def _run_rows(length: int, marks: np.ndarray):
    """The runs at the anchors that are marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, doc_ids = Words(batch.column("text")), batch.column("doc_id").to_numpy()
            runs, anchor, _, lo, hi = _anchors(words, length)
            text = np.searchsorted(words.first, lo, "right") - 1
            runs = runs[_marked(_mark(_runs(words.hashes, lo, hi), doc_ids[text]), marks)[anchor]]
            keys = _runs(words.hashes, runs, runs + length)
            yield _shared_rows(keys, np.zeros(len(keys), np.uint64), _places(words, doc_ids, runs, runs + length))

    return run


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that an earlier document holds too, out of rows in the order of key, around and doc_id.

    Where different surroundings have one key, their first rows come with a ``mark``."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, around, doc_id = (batch.column(c).to_numpy() for c in ("key", "around", "doc_id"))
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (around[1:] != around[:-1])
        if last and last[:2] == (key[0], around[0]):
            new[0] = False
        firsts = np.concatenate([[last[2] if last else 0], doc_id[new]])[np.cumsum(new)]
        done = batch.column("kept_doc_id").is_valid().to_numpy(zero_copy_only=False)
        kept = np.where(done, batch.column("kept_doc_id").fill_null(0).to_numpy(), firsts)
        found = np.flatnonzero(kept < doc_id)
        # Neighbouring groups of one key; the first of them may be the last of the batch before.
        group = np.flatnonzero(new)
        before = np.array([last] if last else [], np.int64).reshape(-1, 3)
        keys, places, docs = (np.concatenate([before[:, k], a[group]]) for k, a in enumerate((key, around, doc_id)))
        same = np.flatnonzero(keys[1:] == keys[:-1])
        open_ = np.unique(np.concatenate([same, same + 1]))
        marks = _mark(places[open_], docs[open_]).view(np.int64)
        rows = [batch.column(c).take(pa.array(found)) for c in _PLACE]
        empty = [pa.nulls(len(marks), r.type) for r in rows]
        yield pa.RecordBatch.from_arrays(
            [
                *(pa.concat_arrays([r, e]) for r, e in zip(rows, empty)),
                pa.concat_arrays([pa.array(kept[found]), pa.nulls(len(marks), pa.int64())]),
                pa.concat_arrays([pa.nulls(len(found), pa.int64()), pa.array(marks)]),
            ],
            [*_PLACE, "kept_doc_id", "mark"],
        )
        last = int(key[-1]), int(around[-1]), int(firsts[-1])


def _joined(rows: DataFrame, name: str) -> DataFrame:
    order = ["key", "around", "doc_id"]
    found = rows.repartition("key").sortWithinPartitions(*order).mapInArrow(_repeats, f"{_PLACE_SCHEMA}, kept_doc_id long, mark long")
    return write_and_reload(found, rows.sparkSession, name)


def mark_table(marks: DataFrame) -> np.ndarray:
    """A table of bits, a power of two many, in which the 64-bit hashes ``mark`` are set."""
    size = min(MOST_MARK_BITS, max(10, (8 * marks.count()).bit_length()))
    bit = F.shiftrightunsigned("mark", 64 - size)
    found = (
        marks.select(F.shiftright(bit, 6).alias("at"), F.expr(f"shiftleft(1L, cast(mark >>> {64 - size} & 63 as int))").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << size - 6, np.int64)
    table[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint64)


def _marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - (len(marks) * 64).bit_length() + 1)
    return (marks[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _paragraph_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch.column("text"))
        lo, hi = _paragraphs(words)
        columns = [_runs(words.hashes, lo, hi).view(np.int64), *_places(words, batch.column("doc_id").to_numpy(), lo, hi)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["node", *_PLACE])


def _bands(bands: int, rows: int):
    """The hash of each band of each distinct paragraph of a batch."""
    factors = np.random.default_rng(11).integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            lo, hi = _paragraphs(words)
            nodes, one = np.unique(_runs(words.hashes, lo, hi), return_index=True)
            lo, hi = lo[np.sort(one)], hi[np.sort(one)]
            if not len(nodes):
                continue
            nodes = _runs(words.hashes, lo, hi)
            grams = np.append(words.ngrams(SHINGLE), np.uint64(0))
            ends = np.stack([lo, hi - SHINGLE + 1], axis=1).ravel()
            keys = np.zeros((bands, len(lo)), np.uint64)
            for k, factor in enumerate(factors):
                ranks = grams * factor
                lowest = np.minimum.reduceat(ranks ^ (ranks >> np.uint64(31)), ends)[::2]
                keys[k // rows] = mix(keys[k // rows] * np.uint64(31) + lowest + np.uint64(k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(nodes.view(np.int64), bands))], ["key", "node"]
            )

    return run


def _collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between neighbouring different nodes of one key, out of rows in the order of key and node."""
    last = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        key, node = (np.concatenate([x, batch.column(c).to_numpy()]) for x, c in zip(last, ("key", "node")))
        near = (key[1:] == key[:-1]) & (node[1:] != node[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(node[:-1][near]), pa.array(node[1:][near])], ["a", "b"])
        last = key[-1:], node[-1:]


def _paragraph_sets(marks: np.ndarray):
    """The shingles of the paragraphs that are marked in their document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            lo, hi = _paragraphs(words)
            nodes = _runs(words.hashes, lo, hi)
            doc_ids = batch.column("doc_id").to_numpy()[np.searchsorted(words.first, lo, "right") - 1]
            chosen = np.flatnonzero(_marked(_mark(nodes, doc_ids), marks))
            grams = words.ngrams(SHINGLE)
            sets = [np.unique(grams[a : b - SHINGLE + 1]).tobytes() for a, b in zip(lo[chosen].tolist(), hi[chosen].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[chosen].view(np.int64)), pa.array(sets, pa.binary())], ["node", "grams"]
            )

    return run


def _marks_of(rows: DataFrame) -> np.ndarray:
    """The table of bits for the paragraphs ``node`` of documents ``doc_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = _mark(batch.column("node").to_numpy(), batch.column("doc_id").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64))], ["mark"])

    return mark_table(write_and_reload(rows.select("node", "doc_id").mapInArrow(run, "mark long"), rows.sparkSession, "paragraph_marks"))


def similar_paragraphs(docs: DataFrame, percent: int) -> DataFrame:
    """Places of the paragraphs that an earlier document holds too, or one of their cluster, with ``kept_doc_id``."""
    spark = docs.sparkSession
    rows = write_and_reload(docs.mapInArrow(_paragraph_rows, f"node long, {_PLACE_SCHEMA}"), spark, "paragraphs")
    keys = docs.mapInArrow(_bands(*tune_bands(percent / 100)), "key long, node long")
    links = keys.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_collisions, "a long, b long")
    blocks = connected_components(links).withColumnRenamed("component", "block")

    held = write_and_reload(
        rows.groupBy("node").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")), spark, "paragraph_holders"
    )
    first = _marks_of(held.join(blocks, "node").select("node", F.col("low").alias("doc_id")))
    # A bit can stand for two paragraphs, and a document can repeat one.
    sets = docs.mapInArrow(_paragraph_sets(first), "node long, grams binary").groupBy("node").agg(F.min("grams").alias("grams"))
    clusters = similar_components(sets, blocks, percent)

    held = held.join(clusters, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = held.groupBy("component").agg(F.min("low").alias("kept_doc_id"), F.max("high").alias("high")).where("kept_doc_id < high")
    repeats = held.join(firsts.select("component", "kept_doc_id"), "component").where("high > kept_doc_id").select("node", "kept_doc_id")
    return rows.join(repeats, "node").where("doc_id > kept_doc_id").select(*_PLACE, "kept_doc_id")


def shared_runs(docs: DataFrame, length: int) -> DataFrame:
    """Places where ``length`` or more words stand in an earlier document too, with ``kept_doc_id``."""
    near = _joined(docs.mapInArrow(_anchor_rows(length), _SHARED_SCHEMA), "shared_anchors")
    marks = mark_table(near.where("mark is not null").select("mark"))
    ends = _joined(docs.mapInArrow(_run_rows(length, marks), _SHARED_SCHEMA), "shared_runs")
    return near.unionByName(ends).where("doc_id is not null").drop("mark")


def repeated_passages(docs: DataFrame, percent: int = 80, min_words: int = 20) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that another document with a smaller id holds too.

    One row per passage: doc_id, start and length (bytes of the UTF-8 text) and
    kept_doc_id, the smallest id found among the earlier documents that hold it or a part of it.
    Every run of ``min_words`` or more words that an earlier document holds too is
    found from its first to its last word, wherever it stands in its lines. Paragraphs
    of eight words or more match at a Jaccard similarity of ``percent`` or more of their
    five-word shingles. Overlapping and adjoining passages of a document are one, and
    shorter equal pieces can be a part of one. Words are compared with A-Z in lower case.
    Repeats within one document stay. Null and empty texts and null ids have no passages.
    Rows of one doc_id count as one document."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    found = similar_paragraphs(docs, percent).unionByName(shared_runs(docs, min_words))

    in_order = Window.partitionBy("doc_id").orderBy("word", "words")
    before = F.max(F.col("word") + F.col("words")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        found.withColumn("opens", F.when(F.col("word") <= before, 0).otherwise(1))
        .withColumn("passage", F.sum("opens").over(in_order))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            (F.max(F.col("start") + F.col("length")) - F.min("start")).alias("length"),
            (F.max(F.col("word") + F.col("words")) - F.min("word")).alias("n_words"),
            F.min("kept_doc_id").alias("kept_doc_id"),
        )
        .where(F.col("n_words") >= min_words)
        .drop("passage")
    )


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the ``passages`` (doc_id, start, length) cut out of the texts.

    A cut leaves a line break. Documents that lose a passage and have no word left go;
    all others stay, and n_chars, if there, is counted anew for those that were cut.
    Rows of one doc_id should have one text, or the cuts of each are made in all of them."""
    # Longer than any name in use, and so a new one.
    added = max(docs.columns, key=len) + "_spans"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column(added).to_pylist()):
                raw, at, parts = text.encode(), 0, []
                for span in sorted(spans, key=lambda s: s["start"]):
                    parts.append(raw[at : span["start"]].strip(b" "))
                    at = span["start"] + span["length"]
                parts.append(raw[at:].strip(b" "))
                texts.append(b"\n".join(p for p in parts if p.strip()).decode("utf-8", "ignore"))
            index = batch.schema.get_field_index("text")
            yield batch.set_column(index, "text", pa.array(texts, pa.string())).drop_columns([added])

    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias(added))
    marked = docs.join(spans, "doc_id", "left").select(*docs.columns, added)
    changed = marked.where(F.col(added).isNotNull()).mapInArrow(cut, docs.schema).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return marked.where(F.col(added).isNull()).drop(added).unionByName(changed)
