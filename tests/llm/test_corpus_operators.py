"""Corpus operators against brute force, exact round trips and held-out labels on small rows.

All texts, vectors and labels are made up for these tests, the damaged archives too."""

from __future__ import annotations

import gzip
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farebox.config import work_dir
from farebox.llm import language, neighbours, ngram_join, packing, passages, quality_rules, segmentation, token_files, toxicity, warc
from farebox.llm.graph import connected_components

ODD = [None, "", " \n ", "one", "one two", "Ünï 漢字 \U0001f600", "a" * 40_000, "x " * 9_000]
ITEMS = [random.Random(1).choice("bcdfgklmnprst") + v + c + str(k % 7) * (k % 3 == 0) for k, (v, c) in enumerate((v, c) for v in "aeiou" for c in "bdfgklmnprst")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(ITEMS) for _ in range(n))


def frame(spark, texts):
    """Texts as documents with extra columns that an operator may use as names itself."""
    rows = [(i, t, "s", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, key string")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (200, 150)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 140)} | {150: 150, 200: 150}


def test_ngram_components_match_brute_force(spark):
    texts = list(ODD) + ["ONE"]
    for seed in range(12):
        words = prose(seed, 60 + 10 * seed).split()
        for edits in range(6):
            copy = list(words)
            for e in range(edits):
                copy[random.Random(seed * 10 + e).randrange(len(copy))] = "edit" + str(e)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = ngram_join.ngram_components(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in found] == [(i, len(s), label[i]) for i, s in enumerate(sets)]


def test_tiles_of_a_large_block_lose_no_link(spark, monkeypatch):
    base = prose(3, 200).split()
    texts = [" ".join(base[:k] + [f"edit{k}"] + base[k + 1 :]) for k in range(30)]
    monkeypatch.setattr(ngram_join, "TILE_NGRAMS", 1000)
    assert {r.component_id for r in ngram_join.ngram_components(frame(spark, texts)).collect()} == {0}


def test_repeated_passages(spark):
    shared = prose(50, 60)
    texts = [f"{prose(1, 80)} {shared} {prose(2, 50)}", f"{prose(3, 40)} {shared.upper()} {prose(4, 70)}", prose(5, 200), *ODD, None]
    found = passages.repeated_passages(frame(spark, texts)).collect()
    assert [(r.doc_id, r.kept_doc_id) for r in found] == [(1, 0)]
    cut = texts[1].encode()[found[0].start : found[0].start + found[0].length].decode()
    assert cut in shared.upper() and found[0].n_words == len(cut.split()) >= 20
    docs = frame(spark, texts)
    left = {r.doc_id: r.text for r in passages.without_passages(docs, passages.repeated_passages(docs)).collect()}
    assert left[0] == texts[0] and left[2] == texts[2] and cut not in left[1] and len(left) == len(texts)


def test_passages_inside_lines_are_found_whole(spark):
    lengths = [20, 21, 25, 33, 51, 51, 51, 80]
    shared = [prose(700 + k, n) for k, n in enumerate(lengths)]
    sources = [f"{prose(2 * k, 30)} before{k} {s} after{k} {prose(2 * k + 1, 30)}" for k, s in enumerate(shared)]
    copies = [f"{prose(300 + k, 40)} ahead{k} {s} behind{k} {prose(400 + k, 20)}" for k, s in enumerate(shared)]
    found = passages.repeated_passages(frame(spark, sources + copies)).orderBy("doc_id").collect()
    assert [(r.doc_id - len(shared), r.kept_doc_id, r.n_words) for r in found] == [(k, k, n) for k, n in enumerate(lengths)]
    assert [copies[k].encode()[r.start : r.start + r.length].decode() for k, r in enumerate(found)] == shared


def test_every_shared_run_is_found(spark):
    """All words in a run of 20 that an earlier text holds too, and no others, against a search of all runs."""
    rng = random.Random(12)
    phrases = [prose(2000 + k, rng.choice([8, 9, 12, 15, 19, 20, 24, 31, 32, 33, 45, 70])).split() for k in range(14)]
    texts = []
    for k in range(60):
        words = prose(3000 + k, 15).split()
        for _ in range(rng.randint(1, 5)):
            phrase = rng.choice(phrases)
            a, b = sorted(rng.sample(range(len(phrase) + 1), 2)) if rng.random() < 0.3 else (0, len(phrase))
            words += phrase[a:b] + [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([0, 1, 4, 90]))]
        texts.append(" ".join(words))
    first, want = {}, []
    for k, text in enumerate(texts):
        words = text.split()
        runs = [tuple(words[i : i + 20]) for i in range(len(words) - 19)]
        covered = {j for i, run in enumerate(runs) if first.get(run, k) < k for j in range(i, i + 20)}
        for run in runs:
            first.setdefault(run, k)
        spots = [i for i in sorted(covered) if i - 1 not in covered]
        want += [(k, i, next(j for j in range(i, len(words) + 1) if j not in covered) - i) for i in spots]
    found = passages.shared_runs(frame(spark, texts), 20).collect()
    covered = {(r.doc_id, w) for r in found for w in range(r.word, r.word + r.words)}
    assert covered == {(k, w) for k, i, n in want for w in range(i, i + n)} and len(want) > 30
    assert all(r.kept_doc_id < r.doc_id for r in found)


def test_bands_reach_the_recall_and_leave_unrelated_paragraphs_alone():
    for similarity in (0.5, 0.8, 0.9):
        bands, rows = passages.tune_bands(similarity)
        assert 1 - (1 - similarity**rows) ** bands >= 0.998 and 1 - (1 - 0.1**rows) ** bands <= 0.01


def test_cutting_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "a b c d", "y"), (3, None, "z")], "doc_id long, text string, spans string")
    cut = passages.without_passages(docs, spark.createDataFrame([(2, 0, 3), (1, 0, 5)], "doc_id long, start int, length int"))
    assert sorted(map(tuple, cut.collect())) == [(2, "c d", "y"), (3, None, "z")]


def test_packing_covers_every_token_once(spark):
    from tokenizers import Tokenizer

    path, texts = tokenizer("word_bpe_49k.json"), [*ODD, "Stop, ..., don't. A.B", *(prose(k, 37 * k) for k in range(40))]
    pieces = packing.pack(frame(spark, texts), path, width=256).toPandas()
    plain = Tokenizer.from_file(path)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = plain.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        assert np.concatenate(own["ids"].tolist()).tolist() == ids and set(own["doc_tokens"]) == {len(ids)}
        assert own["start"].tolist() == np.cumsum([0, *own["length"]])[:-1].tolist()
    assert pieces["doc_id"].nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        total = own["length"].sum()
        assert own["offset"].tolist() == np.cumsum([0, *own["length"]])[:-1].tolist()
        assert total <= 256 and total & (total - 1) == 0


def test_ids_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    from farebox.llm.tokens import encoder

    rng = random.Random(6)
    texts = ["İKİ. İki, iki.", "ΟΔΟΣ. ς", "e\u0301. E\u0301!", "don't, cats' 'tis", "\u00a0. a\u00a0b", "ﬁne. ǅ. ß.", "a\u0307.", "१२. ٣."]
    planes = [(0x20, 0x7F), (0x20, 0x7F), (0xA0, 0x530), (0x300, 0x370), (0x530, 0x3000), (0x4E00, 0x4F00), (0x1F300, 0x1F700)]
    for _ in range(3000):
        texts.append("".join(rng.choice([" ", ".", "'", "\n", *(chr(rng.randrange(*rng.choice(planes))) for _ in range(3))]) for _ in range(rng.randint(1, 30))))
    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    for text, ids in zip(texts, encoder(path).encode(texts, 1)):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids + [1], text


def test_token_files_hold_all_texts(spark):
    from tokenizers import Tokenizer

    texts, path = [*ODD, "one two, three"], work_dir(spark, "token_test")
    token_files.write_token_files(frame(spark, texts), tokenizer("word_bpe_49k.json"), path)
    counts = [r.n_tokens for r in token_files.document_token_counts(spark, path, token_files.SEPARATOR).collect()]
    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    assert sorted(counts) == sorted(len(plain.encode(t or "", add_special_tokens=False).ids) for t in texts)


def test_token_counts_across_block_edges(spark, tmp_path):
    rng = np.random.default_rng(2)
    sizes = [0, 5, 0, 40, 1, 17, 200, 0, 3]
    tokens = np.concatenate([np.append(rng.integers(2, 900, n), 1) for n in sizes] + [np.full(6, 9)]).astype("<u2")
    (tmp_path / "a.bin").write_bytes(tokens.tobytes())
    (tmp_path / "b.bin").write_bytes(b"")
    for block in (8, 64, 1 << 20):
        found = token_files.document_token_counts(spark, str(tmp_path), 1, block_bytes=block).orderBy("document").collect()
        assert [(r.document, r.n_tokens, r.closed) for r in found] == [(i, n, i < len(sizes)) for i, n in enumerate([*sizes, 6])]
        assert [r.first_token for r in found] == np.cumsum([0, *(n + 1 for n in sizes)]).tolist()


def test_archives_round_trip_and_salvage(spark):
    html = [None, "", "short", "é" * 80, "é" * 80, "<p>WARC/1.1\r\n\r\n</p>" * 9]
    pages = spark.createDataFrame([(i, f"http://x/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = work_dir(spark, "warc_test")
    warc.write_pages(pages.coalesce(1), path)
    rows = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == len(html) and all(r.problem is None for r in rows.values())
    assert rows["<urn:page:4>"].refers_to == "<urn:page:3>" and rows["<urn:page:4>"].payload_bytes == 160
    assert all(rows[f"<urn:page:{i}>"].payload == (h or "").encode() for i, h in enumerate(html) if i != 4)

    data = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(path).collect())
    whole = list(warc.salvage(data))
    hurt = bytearray(data)
    hurt[whole[2]["offset"] + whole[2]["length"] - 6] ^= 1
    found = list(warc.salvage(b"junk" + bytes(hurt[:-3])))
    assert [r.get("problem") is not None for r in found] == [True, False, False, True, False, False, True]
    assert sum(r["length"] for r in found) == len(data) + 1
    members = [gzip.compress(data[r["offset"] : r["offset"] + r["length"]]) for r in whole]
    members[1] = members[1][:40]
    assert [r.get("problem") is not None for r in warc.salvage(b"".join(members))] == [False, True, False, False, False, False]


def test_quality_rules(spark):
    clean = ". ".join(prose(k, 12) for k in range(6))
    texts = [clean, clean.upper(), clean.replace(" ", "*** "), " ".join(w + " " + w for w in clean.split()), clean + " " + clean, *ODD]
    found = quality_rules.apply_rules(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in found] == [True] + [False] * (len(texts) - 1)
    assert found[4].n_repeat_words == 2 * len(clean.split()) and found[4].base_failed
    assert quality_rules.passing(frame(spark, texts)).count() == 1
    lines = quality_rules.apply_rules(frame(spark, ["a b\n\na b\n\n a b\na b"])).first()
    assert (lines.n_dup_lines, lines.n_words, lines.word_chars) == (2, 8, 8)
    every = list(quality_rules.RULES)
    assert (quality_rules.passes(pa.array(texts), every) == quality_rules.passes(pa.array(texts), every[::-1])).all()


def test_capitals_are_counted_among_letters_of_all_scripts():
    texts = ["NATO " + "слово и дело " * 9, "NATO " + "λόγος και " * 9, "NATO " + "كلمة " * 9, "漢字 \U0001f600 ok", None, "СЛОВО И ДЕЛО nato", "NATO and", "NATO an"]
    found = quality_rules.mostly_capitals(quality_rules.Words(pa.array(texts), lower=False))
    assert found.tolist() == [False] * 5 + [True, True, True]


def test_toxicity_learns_sentences_from_document_labels(spark):
    def text(k, toxic):
        sentences = [prose(100 * k + i, 9) + "." for i in range(8)]
        if toxic:
            sentences[k % 8] = prose(k, 4) + " villain " + prose(k + 1, 4) + "."
        return " ".join(sentences)

    labels = [k % 3 == 0 for k in range(240)]
    texts = [text(k, toxic) for k, toxic in enumerate(labels)]
    docs = frame(spark, texts + ODD)
    known = spark.createDataFrame([(k, int(v)) for k, v in enumerate(labels) if k < 160] + [(161, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, known)
    found = toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
    held = range(160, 240)
    assert np.mean([(found[k].score >= 0.5) == labels[k] for k in held]) > 0.95
    assert all("villain" in texts[k][found[k].worst_start :][: found[k].worst_length] for k in held if labels[k])
    assert all(0 <= r.score < 0.5 for r in found[240:]) and len(found) == len(texts) + len(ODD)
    nothing = toxicity.train(docs, known.where("false"))
    assert toxicity.score_toxicity(docs, nothing).agg(F.max("score")).first()[0] < 0.5


def test_languages_of_texts_and_spans(spark):
    def words(seed, letters):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(40))

    alphabets = {"aa": "abcdef", "bb": "ghijkl", "ru": "абвгде"}
    rows = [(i, words(i, alphabets[lang]), lang) for i, lang in enumerate(["aa", "bb", "ru"] * 20)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = words(900, "abcdef") + " " + words(901, "ghijkl") + " " + words(902, "абвгде")
    found = language.identify_languages(frame(spark, [r[1] for r in rows[:9]] + [None, "", "12 -- !", "3 × 4 ÷ 5", mixed]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:13]] == ["aa", "bb", "ru"] * 3 + ["und"] * 4
    spans = language.identify_languages(frame(spark, [mixed]), model, spans=True).orderBy("start").collect()
    assert [s.lang for s in spans] == ["aa", "bb", "ru"]
    unlearned = language.train(spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, lang string"))
    assert [(r.lang_pred, r.score) for r in language.identify_languages(frame(spark, [mixed, None]), unlearned).collect()] == [("und", 0.0)] * 2
    assert language.identify_languages(frame(spark, [mixed]), unlearned, spans=True).count() == 0


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(700, 8)).round(3)
    x[100:160] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [None] + [1.0] * 7), (903, [float("nan")] * 8), (904, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = neighbours.nearest(vectors.where("vec_id % 50 = 0"), vectors, k=10).orderBy("query_id", "rank").toPandas()
    hits = 0
    for q in range(0, 700, 50):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(700), distance)) if i != q][:10]
        own = found[found["query_id"] == q]
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own["score"], distance[own["vec_id"]], atol=1e-12)
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * 140
    assert neighbours.nearest(vectors.where("vec_id < 3"), vectors.where("vec_id < 3"), k=10).count() == 6


def test_search_finds_most_neighbours_in_many_dimensions():
    x = np.random.default_rng(8).normal(size=(24_000, 64))
    forest, asked = neighbours.grow(x[:20_000]), x[-60:]
    distance = (x**2).sum(axis=1) - 2 * asked @ x.T
    best = np.argsort(distance, axis=1)[:, 1:11]
    found = [np.isin(forest.leaves(x[rows]), leaves).any(axis=1).mean() for rows, leaves in zip(best, forest.search(asked))]
    assert np.mean(found) >= 0.9


@pytest.fixture(scope="module")
def lattice():
    return segmentation.PieceLattice(tokenizer("piece_bpe_32k.model"))


def test_best_segmentations_match_all_paths(lattice):
    def paths(word, at=0):
        if at == len(word):
            yield 0.0, ()
        for end in range(at + 1, len(word) + 1):
            piece = lattice.pieces.get(word[at:end])
            for score, rest in paths(word, end) if piece else ():
                yield score + piece[1], (piece[0], *rest)

    for text in ("the lattice", "band on"):
        words = lattice.normalize(text)
        want = sorted((p[0] for p in paths(words)), reverse=True)[:6]
        found = lattice.segment(text, 6)
        assert [s for s, _ in found] == pytest.approx(want) and len({ids for _, ids in found}) == 6


def test_segmentations_decode_to_their_text(spark):
    texts = [*ODD, "  two  blanks ", "tab\tand\nline"]
    found = segmentation.best_segmentations(frame(spark, texts), tokenizer("piece_bpe_32k.model"), n=3).collect()
    assert all(r.round_trip for r in found) and {r.doc_id for r in found} == set(range(len(texts)))


def test_empty_tables(spark):
    none = frame(spark, ["x"]).where("false")
    assert ngram_join.ngram_components(none).count() == passages.repeated_passages(none).count() == 0
    assert packing.pack(none, tokenizer("word_bpe_49k.json")).count() == quality_rules.apply_rules(none).count() == 0
    model = language.train(none.withColumn("lang", F.lit("en")))
    assert language.identify_languages(none, model).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert neighbours.nearest(vectors, vectors).count() == 0
