"""Secret scans, fill-in-the-middle texts and prefix trees against plain versions on small rows.

All texts, credentials, keys and conversations are made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import infill, secret_scan, tours
from farebox.llm.code_points import CodePoints
from farebox.llm.prefix_trie import prefix_trie

ODD = [None, "", " \n ", "one", "Ünï 漢字 \U0001f600", "é" * 5000, "a" * 40_000, "x " * 9_000, "<P> here", "\x00 null  "]


def frame(spark, texts):
    """Texts as documents with extra columns that an operator may use as names itself."""
    return spark.createDataFrame([(i, t, "s", 5) for i, t in enumerate(texts)], "doc_id long, text string, spans string, form int")


def der(tag: int, content: bytes) -> bytes:
    n = len(content)
    return bytes([tag]) + (bytes([n]) if n < 128 else b"\x82" + n.to_bytes(2, "big")) + content


RNG = random.Random(5)
NUMBER = [der(2, b"\x01" + RNG.randbytes(60)) for _ in range(8)]
RSA_KEY = der(0x30, der(2, b"\0") + b"".join(NUMBER))
WRAPPED_KEY = der(0x30, der(2, b"\0") + der(0x30, der(6, b"\x2b\x65\x70")) + der(4, der(4, RNG.randbytes(32))))
CERTIFICATE = der(0x30, der(0x30, b"".join(NUMBER)) + der(0x30, der(6, b"\x2b\x65\x70")) + der(3, RNG.randbytes(64)))


def sized(data: bytes) -> bytes:
    return len(data).to_bytes(4, "big") + data


OPENSSH_KEY = b"openssh-key-v1\0" + sized(b"none") * 2 + sized(b"") + (1).to_bytes(4, "big") + sized(RNG.randbytes(51)) + sized(RNG.randbytes(136))


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def url64(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


def pem(data: bytes, line: str = "\n") -> str:
    code = b64(data)
    return f"-----BEGIN PRIVATE KEY-----{line}{line.join(code[k : k + 64] for k in range(0, len(code), 64))}{line}-----END PRIVATE KEY-----"


def token(algorithm: str, size: int) -> str:
    return ".".join(map(url64, (json.dumps({"alg": algorithm}).encode(), b'{"sub": "me"}', RNG.randbytes(size))))


@pytest.mark.parametrize("key", [RSA_KEY, WRAPPED_KEY, OPENSSH_KEY])
def test_keys_are_confirmed_by_their_structure(key):
    for text in (b64(key), pem(key), pem(key, "\r\n"), pem(key, "\\n"), key.hex(), b64(pem(key).encode())):
        found = [s for s in secret_scan.secret_spans(f"see {text} there".encode()) if s[0] == "private_key"]
        assert len(found) == 1, text
    damaged = key[:20] + key[21:]
    for text in (b64(damaged), pem(damaged), damaged.hex(), b64(CERTIFICATE), b64(RNG.randbytes(300))):
        assert not [s for s in secret_scan.secret_spans(text.encode()) if s[0] == "private_key"]


def test_tokens_need_a_header_and_a_fitting_signature():
    def found(text):
        return [s for s in secret_scan.secret_spans(text.encode()) if s[0] == "signed_token"]

    assert found(token("HS256", 32)) and found("Bearer " + token("RS256", 256) + ".") and found(token("ES384", 96))
    assert not found(token("HS256", 31)) and not found(token("none", 32)) and not found("eyes.are.everywhere")
    assert not found(".".join(map(url64, (b'["alg"]', b"{}", b"x" * 32))))


def plain_secrets(text: str) -> list[str]:
    """The pattern kinds by characters, one match after the other."""
    spans = []
    patterns = {
        "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+",
        "hex": r"[0-9a-f]+",
    }
    for order, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text, re.ASCII):
            if {"assign": lambda: m[1].isascii() and len(m[2]) >= 6, "access": lambda: len(m[0]) >= 20, "hex": lambda: len(m[0]) >= 24}[kind]():
                spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(spans)]


def test_patterns_match_a_plain_search(spark):
    rng = random.Random(3)
    pieces = ["password", "PASSWD", "Secret", "token", "api_key", "APIKEY", "=", ":", " = ", '": "', "'", " ", "\n", "é", "漢", "AKIA", "AKIA" + "Q7" * 8,
              "AKIA" + "Z" * 15, "0a1b2c3d" * 3, "f" * 23, "hunter2", "abc", "x.y/z+1==", "-", "\U0001f600"]  # made up
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 60))) for _ in range(400)] + ODD + ["token=token:abcdefgh", b64(RSA_KEY)]
    found = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.spans] for r in secret_scan.find_secrets(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s.split(":")[0] in secret_scan.PATTERN_KINDS] == plain_secrets(text or ""), text
    assert found[len(texts) - 1][-1].startswith("private_key:0:")


def plain_infill(doc_id: int, text: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n, digest = len(units), hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infill_matches_a_plain_version_and_can_be_undone(spark):
    rng = random.Random(8)
    letters = "abcXYZ  .,<>PSM09\n\tßé漢字\U0001f600"
    texts = ["".join(rng.choice(letters) for _ in range(rng.choice([1, 2, 5, 60, 9000]))) for _ in range(300)] + ODD
    made = infill.fill_in_middle(frame(spark, texts)).withColumn("before", infill.original_text(F.col("text"), F.col("form")))
    rows = made.orderBy("doc_id").collect()
    assert [(r.n_units, r.form, r.prefix_chars, r.middle_chars, r.text) for r in rows] == [plain_infill(i, t or "") for i, t in enumerate(texts)]
    assert [r.before for r in rows] == [t or "" for t in texts] and {r.form for r in rows} == {"plain", "psm", "spm"}
    twice = spark.createDataFrame([(None, "ab cd"), (None, "ab cd")], "doc_id long, text string")
    assert len({(r.form, r.text) for r in infill.fill_in_middle(twice).collect()}) == 1


def test_code_points_both_ways():
    for text in ("", "plain", "é", "aé漢b\U0001f600c" * 50):
        raw = np.frombuffer(text.encode(), np.uint8)
        at = np.cumsum([0, *(len(c.encode()) for c in text)])
        index = CodePoints(raw)
        assert index.chars(at).tolist() == list(range(len(text) + 1)) and index.bytes(np.arange(len(text) + 1)).tolist() == at.tolist()


def plain_trie(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for k in range(len(turns) + 1):
            members[turns[:k]].append(c)
    for node in members:
        children[node[:-1]] += [node] if node else []
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"") + sum(saved[c] for c in children[node])
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(str(c) for c in m if conversations[c] == n).encode()).hexdigest())
        for n, m in members.items()
    )


def trie_rows(found) -> list[tuple]:
    rows = found.select("conv_id", "depth", F.coalesce("parent_conv_id", F.lit(-1)), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return sorted(map(tuple, rows.collect()))


@pytest.mark.parametrize("arcs_at_once", [tours.CHUNK, 16])
def test_trie_matches_a_plain_version(spark, monkeypatch, arcs_at_once):
    monkeypatch.setattr(tours, "CHUNK", arcs_at_once)
    monkeypatch.setattr(tours, "BLOCK", 32)
    rng = random.Random(1)
    talk = {0: tuple(("user", f"long {k}") for k in range(700)), 1: tuple(("user", f"long {k}") for k in range(650)), 2: (), 90: ()}
    for c in range(3, 70):
        talk[c] = tuple((rng.choice(["user", ""]), rng.choice(["", "é", "yes", "no"])) for _ in range(rng.randint(1, 6)))
    turns = [(c, None if k == 0 else k, role or None, text or None, "extra") for c, t in talk.items() for k, (role, text) in enumerate(t)]
    rng.shuffle(turns)
    turns.append((None, 1, "user", "of no conversation", "extra"))
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in talk] + [(None,), (2,)], "conv_id long")
    assert trie_rows(prefix_trie(table, ids)) == plain_trie(talk)


def test_trie_of_nothing_and_of_repeated_rows(spark):
    table = spark.createDataFrame([(5, 1, "user", "hi")] * 3, "conv_id long, turn int, role string, text string")
    assert trie_rows(prefix_trie(table)) == plain_trie({5: (("user", "hi"),) * 3})
    assert trie_rows(prefix_trie(table.where("false"))) == []
    assert secret_scan.find_secrets(frame(spark, ["x"]).where("false")).count() == 0
    assert infill.fill_in_middle(frame(spark, ["x"]).where("false")).count() == 0
