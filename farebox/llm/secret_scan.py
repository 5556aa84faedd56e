"""Secrets in texts: credentials by their form, keys and signed tokens by their structure.

Passwords that are assigned, access key ids and long hex strings are recognised by
patterns. Base64 and hex strings that may hold more are decoded and reported only if
what they decode to is a private key or a signed token: the nested lengths of a DER or
OpenSSH encoding must fill it exactly, a token needs a JSON header that names a
signature algorithm and a signature of that algorithm's length.
"""

from __future__ import annotations

import binascii
import json
import re
from base64 import b64decode, urlsafe_b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.code_points import CodePoints
from farebox.llm.words import slices

#: Kinds by pattern, and then those that a decoded structure confirms; spans that start together come in this order.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")
SCHEMA = "array<struct<kind: string, start: long, end: long>>"

_ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(rb"[0-9a-f]{24,}")
_KEY_HEX = re.compile(rb"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
_BREAK = rb"(?:\r?\n|\\n)"
#: Base64 on one line, or on lines of one length with a shorter last one. Its first
#: letters are those of a DER sequence, an OpenSSH key or a PEM header.
_BASE64 = re.compile(
    rb"(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?=M[A-P]|b3Bl|LS0t)(?:(?:[A-Za-z0-9+/]{60,80}" + _BREAK + rb")+[A-Za-z0-9+/]{1,80}|[A-Za-z0-9+/]{40,})={0,2}"
)
_TOKEN = re.compile(rb"(?<![A-Za-z0-9_-])(e[yw][A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
#: A text without any of these has no secret of any kind.
_HINT = "(?i)passw|secret|token|api_?key|akia|[0-9a-f]{24}|[a-z0-9+/]{40}|e[yw][a-z0-9_-]+[.]"
#: Bytes of a signature; RSA signatures are as long as the key, 128 bytes or more.
_SIGNATURES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES384": 96, "ES512": 132, "EdDSA": 64}
#: How the identifiers of password-based encryption start, which an encrypted key names.
_ENCRYPTION = bytes.fromhex("2a864886f70d01")
_INTEGER, _OCTETS, _OID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _elements(data: bytes) -> list[tuple[int, bytes]]:
    """Tags and contents of the DER elements that fill ``data``; ValueError if their lengths don't."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            raise ValueError("element cut off")
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                raise ValueError("no length")
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            raise ValueError("element longer than its parent")
        found.append((tag, data[at : at + size]))
        at += size
    return found


def _is_der_key(data: bytes) -> bool:
    """Whether ``data`` is a private key in one of the DER forms (PKCS #1, PKCS #8 plain or encrypted, SEC 1, DSA)."""
    outer = _elements(data)
    if len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    inner = _elements(outer[0][1])
    tags = [tag for tag, _ in inner]
    if tags[:2] == [_INTEGER, _OCTETS]:
        return inner[0][1] == b"\x01" and len(inner[1][1]) >= 16
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        return [tag for tag, _ in _elements(inner[1][1])][:1] == [_OID]
    if tags == [_SEQUENCE, _OCTETS]:
        return _elements(inner[0][1])[:1] != [] and _elements(inner[0][1])[0][1].startswith(_ENCRYPTION)
    return tags in ([_INTEGER] * 9, [_INTEGER] * 6) and inner[0][1] in (b"\x00", b"\x01")


def _is_openssh_key(data: bytes) -> bool:
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return False
    at, counted = len(magic), None
    fields = 0
    while at < len(data):
        if fields == 3 and counted is None:
            counted, at = int.from_bytes(data[at : at + 4], "big"), at + 4
            continue
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        fields += 1
    # Cipher, key derivation and its options, the public keys, the private block.
    return at == len(data) and counted is not None and fields == 4 + counted


def is_private_key(data: bytes, depth: int = 2) -> bool:
    """Whether ``data`` encodes a private key, also as the base64 text of one, ``depth`` times over."""
    try:
        if data[:1] == b"0":
            return _is_der_key(data)
    except ValueError:
        return False
    if data.startswith(b"-----BEGIN") and depth:
        return any(is_private_key(decoded, depth - 1) for _, _, decoded in _decoded(data))
    return _is_openssh_key(data)


def _decoded(text: bytes) -> Iterator[tuple[int, int, bytes]]:
    """What the base64 and hex strings of ``text`` decode to, with their positions."""
    for match in _BASE64.finditer(text):
        code = re.sub(_BREAK, b"", match[0]).rstrip(b"=")
        if len(code) % 4 != 1:
            yield match.start(), match.end(), b64decode(code + b"=" * (-len(code) % 4))
    for match in _KEY_HEX.finditer(text):
        yield match.start(), match.end(), binascii.unhexlify(match[0])


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Whether a token's first and last part are a header that names an algorithm and a signature that fits it."""
    try:
        head, signed = (urlsafe_b64decode(part + b"=" * (-len(part) % 4)) for part in (header, signature))
        algorithm = json.loads(head)["alg"]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    if not isinstance(algorithm, str):
        return False
    return len(signed) == _SIGNATURES.get(algorithm) or algorithm[:2] in ("RS", "PS") and len(signed) >= 128


def secret_spans(text: bytes) -> list[tuple[str, int, int]]:
    """Kind, start and end (bytes) of the secrets in a UTF-8 text, by start and then by kind."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    found += [("private_key", start, end) for start, end, data in _decoded(text) if is_private_key(data)]
    found += [("signed_token", m.start(), m.end()) for m in _TOKEN.finditer(text) if is_signed_token(m[1], m[3])]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in the whole texts of ``docs`` (doc_id, text).

    One row per row of ``docs``: doc_id and ``spans``, an array of kind, start and end in
    code points (end exclusive), by start and then in the order of ``KINDS``. Spans of
    one kind don't overlap, those of different kinds may. A null or empty text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches):
            spans = [[] for _ in range(batch.num_rows)]
            texts = batch.column("text")
            for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _HINT), False)).tolist():
                raw = texts[i].as_buffer()
                if found := secret_spans(raw.to_pybytes()):
                    kinds, starts, ends = zip(*found)
                    places = CodePoints(np.frombuffer(raw, np.uint8)).chars(np.array([starts, ends])).tolist()
                    spans[i] = [{"kind": k, "start": s, "end": e} for k, s, e in zip(kinds, *places)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, spans {SCHEMA}")
