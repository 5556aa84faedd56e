"""Token ids of many texts, each distinct chunk of text encoded once per worker."""

from __future__ import annotations

import os
from array import array
from string import punctuation
from unicodedata import is_normalized

import numpy as np

#: Distinct chunks that a worker remembers; beyond that it starts afresh.
REMEMBERED = 400_000
#: Byte-level vocabularies write these bytes as the characters from U+0100 on, all others as themselves.
_UNPRINTED = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_WRITTEN = {byte: 0x100 + k for k, byte in enumerate(_UNPRINTED)}
_ENCODERS: dict[str, "ChunkEncoder"] = {}


def _is_plain_word(chunk: str) -> bool:
    """Whether all of ``chunk`` is lower-case letters that the tokenizer neither changes nor parts.

    Beyond Greek and Cyrillic this is left to the tokenizer, as are capitals: the small form
    of some is a letter and a mark, which belongs to the punctuation after it."""
    if chunk.isascii():
        return chunk.isalpha()
    return max(chunk) < "\u0530" and chunk.isalpha() and chunk == chunk.lower() and is_normalized("NFC", chunk)


class ChunkEncoder:
    """Encodes with a tokenizer file that ignores case and whose tokens never span white space.

    Such a tokenizer encodes a text as the chain of its chunks between blanks and
    line breaks, so a chunk met before needs no second encoding. It also parts letters
    and the marks after them, so both are encoded apart. Lower-case letters are one word
    to it, which goes to its byte-level merges directly; it encodes other chunks itself."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str | None], end: int) -> list[np.ndarray]:
        """The ids of each text, then the id ``end``; a null text has only ``end``."""
        # Lower-casing bytes changes A-Z only, which the tokenizer does as well.
        chunks = [(t or "").encode().lower().decode().replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        unmet = set().union(*chunks) - self.known.keys()
        heads = {c: c.rstrip(punctuation) for c in unmet}
        marked = {c: len(head) for c, head in heads.items() if head != c and _is_plain_word(head)}
        parts = {c[:n] for c, n in marked.items()} | {c[n:] for c, n in marked.items()}
        new, merge = [], self.tokenizer.model.tokenize
        for chunk in (unmet - marked.keys() | parts) - self.known.keys():
            if _is_plain_word(chunk):
                word = chunk if chunk.isascii() else chunk.encode().decode("latin-1").translate(_WRITTEN)
                self.known[chunk] = array("I", [token.id for token in merge(word)]).tobytes()
            else:
                new.append(chunk)
        for lo in range(0, len(new), 1000):
            some = new[lo : lo + 1000]
            for chunk, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[chunk] = np.array(found.ids, "<u4").tobytes()
        for chunk, n in marked.items():
            self.known[chunk] = self.known[chunk[:n]] + self.known[chunk[n:]]
        tail = np.array([end], "<u4").tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, c)) + tail, "<u4") for c in chunks]


def encoder(path: str) -> ChunkEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ChunkEncoder(path)
    return _ENCODERS[path]
