"""Token ids of whole texts with the ``tokenizers`` library, each distinct word encoded once per worker.

Byte-pair encoding a word takes longer than looking it up, and most words of a
corpus repeat. A text is cut before the space in front of a word, around line
breaks, and between a word and the punctuation after it. Tokenizers that split at
white space and between letters and punctuation before merging (the usual
byte-level and end-of-word vocabularies) never merge across these places, so the
parts' ids in a row are the text's ids.
"""

from __future__ import annotations

import functools
import re

import numpy as np
from tokenizers import Tokenizer

SPACE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the space before it; a run of white space up to that space.
_PARTS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
_BLANK = re.compile(f"[{SPACE}]")
_TAIL = re.compile(r"(?<=[^\W\d_])[!-&(-/:-@\[-`{-~]+\Z")


class _Words(dict):
    """The ids of each part, as little-endian 32-bit bytes. ``before`` stands in front of every part."""

    def __init__(self, tokenizer: Tokenizer, before: str = "", plain: _Words | None = None, most: int = 800_000):
        self.tokenizer, self.before, self.plain, self.most = tokenizer, before, plain, most

    def __missing__(self, part: str) -> bytes | None:
        if len(self) >= self.most:
            self.clear()
        self[part] = ids = self._ids(part)
        return ids

    def _ids(self, part: str) -> bytes | None:
        if self.plain is not None:
            if part[:1] == "\n" and len(part) > 1 and not _BLANK.search(part, 1):
                return self.plain["\n"] + self.plain[part[1:]]
            if not part or _BLANK.search(part):
                return None
        tail = _TAIL.search(part)
        if tail:
            return self[part[:tail.start()]] + (self if self.plain is None else self.plain)[tail[0]]
        return np.array(self.tokenizer.encode(self.before + part, add_special_tokens=False).ids, "<u4").tobytes()


class Encoder:
    """Encodes texts with the tokenizer stored at ``path``, special tokens inside a text as the library does."""

    def __init__(self, path: str):
        self.tokenizer = tokenizer = Tokenizer.from_file(path)
        self.size = tokenizer.get_vocab_size()
        added = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(added), re.IGNORECASE) if added else None
        self.plain = _Words(tokenizer)
        self.spaced = _Words(tokenizer, " ", self.plain)

    def __call__(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.special and self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.replace("\n", " \n").split(" ")
        if not _BLANK.search(first):
            try:
                return (self.plain[first] if first else b"") + b"".join(map(self.spaced.__getitem__, rest))
            except TypeError:  # white space in a row: where it is cut depends on what follows
                pass
        return b"".join(map(self.plain.__getitem__, _PARTS.findall(text)))


@functools.cache
def encoder(path: str) -> Encoder:
    """The encoder for ``path``, kept for the life of the worker process."""
    return Encoder(path)
