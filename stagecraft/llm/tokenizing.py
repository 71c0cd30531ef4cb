"""Token ids of whole texts from a ``tokenizers`` vocabulary file.

Tokenizers treat the parts of a text between certain places independently, so
each distinct part is encoded once per worker and looked up afterwards; the ids
are those of encoding the whole text at once. A text in which special tokens are
written out is encoded as one part.
"""

from __future__ import annotations

import re
import sys
import types
from array import array
from collections.abc import Iterable

from tokenizers import Tokenizer

#: Distinct parts remembered by a worker before it starts afresh.
CACHE_PARTS = 1_000_000

#: White space for Python that splitting rules may take for ordinary characters.
_CONTROL = re.compile(r"[\x1c-\x1f]")

#: How byte-level vocabularies write bytes that do not print: from 256 on, in order.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTED)}

#: Signs that never share a token with a letter before them.
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class _Unsure(Exception):
    """White space before a space: where the text may be cut is not certain."""


class PartIds(dict):
    """Ids (little-endian unsigned 32-bit) by part, filled on first use.

    joined: the vocabulary is byte-level, and a space belongs to the word after
    it; otherwise white space only separates words and has no ids.
    """

    def __init__(self, model: str, joined: bool):
        self.tokenizer, self.joined = Tokenizer.from_str(model), joined
        self.tokenize = self.tokenizer.model.tokenize
        #: Texts that hold one of these are encoded whole.
        self.special = ["\0", *(token.content for token in self.tokenizer.get_added_tokens_decoder().values())]

    def encoded(self, text: str) -> bytes:
        return self._stored(self.tokenizer.encode(text, add_special_tokens=False).ids)

    @staticmethod
    def _stored(ids: Iterable[int]) -> bytes:
        ids = array("I", ids)
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def __missing__(self, part: str | bytes) -> bytes:
        if len(self) >= CACHE_PARTS:
            self.clear()
        value = self[part] = self._spaced(part) if self.joined else self._bare(part)
        return value

    def _bare(self, part: bytes) -> bytes:
        # a letter and a full stop or comma never share a token, but the lower
        # case of a letter can end in a combining mark, which joins them
        if part[-1:] in (b".", b",") and part[:-1].decode().lower().isalpha():
            return self[part[:-1]] + self[part[-1:]]
        return self.encoded(part.decode())

    def _spaced(self, part: str) -> bytes:
        """``part`` stood after a space, or after NUL if nothing or a line break was before it."""
        word = part.rstrip(_SIGNS)
        letters, space = (word[1:], "") if word[:1] == "\0" else (word, "Ġ")
        if letters.isalpha():
            if len(word) < len(part):
                return self[word] + self["\0" + part[len(word) :]]
            # one word for every splitting rule, so only the merges are left to do
            printed = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_BYTES)
            return self._stored([token.id for token in self.tokenize(space + printed)])
        line, _, others = part.partition("\n")
        if line.strip("\0") and others and not (line[-1].isspace() or others[0].isspace() or part[-1].isspace() or _CONTROL.search(part)):
            return self[line] + self["\0\n"] + self["\0" + others]
        if part[:1] == "\0":
            return self.encoded(part[1:])
        if not part or part[-1].isspace() or _CONTROL.search(part):
            raise _Unsure
        return self.encoded(" " + part)

    def __call__(self, text: str | None) -> bytes:
        """The ids of a text; none for NULL."""
        if not text:
            return b""
        if any(token in text for token in self.special):
            return self.encoded(text)
        if not self.joined:
            return b"".join(map(self.__getitem__, text.encode().split()))
        body = text.rstrip()
        first, space, others = body.partition(" ")
        try:
            if not first or first[-1].isspace() or _CONTROL.search(first) or _CONTROL.search(text, len(body)):
                raise _Unsure
            ids = self["\0" + first] + (b"".join(map(self.__getitem__, others.split(" "))) if space else b"")
        except _Unsure:
            return self.encoded(text)
        return ids + self["\0" + text[len(body) :]] if len(body) < len(text) else ids


def part_ids(model: str, joined: bool) -> PartIds:
    """This worker's ids for a vocabulary; they outlive the task.

    They hang on a module of their own, since the functions of this package are
    sent to the workers anew with each task.
    """
    shared = sys.modules.setdefault("_token_part_ids", types.ModuleType("_token_part_ids"))
    known = shared.__dict__.setdefault("by_model", {})
    key = (hash(model), joined)
    if key not in known:
        known[key] = PartIds(model, joined)
    return known[key]
