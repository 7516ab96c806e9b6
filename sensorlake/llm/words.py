"""Cutting a text where a byte-level BPE tokenizer always cuts it."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain, compress

import numpy as np
from tokenizers import Tokenizer

#: A space starts a new token whenever something other than white space follows.
_SPACE_IN_RUN = re.compile(r" (?=[\s\x1c-\x1f\x85]|$)")
_CUT = re.compile(r" (?=[^\s\x1c-\x1f\x85])")


def pieces(text: str) -> list[str]:
    """Pieces whose token ids, put together, are the ids of the whole text.

    Every piece but the first has lost its leading space. Pieces repeat far
    more often than texts, so each distinct one is encoded once.
    """
    return _CUT.split(text) if _SPACE_IN_RUN.search(text) else text.split(" ")


class PieceIds:
    """Token ids of pieces as little-endian bytes, remembered up to a bound."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = 600_000):
        self.encode, self.most = encode, most
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; new pieces of all texts are encoded together."""
        cut = [pieces(t) for t in texts]
        first = [c[0] for c in cut]
        for c in cut:
            c[0] = ""
        # In the order of the texts, so that strings are read as they lie in memory.
        wanted = dict.fromkeys(chain.from_iterable(cut))
        new = [p for p in wanted if p not in self.known]
        if len(self.known) + len(new) > self.most:
            self.known = {p: self.known[p] for p in wanted if p in self.known}
        heads = list(dict.fromkeys(first))
        encoded = self.encode([" " + w for w in new] + heads)
        self.known.update(zip(new, encoded))
        head_ids = dict(zip(heads, encoded[len(new) :]))
        known = self.known
        return [head_ids[head] + b"".join([known[p] for p in c[1:]]) for head, c in zip(first, cut)]


class LineEncoder:
    """Token ids by the ``tokenizers`` library, many words to a call.

    A call costs as much as a word. Words are therefore encoded as lines of
    many: of a word's tokens only the first starts with a space, which shows
    where its ids begin.
    """

    def __init__(self, tokenizer: Tokenizer, kind: str, words: int = 1000):
        self.tokenizer, self.kind, self.words = tokenizer, np.dtype(kind), words
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        self.spaced = np.array([n.startswith("Ġ") for n in names])

    def whole(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, encoded on its own."""
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, texts: list[str]) -> list[bytes]:
        """The same ids; texts that are a space and a word share calls."""
        single = [t.rfind(" ") == 0 and len(t) > 1 and not t[1].isspace() and not t[-1].isspace() for t in texts]
        words = list(compress(texts, single))
        lines = ["".join(words[i : i + self.words]) for i in range(0, len(words), self.words)]
        found: list[bytes] = []
        for encoded in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False):
            ids = np.array(encoded.ids, self.kind)
            starts = (np.flatnonzero(self.spaced[ids]) * self.kind.itemsize).tolist()
            flat = ids.tobytes()
            found += [flat[a:b] for a, b in zip(starts, [*starts[1:], len(flat)])]
        if len(found) != len(words):
            return self.whole(texts)
        if len(words) == len(texts):
            return found
        joined, others = iter(found), iter(self.whole([t for t, s in zip(texts, single) if not s]))
        return [next(joined if s else others) for s in single]
