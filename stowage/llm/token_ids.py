"""Token ids of whole texts with a public tokenizer file."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

# What an encoder remembers at most, and what each word takes besides its own bytes.
_HELD_BYTES = 48 << 20
_WORD_BYTES = 150
_JOINED = 10_000
_CUT = re.compile(r" (?=\S)")


def read_tokenizer(path: str | None = None) -> str:
    """The content of a byte-level BPE file; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text()


class _Codes(dict):
    """Numbers strings in the order they are first seen."""

    def __missing__(self, piece: str) -> int:
        self[piece] = code = len(self)
        return code


class Encoder:
    """Encodes texts word by word and remembers the ids of the words it has seen.

    Byte-level BPE never joins what comes before a space and a visible character
    with what follows, so texts are cut there, and new words are encoded many at a
    time as one text.  The tokens' lengths in bytes tell which word each belongs to.
    What it remembers is bounded by bytes, as text without spaces is one long word.
    """

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        # A token is written with one character for each of its bytes.
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self._codes, self._ids = _Codes(), np.zeros(0, np.int32)
        self._starts, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._held = 0

    def _encode(self, texts: list[str]) -> np.ndarray:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32, sum(map(len, found)))

    def _learn(self, first: int) -> None:
        """Encode the pieces numbered from ``first`` on: starts of texts each by itself, words after a space together."""
        new = list(islice(self._codes, first, None))
        heads = np.array([piece[:1] == " " for piece in new])
        order = np.argsort(~heads, kind="stable")
        n_heads = int(heads.sum())
        alone = [new[i][1:] for i in order[:n_heads]]
        words = [" " + new[i] for i in order[n_heads:]]
        ids = self._encode(alone + ["".join(words[i : i + _JOINED]) for i in range(0, len(words), _JOINED)])
        length = [len(w.encode()) for w in alone + words]
        self._held += sum(length) + _WORD_BYTES * len(new)
        stops = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum(length), "right")
        starts, sizes = np.empty((2, len(new)), np.int64)
        starts[order] = len(self._ids) + np.concatenate([[0], stops[:-1]])
        sizes[order] = np.diff(stops, prepend=0)
        self._ids = np.concatenate([self._ids, ids])
        self._starts = np.concatenate([self._starts, starts])
        self._sizes = np.concatenate([self._sizes, sizes])

    def codes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The known pieces of all texts one after the other, and the number of pieces of each.

        A word is known without the space before it; the start of a text, which has
        none, is known with a space added, as no word starts with one.
        """
        if self._held > _HELD_BYTES:
            self._forget()
        known, rows = len(self._codes), []
        for text in texts:
            pieces = _CUT.split(text)
            pieces[0] = " " + pieces[0]
            rows.append(np.fromiter(map(self._codes.__getitem__, pieces), np.int64, len(pieces)))
        if len(self._codes) > known:
            self._learn(known)
        return np.concatenate([*rows, np.zeros(0, np.int64)]), np.array([len(r) for r in rows], np.int64)

    def lengths(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        codes, counts = self.codes(texts)
        sums = np.concatenate([[0], np.cumsum(self._sizes[codes])])
        return np.diff(sums[np.concatenate([[0], np.cumsum(counts)])])

    def ids(self, texts: list[str], end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, ``end`` after each, and the number of ids of each."""
        codes, counts = self.codes(texts)
        sizes = self._sizes[codes]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        cuts = sums[np.concatenate([[0], np.cumsum(counts)])]
        flat = self._ids[np.repeat(self._starts[codes] - sums[:-1], sizes) + np.arange(sums[-1])]
        return np.insert(flat, cuts[1:], end), np.diff(cuts) + 1


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> Encoder:
    """One encoder per worker process, on a single thread: a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(tokenizer)
