"""Word-by-word encoding gives the ids of whole texts."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from stowage.llm import token_ids
from stowage.llm.token_ids import Encoder, read_tokenizer

# Made up for the test: pieces that meet at every kind of word bound.
PIECES = [" ", "  ", "\n", "\t", "\x1c", "\x00", " ", "　", "́", "a", "é", "字", "'s", "12", ",", "<|endoftext|>"]


def test_ids_equal_those_of_whole_texts():
    content, pick = read_tokenizer(), random.Random(3)
    texts = ["", " ", "  "] + ["".join(pick.choices(PIECES, k=pick.randrange(30))) for _ in range(3000)]
    whole = [e.ids + [2] for e in Tokenizer.from_str(content).encode_batch(texts, add_special_tokens=False)]
    encoder = Encoder(content)
    for part in (slice(0, 1500), slice(1500, None)):
        ids, sizes = encoder.ids(texts[part], end=2)
        assert [i.tolist() for i in np.split(ids, np.cumsum(sizes)[:-1])] == whole[part]
        assert (encoder.lengths(texts[part]) + 1 == sizes).all()


def test_texts_without_spaces_hold_memory_steady(monkeypatch):
    monkeypatch.setattr(token_ids, "_HELD_BYTES", 100_000)
    encoder, pick = Encoder(read_tokenizer()), random.Random(5)
    for _ in range(40):
        encoder.lengths(["".join(pick.choices("字文中大", k=3000)) for _ in range(5)])
        assert sum(len(w.encode()) for w in encoder._codes) < 100_000 + 5 * 9_010
