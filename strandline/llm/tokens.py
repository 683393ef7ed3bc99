"""Whole-text encoding for byte-level BPE vocabularies, and where each token starts.

The vocabulary and its merge order come from a ``tokenizers`` JSON file.  Encoding itself
runs through ``tiktoken``, which gives the same ids several times faster; tests hold the
two against each other.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np

#: The split pattern of byte-level BPE vocabularies of this family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if printable, else one from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Ids of texts, in which the name of a special token is that token."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token not in self.special}
        self.bpe = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                                     special_tokens=self.special)
        ranks = ranks | {name.encode(): i for name, i in self.special.items()}
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]

    def ids(self, text: str | None) -> np.ndarray:
        """Ids as little-endian unsigned 32-bit numbers; none for a null or empty text."""
        text = text or ""
        named = any(name in text for name in self.special)
        return np.array(self.bpe.encode(text, allowed_special="all") if named else self.bpe.encode_ordinary(text), "<u4")

    def starts(self, text: str | None) -> np.ndarray:
        """Index of the character in which each token starts; the space that leads a word belongs to it."""
        size = self.sizes[self.ids(text)]
        at = np.cumsum(size) - size
        if not text or text.isascii():
            return at
        raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        return (np.cumsum((raw & 0xC0) != 0x80) - 1)[at]


@cache
def encoder(path: str) -> Encoder:
    """One encoder per file and Python worker."""
    return Encoder(path)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
