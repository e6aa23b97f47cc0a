"""Token ids of whole texts, and the bytes that each id stands for.

A byte-level vocabulary is read from a ``tokenizers`` file.  Its texts are cut by ``tiktoken`` with the same
pattern and ranks, which gives the same ids several times faster; a text that its pattern engine refuses, such as a
million blanks in a row, goes to ``tokenizers`` itself.  Every Python process loads a vocabulary once.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# How byte-level vocabularies cut a text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevel:
    """``token_bytes[id]``: the bytes of every token; a special token stands for its own name."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in stored["model"]["vocab"].items() if t not in special}
        self.token_bytes = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.token_bytes[i] = token
        self._fast = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self._plain, self._with_special = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self._plain.encode_special_tokens = True

    def encode(self, text: str, special: bool) -> list[int]:
        """Ids of a text; ``special``: names of special tokens in it stand for these tokens."""
        try:
            return self._fast.encode(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:
            return (self._with_special if special else self._plain).encode(text, add_special_tokens=False).ids


class Pieces:
    """A sentencepiece vocabulary; ``token_bytes[id]``: the bytes of every piece, with a blank for its word mark."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self._model.get_piece_size())
        named = [self._model.id_to_piece(i) for i in ids]
        self.token_bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, named)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def byte_level(path: str) -> ByteLevel:
    return ByteLevel(path)


@lru_cache(maxsize=4)
def pieces(path: str) -> Pieces:
    return Pieces(path)
