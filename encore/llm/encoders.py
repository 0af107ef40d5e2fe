"""Token ids of whole texts from tokenizer files, fast enough for a whole corpus.

A ``tokenizers`` file is read once per Python worker and its merges are run as ranks by
``tiktoken``, several times faster and with the same ids.  What that form cannot take, such
as control characters or a very long run without a place to cut, goes to the
``tokenizers`` library itself.  Texts are never shortened.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

#: A space between two visible characters: no token of a byte-level tokenizer crosses the place before it.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")

#: Longer texts are encoded in segments of about this many characters.
SEGMENT_CHARS = 50_000

#: Split pattern of byte-level BPE vocabularies: contractions, words, numbers, signs, white space.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def library_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, on one thread, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte value."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> tuple[dict[str, int], dict[str, int], list[tuple[str, str]]]:
    """Tokens with their ids, the special strings with theirs, and the merges in order."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
    return {t: i for t, i in spec["model"]["vocab"].items() if t not in special}, special, merges


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """The text cut before single spaces into segments of about ``size`` characters."""
    at = 0
    while len(text) - at > 2 * size and (cut := SAFE_CUT.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


class TextEncoder:
    """Ids of a text as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.path = path

    def _by_library(self, text: str) -> bytes:
        import numpy as np

        return np.array(library_tokenizer(self.path).encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _segment(self, text: str) -> bytes:
        raise NotImplementedError

    def ids(self, text: str) -> bytes:
        if len(text) <= 2 * SEGMENT_CHARS:
            return self._segment(text)
        return b"".join(self._segment(s) if len(s) <= 2 * SEGMENT_CHARS else self._by_library(s) for s in segments(text))


class ByteLevelEncoder(TextEncoder):
    """A byte-level BPE vocabulary; special strings inside texts become their own ids."""

    def __init__(self, path: str):
        import tiktoken

        super().__init__(path)
        vocabulary, special, _ = read_vocabulary(path)
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        self._special = set(special)
        self._core = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)._core_bpe

    def _segment(self, text: str) -> bytes:
        return bytes(self._core.encode_to_tiktoken_buffer(text, self._special))


class WordEndEncoder(TextEncoder):
    """A lower-casing BPE vocabulary that marks word ends and drops white space.

    A word's end is written as one space after it, so that ``in</w>`` is the byte string
    ``in`` and a space; then every part of a text is visible characters and a space.
    """

    WORD_END = "</w>"
    #: Parts of a text other than words; each digit stands alone.
    SIGNS = r"'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\s\p{L}\p{N}]+"
    #: Runs of anything but spaces and the usual small letters: only there can a part begin or end.
    UNUSUAL = re.compile(r"[^a-zß-öø-ÿ ]+")
    #: Characters that Python and the tokenizer treat differently.
    ODD = re.compile(r"[\x00-\x08\x0e-\x1f\x85Σ]|<\|")

    def __init__(self, path: str):
        import regex
        import tiktoken

        super().__init__(path)
        vocabulary, special, _ = read_vocabulary(path)
        letters, end = byte_letters(), self.WORD_END
        ranks = {}
        for token, i in vocabulary.items():
            body = token.removesuffix(end) if token != end else token
            ranks[bytes(letters[c] for c in body) + b" " * (body != token)] = i
        self._core = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens=special)._core_bpe
        self._signs = regex.compile(self.SIGNS)
        self._spaces = regex.compile(r"\s+")
        self._apart: dict[str, str] = {}

    def _parted(self, text: str) -> str:
        if any(unicodedata.category(c) == "Cn" for c in set(text)):
            raise LookupError("a character that not every Unicode version knows")
        return self._signs.sub(r" \g<0> ", self._spaces.sub(" ", text))

    def _spread(self, found: re.Match) -> str:
        run = found[0]
        if (out := self._apart.get(run)) is None:
            out = self._parted(run)
            if len(self._apart) < 100_000 and len(run) < 50:
                self._apart[run] = out
        return out

    def _segment(self, source: str) -> bytes:
        if self.ODD.search(source):
            return self._by_library(source)
        text = unicodedata.normalize("NFC", source).lower()
        try:  # a contraction's letters belong to the sign before them, so its text is parted as a whole
            parted = self._parted(text) if "'" in text else self.UNUSUAL.sub(self._spread, text)
        except LookupError:
            return self._by_library(source)
        return bytes(self._core.encode_to_tiktoken_buffer(parted + " ", set()))


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """The encoder for a tokenizer file, made once per Python worker."""
    vocabulary, _, _ = read_vocabulary(path)
    return WordEndEncoder(path) if "a" + WordEndEncoder.WORD_END in vocabulary else ByteLevelEncoder(path)
