"""Word-level access to the byte-pair tokenizer files of the ``tokenizers`` library.

Both tokenizers split a text into words first and encode each word on its own, so the encoding
of a text is the concatenation of its words' encodings.  Words repeat, so each worker remembers
the ones it has met.  Texts outside Latin-1, and texts that hold a special token's string, go
through the library whole: their splitting depends on the library's own Unicode tables.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
from tokenizers import Tokenizer

#: Latin-1 characters by Unicode class: letters, numbers, white space.
LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
SPACES = "\t-\r \x85\xa0"
ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
#: Words known to one worker before it starts afresh; bounds its memory.
MOST_WORDS = 700_000


_caches: list[dict] = []


def use_cache(cache: dict) -> None:
    """Call before filling a word cache: empties it when full, and those of other operators, so a worker holds one."""
    if not any(c is cache for c in _caches):
        _caches.append(cache)
    for other in _caches:
        if other is not cache or len(cache) > MOST_WORDS:
            other.clear()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_latin(text: str) -> bool:
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class ByteWords:
    """Words of the byte-level vocabulary: an optional leading space belongs to its word."""

    pattern = re.compile(
        f"{ENDINGS}| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    )

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.vocab = spec["model"]["vocab"]
        self.merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]

    def plain(self, text: str) -> bool:
        """Whether the text can be encoded word by word."""
        return is_latin(text) and not any(s in text for s in self.special)


class LowerWords:
    """The lower-casing vocabulary, which drops white space and encodes each word on its own."""

    pattern = re.compile(f"[{LETTERS}]+|[{NUMBERS}]|'(?:[stmd]|re|ve|ll)|[^{SPACES}{LETTERS}{NUMBERS}]+")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            self.special = [t["content"] for t in json.load(f)["added_tokens"]]
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for t, i in vocab.items() if t.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one call; each ends with a token that says so."""
        ids = self._ids(" ".join(words))
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        raw = ids.tobytes()
        self.known.update((w, raw[a:b]) for w, a, b in zip(words, [0, *ends], ends))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit numbers, without added special tokens."""
        plain = [is_latin(t) and not any(s in t for s in self.special) for t in texts]
        words = [self.pattern.findall(t.lower()) if ok else None for t, ok in zip(texts, plain)]
        use_cache(self.known)
        self._learn(list(set().union(*(w for w in words if w)).difference(self.known)))
        get = self.known.__getitem__
        return [self._ids(t).tobytes() if w is None else b"".join(map(get, w)) for t, w in zip(texts, words)]


@functools.lru_cache(maxsize=4)
def lower_words(path: str) -> LowerWords:
    return LowerWords(path)
