"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from functools import lru_cache

import numpy as np

# A single space next to other white space may belong to a longer token, so
# texts that hold one are encoded in one piece.
_JOINED_SPACE = re.compile(r"\s (?=\s|\Z)")
# Words of letters before this one (Latin scripts) are a single piece.
_PLAIN_END = "ɐ"


class WordIds(dict):
    """Ids of words as bytes, encoded when first asked for.

    When ``max_words // 2`` words are held they become the older half, from which
    words still in use move back; the rest is forgotten at the next turn.
    """

    def __init__(self, tokenizer, dtype: np.dtype, symbols: dict[int, str], max_words: int) -> None:
        super().__init__()
        self._encode, self._tokenize = tokenizer.encode, tokenizer.model.tokenize
        self._code, self._symbols, self._half = dtype.char, symbols, max_words // 2
        self._older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self._older.get(word)
        if found is None:
            stem = word.rstrip(string.punctuation)
            if stem.removeprefix(" ").isalpha() and max(stem) < _PLAIN_END:
                # One piece, or one and its punctuation: straight to the BPE model.
                ids = [token.id for token in self._tokenize(stem.encode().decode("latin-1").translate(self._symbols))]
                if len(stem) < len(word):
                    ids += [token.id for token in self._tokenize(word[len(stem):])]
            else:
                ids = self._encode(word, add_special_tokens=False).ids
            found = array(self._code, ids).tobytes()
        self[word] = found
        return found

    def turn(self) -> None:
        if len(self) > self._half:
            self._older = dict(self)
            self.clear()


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file and remembers the ids of words.

    Byte-level BPE starts a new piece at every single space, so a text's ids are
    the ids of its space-separated words joined. Natural text repeats its words,
    which makes the remembered ids several times faster than encoding each text.
    Tokenizers of another kind encode every text whole. The name of a special token
    inside a text becomes that token, as in the library itself; with ``plain_specials`` it
    is ordinary text, so that a document can't inject an end mark.

    ``max_words`` bounds the remembered words of one worker process.
    """

    def __init__(self, path: str, max_words: int = 1_000_000, plain_specials: bool = False) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain_specials
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        spec = json.loads(self._tokenizer.to_str())
        self._specials = () if plain_specials else tuple(token["content"] for token in spec["added_tokens"])
        splitter = spec.get("pre_tokenizer") or {}
        self._by_word = (
            spec["model"]["type"] == "BPE" and splitter.get("type") == "ByteLevel" and not spec.get("normalizer")
            and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
        )
        by_byte = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        symbols = {
            byte: symbol
            for letter in map(chr, range(ord(_PLAIN_END)))
            for byte, symbol in zip(letter.encode(), by_byte.pre_tokenize_str(letter)[0][0], strict=True)
        }
        self._ids = WordIds(self._tokenizer, self.dtype, symbols, max_words)

    def encode(self, text: str | None) -> bytes:
        """Little-endian ids (of ``dtype``) of a text; a missing text has none."""
        if not text:
            return b""
        if not self._by_word or "\0" in text or _JOINED_SPACE.search(text) or any(map(text.__contains__, self._specials)):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        self._ids.turn()
        return b"".join(map(self._ids.__getitem__, text.replace(" ", "\0 ").split("\0")))


@lru_cache(maxsize=2)
def word_encoder(path: str, plain_specials: bool = False) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    return WordEncoder(path, plain_specials=plain_specials)
