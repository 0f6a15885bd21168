"""Token ids of whole texts from a tokenizer file, in Python workers."""

from __future__ import annotations

import os
import struct

from tokenizers import Tokenizer

_GENERATION = 400_000
_LONG_WORD = 64
_PUNCTUATION = ".,;:!?#*$%&"
_FIRST_MARK = "\N{COMBINING GRAVE ACCENT}"


class _Spelling(dict):
    """How the tokenizer's model is given each letter, by code point; a space if not as one piece."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        normalizer, splitter, letter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer, chr(code)
        if normalizer is not None:
            letter = normalizer.normalize_str(letter)
        pieces = [letter] if splitter is None else [piece for piece, _ in splitter.pre_tokenize_str(letter)]
        self[code] = pieces[0] if len(pieces) == 1 else " "
        return self[code]


class _WordIds(dict):
    """Ids by word. Words that neither this nor the last generation used are forgotten, which bounds memory."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._model, self._spelling = tokenizer.model, _Spelling(tokenizer)
        self._older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(word) <= _LONG_WORD:
            if len(self) >= _GENERATION:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text.rstrip(_PUNCTUATION)
        if len(stem) < len(text) and stem[-1:].isalnum():
            return self[stem.encode()] + self[text[len(stem):].encode()]
        # The letters before the first combining mark never merge, so a word of them is spelled letter by letter.
        if text.isalpha() and max(text) < _FIRST_MARK:
            spelled = text.translate(self._spelling)
            if " " not in spelled:
                return pack_ids([token.id for token in self._model.tokenize(spelled)])
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts without adding special tokens.

    ``words_apart`` states that the tokenizer lower-cases text, drops white space, keeps a run of
    letters whole and never joins a word with punctuation, so that a text's ids are those of its
    words in turn. Each frequent word is then encoded once, which is many times faster, and a word of
    Latin letters goes to the tokenizer's model without being normalized and split again.
    Make one encoder per task, so that the words it holds are freed when the task ends.
    """

    def __init__(self, path: str, words_apart: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._words = _WordIds(self._tokenizer) if words_apart else None

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size(with_added_tokens=True)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        # Special tokens are written <|name|> and are only recognised in their own case.
        if self._words is None or "<|" in text:
            return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)
        words = text.encode().lower().replace(b"\n", b" ").split(b" ")
        return b"".join(map(self._words.__getitem__, words))
