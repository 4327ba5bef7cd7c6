"""Encoding text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from tokenizers import Tokenizer
from tokenizers.models import Model

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4

_CACHED_WORDS = 170_000

# Exclusive upper bound on Latin letter code points, and common trailing punctuation.
_LATIN_END = 0x250
_PUNCTUATION = b"!#$%&)*,.:;?"


def serialize_token_ids(*ids: int) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@dataclass
class Encoder:
    """Encodes documents using a tokenizer's JSON ``definition`` and an end-of-document token id.

    Set ``word_by_word`` only if the tokenizer discards whitespace and passes each run of letters to its model
    separately. A text's ids are then the concatenation of its words' ids, so recently seen words can be cached.
    """

    definition: str
    end_id: int
    word_by_word: bool = False

    @classmethod
    def from_file(
        cls,
        filename: str,
        end_id: int,
        word_by_word: bool = False,
        folder: str | None = None,
    ) -> "Encoder":
        """Load ``filename`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
        return cls(path.read_text(encoding="utf-8"), end_id, word_by_word)

    def document_ids(self, text: bytes) -> bytes:
        """Return the serialized token ids of a UTF-8 text, followed by the end-of-document id."""
        ids = (
            b"".join(map(self._words.__getitem__, text.split()))
            if self.word_by_word
            else self._encode(text)
        )
        return ids + serialize_token_ids(self.end_id)

    def _encode(self, text: bytes) -> bytes:
        return serialize_token_ids(
            *self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def _encode_word(self, word: bytes) -> bytes:
        """Encode a word. Runs of Latin letters go straight to the model, which is much faster than the full pipeline."""
        stripped = word.rstrip(_PUNCTUATION)
        letters = stripped.decode(errors="replace")
        if not letters or not self._spellings.keys() >= set(letters):
            return self._encode(word)
        tokens = self._model.tokenize("".join(map(self._spellings.get, letters)))
        return (
            serialize_token_ids(*[token.id for token in tokens])
            + self._words[word[len(stripped) :]]
        )

    @cached_property
    def _spellings(self) -> dict[str, str]:
        """The normalized form of each Latin letter that the pre-tokenizer does not split on."""
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        splits_by_letter = {
            char: pre_tokenize(normalize(f"a{char}a"))
            for char in map(chr, range(_LATIN_END))
            if char.isalpha()
        }
        return {
            letter: splits[0][0][1:-1]
            for letter, splits in splits_by_letter.items()
            if len(splits) == 1
        }

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> "_WordCache":
        return _WordCache(self._encode_word)


class _WordCache(dict):
    """A bounded two-generation cache of token ids by word. Words unused for a full generation are evicted."""

    def __init__(self, encode: Callable[[bytes], bytes]) -> None:
        self.encode = encode
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self[word] = self.older.pop(word, None) or self.encode(word)
        return ids
