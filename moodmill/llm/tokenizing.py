"""Encode text as token ids with a ``tokenizers`` file, caching per word when that gives identical results."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Sequence

from tokenizers import Tokenizer

# Preprocessing for CLIP-style word-level BPE vocabularies: normalize to NFC, collapse whitespace, lowercase,
# split into contractions, letters, digits and symbols, then apply byte-level encoding.
_WORD_LEVEL_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Byte-level vocabularies map bytes with no visible Latin-1 character to code points starting at 256.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {byte: 256 + i for i, byte in enumerate(_INVISIBLE_BYTES)}
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
_MAX_CACHED_WORDS = 650_000


class _WordIdCache(dict):
    """Cache of packed token ids by word, populated on first lookup.

    A run of Latin-1 letters is a single pre-token regardless of trailing punctuation, so it is passed directly
    to the BPE model. All other words go through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer, typecode: str):
        super().__init__()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._typecode = typecode

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        plain_match = _PLAIN_WORD.fullmatch(text)
        if not plain_match:
            packed = array(
                self._typecode,
                self._tokenizer.encode(text, add_special_tokens=False).ids,
            ).tobytes()
        elif (letters := plain_match[1].lower()) != text:
            packed = self[letters.encode()] + self[plain_match[2].encode()]
        else:
            byte_level_text = (
                text
                if word.isascii()
                else word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            packed = array(
                self._typecode, [token.id for token in self._merge(byte_level_text)]
            ).tobytes()
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        self[word] = packed
        return packed


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the full text."""
    return (
        all(
            config.get(step) == expected
            for step, expected in _WORD_LEVEL_PIPELINE.items()
        )
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


class TextEncoder:
    """Text encoder that matches the ``tokenizers`` library, without adding special tokens, padding or truncating.

    Token ids are packed in ``array(typecode)`` format.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.typecode = (
            "H" if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else "I"
        )
        self._end = array(self.typecode, [end_id]).tobytes()
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        self._words = _WordIdCache(self._tokenizer, self.typecode)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text, with the end id appended."""
        if self._by_word:
            return [
                b"".join(map(self._words.__getitem__, text.split())) + self._end
                for text in texts
            ]
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [
            array(self.typecode, encoding.ids).tobytes() + self._end
            for encoding in encodings
        ]
