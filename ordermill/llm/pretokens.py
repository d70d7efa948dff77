"""Batch pre-tokenization: split texts into words before byte-level BPE merges are applied."""

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ordermill.llm.tasks import lengths_to_offsets

# Pre-BPE steps for vocabularies with end-of-word markers: lowercase and drop whitespace.
_WORD_NORMALIZER = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZER = [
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
]
# Suffixes that the pattern above splits into separate words, including the leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNKNOWN, _SPACE, _LETTER, _DIGIT, _OTHER = range(5)
# Below U+0300, NFC is a no-op and lowercasing is the same in every Unicode version.
_NON_LATIN_PATTERN = re.compile(f"[^\0-{chr(0x2FF)}]")
# Whitespace that ends a word. Text before it does not affect how the rest is tokenized.
_WORD_BREAK_PATTERN = re.compile(r"(?<=\S)[ \n]")

# Bytes that byte-level vocabularies map to the same code point. The rest map to U+0100 and above.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)
_BYTE_TO_CODEPOINT = {byte: codepoint for codepoint, byte in _CODEPOINT_TO_BYTE.items()}
_CODEPOINT_TABLE = np.array(
    [_BYTE_TO_CODEPOINT.get(byte, byte) for byte in range(256)], "<u2"
)


class Pretokens(NamedTuple):
    """The normalized words of a batch of texts, concatenated into one byte buffer."""

    data: np.ndarray
    # Byte offset of each word in `data`, and the index of each text's first word.
    word_offsets: np.ndarray
    text_offsets: np.ndarray


def decode_byte_level(token: str) -> str:
    """Decode a byte-level token to a string with one character (U+0000 to U+00FF) per byte."""
    return token.translate(_CODEPOINT_TO_BYTE)


def encode_byte_level(data: np.ndarray) -> str:
    """Encode bytes in the byte-level vocabulary alphabet, one character per byte."""
    return str(_CODEPOINT_TABLE.take(data), "utf-16-le")


class Pretokenizer:
    """Applies a byte-level tokenizer's normalization and pre-tokenization steps."""

    def __init__(self, tokenizer: Tokenizer):
        def get_steps(stage, key: str) -> list | None:
            return stage and json.loads(stage.__getstate__()).get(key)

        self._tokenizer = tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        # True if `around_specials` matches special tokens exactly as the tokenizer does.
        self.has_plain_specials = not any(
            t.single_word
            or t.lstrip
            or t.rstrip
            or (t.normalized and tokenizer.normalizer)
            for t in added_tokens
        )
        self.is_vectorized = (
            get_steps(tokenizer.normalizer, "normalizers") == _WORD_NORMALIZER
            and get_steps(tokenizer.pre_tokenizer, "pretokenizers")
            == _WORD_PRE_TOKENIZER
        )
        self._has_word_breaks = (
            self.is_vectorized or _is_plain_byte_level(tokenizer)
        ) and (
            self.has_plain_specials
            and not any(re.search(r"\s", t.content) for t in added_tokens)
        )

    def segments(self, text: str, min_chars: int) -> Iterator[str]:
        """Split a text at the first word boundary after every `min_chars` characters.

        Tokenizing the segments gives the same tokens as the full text. If the tokenizer cannot
        guarantee this, the text is yielded unsplit.
        """
        start = 0
        while self._has_word_breaks and (
            match := _WORD_BREAK_PATTERN.search(text, start + min_chars)
        ):
            yield text[start : match.start()]
            start = match.start()
        yield text[start:]

    def around_specials(
        self, texts: list[str]
    ) -> tuple[list[str], list[str | None], np.ndarray]:
        """Split texts on special tokens.

        Returns the spans between special tokens, the special token after each span (None for the
        last span of a text), and the index of each text's first span.
        """
        split_texts = [[*self._special.split(text), None] for text in texts]
        flat_parts = [part for parts in split_texts for part in parts]
        return (
            flat_parts[::2],
            flat_parts[1::2],
            lengths_to_offsets([len(parts) // 2 for parts in split_texts]),
        )

    def words(self, texts: list[str]) -> Pretokens:
        """Split texts into words. The texts must not contain special tokens."""
        return self._by_class(texts) if self.is_vectorized else self._by_library(texts)

    def _by_class(self, texts: list[str]) -> Pretokens:
        """Split at character class changes and after each digit, special-casing contractions."""
        normalize = self._tokenizer.normalizer.normalize_str
        texts = [
            (
                text.lower()
                if text.isascii() or not _NON_LATIN_PATTERN.search(text)
                else normalize(text)
            )
            for text in texts
        ]
        codepoints = np.frombuffer(" ".join([*texts, "  "]).encode("utf-32-le"), "<u4")
        char_classes = self._classify(codepoints)
        is_word_end = (char_classes != np.roll(char_classes, -1)) | (
            char_classes == _DIGIT
        )
        apostrophes = np.flatnonzero(codepoints == ord("'"))
        apostrophes = apostrophes[char_classes[apostrophes - 1] != _OTHER]
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[codepoints[matches + offset] == ord(letter)]
            is_word_end[matches], is_word_end[matches + len(suffix)] = False, True

        is_non_space = char_classes != _SPACE
        data = np.frombuffer(
            str(codepoints.compress(is_non_space), "utf-32-le").encode() + b" ",
            np.uint8,
        )
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        return Pretokens(
            data[:-1],
            char_starts.compress(np.append(True, is_word_end.compress(is_non_space))),
            np.searchsorted(np.flatnonzero(is_word_end & is_non_space), text_starts),
        )

    def _classify(self, codepoints: np.ndarray) -> np.ndarray:
        """Classify characters via the tokenizer, whose Unicode version may differ from Python's."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        char_classes = self._kinds.take(codepoints)
        uncached = np.unique(codepoints[char_classes == _UNKNOWN]).tolist()
        for codepoint in uncached:
            if not pre_tokenize(chr(codepoint)):
                self._kinds[codepoint] = _SPACE
            elif len(pre_tokenize("a" + chr(codepoint))) == 1:
                self._kinds[codepoint] = _LETTER
            else:
                self._kinds[codepoint] = (
                    _OTHER if len(pre_tokenize("!" + chr(codepoint))) == 1 else _DIGIT
                )
        return self._kinds.take(codepoints) if uncached else char_classes

    def _by_library(self, texts: list[str]) -> Pretokens:
        """Fall back to the `tokenizers` library for other configurations. This is much slower."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        words, word_counts = [], []
        for text in texts:
            normalized = normalizer.normalize_str(text) if normalizer else text
            splits = pre_tokenizer.pre_tokenize_str(normalized) if normalized else []
            words.extend(word for word, _ in splits)
            word_counts.append(len(splits))
        data = np.frombuffer(
            decode_byte_level("".join(words)).encode("latin-1"), np.uint8
        )
        return Pretokens(
            data,
            lengths_to_offsets([len(word) for word in words]),
            lengths_to_offsets(word_counts),
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    stage = tokenizer.pre_tokenizer
    splits_words = (
        isinstance(stage, ByteLevel) and stage.use_regex and not stage.add_prefix_space
    )
    return splits_words and tokenizer.normalizer is None
