"""Vectorized byte-level BPE pre-tokenization: split an Arrow batch of texts into words.

A word is a run of letters, digits or symbols with an optional leading space, an English contraction, a run of
whitespace, or an added token. Merges never cross word boundaries, so each distinct word in a batch only needs to
be encoded once.
"""

import json
import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from tillworks.llm.documents import text_or_empty
from tillworks.llm.workers import binary_array, value_bytes, value_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
UNKNOWN, LETTER, NUMBER, SIGN, WHITE_SPACE = range(5)

# The vocabulary's byte-to-Unicode mapping: printable bytes map to themselves, the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_CHARACTERS = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)

_char_class_cache = np.full(0x110000, UNKNOWN, np.uint8)


def read_tokenizer(path: str | None = None) -> str:
    """Read a byte-level BPE tokenizer as a JSON string. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Raises ``ValueError`` if any tokenizer step would make a word's token ids depend on its context.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR")
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


def utf8_bytes() -> Column:
    """Return the ``text`` column as valid UTF-8 bytes. Null becomes empty, and invalid sequences become U+FFFD."""
    return make_valid_utf8(text_or_empty()).cast("binary")


def _classify_chars(code_points: np.ndarray) -> np.ndarray:
    """Classify code points using the tokenizers library, to match its Unicode version. Results are cached."""
    char_classes = _char_class_cache.take(code_points)
    if char_classes.all():
        return char_classes
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {LETTER: "a", NUMBER: "1", SIGN: "!"}
    for code_point in np.unique(code_points[char_classes == UNKNOWN]).tolist():
        matching_classes = (
            char_class
            for char_class, example in examples.items()
            if len(pre_tokenize(example + chr(code_point))) == 1
        )
        _char_class_cache[code_point] = next(matching_classes, WHITE_SPACE)
    return _char_class_cache.take(code_points)


def _find_word_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a word-start mask over all characters plus the end position. ``is_boundary`` marks forced splits."""
    char_classes = _classify_chars(code_points)
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is a space.
    last_whitespace = np.flatnonzero(
        (char_classes == WHITE_SPACE) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(contraction)] = False, True
    return is_start


def split_words(
    texts: pa.Array, added_tokens: Sequence[bytes]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts in order, and the offset of each text's first word."""
    data = value_bytes(texts)
    offsets = value_offsets(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    added_spans = np.searchsorted(
        char_offsets, _find_token_spans(data.tobytes(), offsets.tolist(), added_tokens)
    )
    is_boundary = np.zeros(len(char_offsets), bool)
    is_boundary[np.searchsorted(char_offsets, offsets)] = is_boundary[added_spans] = (
        True
    )
    is_start = _find_word_starts(code_points, is_boundary)
    for start, end in added_spans:
        is_start[start + 1 : end] = False
    word_offsets = char_offsets[is_start]
    return binary_array(data, word_offsets).dictionary_encode(), np.searchsorted(
        word_offsets, offsets
    )


def _find_token_spans(
    data: bytes, offsets: list[int], tokens: Sequence[bytes]
) -> list[tuple[int, int]]:
    present_tokens = sorted(
        (token for token in tokens if token in data), key=len, reverse=True
    )
    if not present_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    return [
        match.span()
        for start, end in zip(offsets, offsets[1:])
        for match in pattern.finditer(data, start, end)
    ]


def encode_by_word(
    texts: pa.Array,
    added_tokens: Sequence[bytes],
    encode_words: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Return each text's token ids, using ``encode_words`` to encode each distinct word once."""
    words, text_offsets = split_words(texts, added_tokens)
    word_token_ids = encode_words(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        value_offsets(word_token_ids)[text_offsets].astype(np.int32),
        word_token_ids.flatten(),
    )
