"""Tokenize text using a tokenizer file from the ``tokenizers`` library.

Each document's token ids are packed into one binary value of little-endian unsigned integers, which
Spark transfers and stores much faster than a numeric array.
"""

import json
import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tallymeans.llm.tasks import (
    WorkerSingleton,
    WordCache,
    encode_by_word,
    pack,
    sanitized_text,
    sliced_udf,
    unpack,
)

Encoder = Callable[[str], list[int]]

ID_TYPE = "<u4"

# Encoding uses many times a slice's size in memory, on top of the tokenizer and the word cache.
_SLICE_BYTES = 2**20

# Uncached words are encoded in batches of this size, joined by a separator that is rare in text.
_WORDS_PER_CALL = 64
_WORD_SEPARATOR = "\x01"

# The pipeline of an uncased tokenizer with end-of-word markers, as serialised in its file.
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_UNCASED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_UNCASED_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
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

# Regex character classes for Latin-1 letters, numbers and whitespace.
_LATIN_CHAR_CLASSES = {
    r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ÿ",
    r"\p{N}": "0-9²³¹¼-¾",
    r"\s": r"\t-\r \x85\xA0",
}
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))

# Punctuation that always starts a new pre-token after a letter.
_TRAILING_PUNCTUATION = '.,;:!?)"'


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file. Its contents are broadcast, so only the driver needs the file."""
    return Path(path).read_text(encoding="utf-8")


def token_ids(
    spark: SparkSession, path: str, end_id: int, id_type: str = ID_TYPE
) -> Column:
    """Tokenize ``text`` into a binary column, appending ``end_id`` but no other special tokens."""
    encoder = WorkerSingleton(spark, DocumentEncoder, read_tokenizer(path), end_id)

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.get().encode(texts)
        if ids.max() > np.iinfo(id_type).max:
            raise ValueError(f"id {ids.max()} does not fit the type {id_type}")
        return pack(ids.astype(id_type, copy=False), offsets)

    return sliced_udf(tokenize, "binary", _SLICE_BYTES)(sanitized_text())


class DocumentEncoder:
    """Encodes documents with ``tokenizers`` and appends ``end_id`` to each."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        whitespace_tokenizer = Tokenizer(tokenizer.model)
        whitespace_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        config = json.loads(tokenizer_json)
        pre_tokenize_latin = make_latin_pre_tokenizer(config)

        def encode(text: str) -> list[int]:
            pre_tokenized = pre_tokenize_latin(text)
            backend, input_text = (
                (tokenizer, text)
                if pre_tokenized is None
                else (whitespace_tokenizer, pre_tokenized)
            )
            return backend.encode_batch_fast([input_text], add_special_tokens=False)[
                0
            ].ids

        self._end_id = end_id
        self._encode = make_batch_encoder(config, encode)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` document offsets."""
        ids, offsets = unpack(self._encode(texts), ID_TYPE)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


def make_latin_pre_tokenizer(config: dict) -> Callable[[str], str | None]:
    """Build a fast path that converts text to space-separated pre-tokens for the tokenizer model.

    ``tokenizers`` spends most of its time tracking offsets during normalisation and splitting. For
    the uncased pipeline and Latin-1 text without special tokens, those steps reduce to lowercasing
    and one regex. Otherwise the function returns ``None`` and callers must use the full tokenizer.
    """
    if not _has_uncased_pipeline(config):
        return lambda text: None
    special_tokens = [token["content"].lower() for token in config["added_tokens"]]
    latin_regex = re.compile(r"[\x00-\xFF]*")
    pre_token_regex = re.compile(
        re.sub(
            r"\\p\{.\}|\\s",
            lambda match: _LATIN_CHAR_CLASSES[match[0]],
            _PRE_TOKEN_PATTERN,
        )
    )
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    translation_table = [
        byte_level.pre_tokenize_str(chr(code))[0][0] for code in range(256)
    ]
    translation_table[ord(" ")] = " "

    def pre_tokenize(text: str) -> str | None:
        lowercased = text.lower()
        if not latin_regex.fullmatch(text) or any(
            token in lowercased for token in special_tokens
        ):
            return None
        return " ".join(pre_token_regex.findall(lowercased)).translate(
            translation_table
        )

    return pre_tokenize


def make_batch_encoder(config: dict, encode: Encoder) -> Callable[[pa.Array], pa.Array]:
    """Wrap a single-string encoder as a batch encoder that returns one binary value per text.

    The uncased pipeline never crosses whitespace boundaries, so each distinct word is encoded once
    and cached. Other tokenizers encode each text in full.
    """
    if not _has_uncased_pipeline(config):
        return lambda texts: pa.array(
            map(_ids_to_bytes, map(encode, texts.to_pylist())), pa.binary()
        )
    [divider] = encode(_WORD_SEPARATOR)
    cache = WordCache(partial(_encode_words, encode, divider))
    return partial(encode_by_word, lambda words: cache.encode(_normalize_words(words)))


def _has_uncased_pipeline(config: dict) -> bool:
    """Check that the tokenizer uses the uncased pipeline and no added token is a plain word."""
    return (
        (config["normalizer"] or {}).get("normalizers") == _UNCASED_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _UNCASED_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Rewrite ``Word,`` as ``word ,``, which has the same token ids, to increase cache hits."""
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
    n_bytes = pc.add(pc.binary_length(stems), pc.binary_length(suffixes))
    normalized = pc.binary_join_element_wise(pc.utf8_lower(stems), suffixes, " ")
    return pc.if_else(pc.equal(n_bytes, pc.binary_length(words)), normalized, words)


def _encode_words(encode: Encoder, divider: int, words: list[str]) -> list[bytes]:
    encoded = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        ids = np.array(encode(f" {_WORD_SEPARATOR} ".join(batch)), ID_TYPE)
        ends = [*(np.flatnonzero(ids == divider) * ids.itemsize).tolist(), ids.nbytes]
        if len(ends) == len(batch):
            data = ids.tobytes()
            encoded += [
                data[prev_end + ids.itemsize : end]
                for prev_end, end in zip([-ids.itemsize, *ends], ends)
            ]
        else:
            encoded += [_ids_to_bytes(encode(word)) for word in batch]
    return encoded


def _ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()
