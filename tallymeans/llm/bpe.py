"""Byte-pair encoding (BPE) using dynamic programming over prefixes instead of a merge loop.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible,
meaning the pair's text encodes to that same pair. Each prefix of a word therefore has a unique last
token: an Aho-Corasick automaton lists the tokens ending there, and only one is compatible with the
last token of the preceding prefix. Backtracking from the end of the word gives the same ids as
standard BPE, in time linear in the word's length.

The ``tokenizers`` library only normalises and pre-tokenizes the text, per the tokenizer file.
Null or empty text encodes to no ids and decodes to an empty string. Text matching a special token
is encoded as that token. Truncation and padding settings are ignored.
"""

import json
import math
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymeans.llm.corpus import unique_column_name
from tallymeans.llm.tasks import WorkerSingleton, sanitized_text, sliced_udf, unpack
from tallymeans.llm.tokens import (
    ID_TYPE,
    make_batch_encoder,
    make_latin_pre_tokenizer,
    read_tokenizer,
)

# Code point offset added to a word's last character, so end-of-word tokens match only there.
_END_OF_WORD_SHIFT = 0x1000

# Size of the LRU cache of encoded words; it matters when whitespace is part of the tokens.
_WORD_CACHE_SIZE = 2**15


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``, packed as little-endian uint32."""
    codec = _broadcast_codec(docs, tokenizer_path)
    encode_udf = sliced_udf(lambda texts: codec.get().encode(texts), "binary")
    return docs.withColumn("ids", encode_udf(sanitized_text()))


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens. Null is treated as empty."""
    codec = _broadcast_codec(df, tokenizer_path)
    decode_udf = sliced_udf(lambda ids: codec.get().decode(ids), "string")
    return df.withColumn("decoded", decode_udf(F.coalesce("ids", F.lit(b""))))


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids`` and ``decoded`` in one pass, to show what a tokenizer round trip preserves."""
    codec = _broadcast_codec(docs, tokenizer_path)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.get().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.get().decode(ids)], ["ids", "decoded"]
        )

    struct_col = unique_column_name(docs, "both")
    result = sliced_udf(round_trip, "ids binary, decoded string")(sanitized_text())
    fields = {name: F.col(struct_col)[name] for name in ("ids", "decoded")}
    return docs.withColumn(struct_col, result).withColumns(fields).drop(struct_col)


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> WorkerSingleton:
    tokenizer_json = read_tokenizer(tokenizer_path)
    spec = json.loads(tokenizer_json)
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        spec["model"]["type"] != "BPE"
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or any(spec["model"].get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return WorkerSingleton(df.sparkSession, Codec, tokenizer_json)


class PrefixEncoder:
    """Encodes individual words, given a vocabulary and its merges in rank order."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list,
        end_of_word_suffix: str | None = None,
    ):
        self._word_end = end_of_word_suffix
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)
        }
        patterns = {
            token_id: self._spell(token) for token, token_id in vocabulary.items()
        }
        # Maps each reachable token id to its (merge rank, left child, right child).
        self._made = {
            token_id: (-1, None, None)
            for token_id, s in patterns.items()
            if len(s) == 1
        }
        for rank, (a, b) in enumerate(merges):
            left, right = vocabulary[a], vocabulary[b]
            if (
                left in self._made
                and right in self._made
                and self._compatible(left, right, rank)
            ):
                self._made[vocabulary[a + b]] = rank, left, right

        self._automaton = ahocorasick.Automaton()
        for token_id in self._made:
            self._automaton.add_word(
                patterns[token_id], (token_id, len(patterns[token_id]))
            )
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word. All its characters must be in the vocabulary."""
        last_tokens = [None] * len(word)
        for end, match in self._automaton.iter(
            _mark_word_end(word) if self._word_end else word
        ):
            if last_tokens[end] is None:
                token_id, length = match
                if length > end or self._compatible(
                    last_tokens[end - length][0], token_id
                ):
                    last_tokens[end] = match
        ids, end = [], len(word) - 1
        while end >= 0:
            token_id, length = last_tokens[end]
            ids.append(token_id)
            end -= length
        return ids[::-1]

    def _compatible(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge before ``rank_limit`` crosses the boundary between two tokens.

        Their merges are undone in reverse order. At each step, the two boundary tokens must not
        merge before either is consumed by another merge; rank ties go to the leftmost merge.
        """
        ranks, merge_tree = self._ranks, self._made
        while ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_boundary = merge_tree[left]
            right_rank, right_boundary, _ = merge_tree[right]
            if left_rank > right_rank:
                left, rank_limit = left_boundary, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_boundary, right_rank + 1
            else:
                return True
        return False

    def _spell(self, token: str) -> str:
        if (
            self._word_end
            and token.endswith(self._word_end)
            and token != self._word_end
        ):
            return _mark_word_end(token.removesuffix(self._word_end))
        return token


class Codec:
    """Encodes and decodes Arrow arrays of texts according to a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        word_encoder = PrefixEncoder(
            model["vocab"], model["merges"], model.get("end_of_word_suffix")
        )
        self._encode_word = lru_cache(_WORD_CACHE_SIZE)(word_encoder.encode)
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special).items()
        }
        self._names = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        empty_vocab_spec = spec | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._steps = Tokenizer.from_str(json.dumps(empty_vocab_spec))
        self._split_latin = make_latin_pre_tokenizer(spec)
        self.encode = make_batch_encoder(spec, self._encode_text)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each packed id sequence to text. Without a decoder, tokens are joined by spaces."""
        ids, offsets = unpack(packed_ids, ID_TYPE)
        tokens = pa.LargeListArray.from_arrays(offsets, self._names.take(ids))
        if self._steps.decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            map(self._steps.decoder.decode, tokens.to_pylist()), pa.string()
        )

    def _encode_text(self, text: str) -> list[int]:
        if (pre_tokenized := self._split_latin(text)) is not None:
            return list(
                chain.from_iterable(map(self._encode_word, pre_tokenized.split()))
            )
        ids = []
        for part in filter(None, self._at_special.split(text)):
            if part in self._special:
                ids.append(self._special[part])
                continue
            if self._steps.normalizer is not None:
                part = self._steps.normalizer.normalize_str(part)
            for word, _ in self._steps.pre_tokenizer.pre_tokenize_str(part):
                ids += self._encode_word(word)
        return ids


def _mark_word_end(word: str) -> str:
    return word and word[:-1] + chr(ord(word[-1]) + _END_OF_WORD_SHIFT)
