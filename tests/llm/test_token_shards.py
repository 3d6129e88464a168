import json
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from tallymeans.llm.grammar import MIN_PAIR_COUNT, compress
from tallymeans.llm.tokens import (
    DocumentEncoder,
    make_latin_pre_tokenizer,
    read_tokenizer,
)
from tests.llm.brute_force import encode_token_ids


def test_most_frequent_pair_becomes_first_rule():
    ids = np.array(
        [n for i in range(10) for n in (1, 2, 3 if i < 6 else 10 + i, 30 + i)]
    )
    grammar = compress(ids)
    assert grammar.rules.tolist() == [[1, 2], [grammar.first_rule, 3]]
    assert grammar.lengths.tolist() == [2, 3]
    assert len(grammar.symbols) == 40 - 10 - 6


@pytest.mark.parametrize("period", [np.array([7]), np.arange(500)])
def test_long_repeats_compress_to_few_symbols(period):
    ids = np.tile(period, 100_000 // len(period))
    grammar = compress(ids)
    assert len(grammar.symbols) <= 6 * MIN_PAIR_COUNT
    assert np.array_equal(grammar.extract(0, len(ids)), ids)


def test_stops_adding_rules_when_symbol_space_is_exhausted():
    rng = np.random.default_rng(0)
    ids = np.tile(rng.integers(61_000, size=20_000), 6)
    grammar = compress(ids)
    assert grammar.first_rule + len(grammar.rules) == 2**16 - 1
    assert np.array_equal(grammar.extract(0, len(ids)), ids)


@trials(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 2, 99_999]), max_size=40),
    st.integers(1, 12),
    st.data(),
)
def test_extracted_range_matches_original_slice(period, n_repeats, data):
    ids = np.array(period * n_repeats, np.uint32)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert compress(ids).extract(start, stop).tolist() == ids[start:stop].tolist()


def test_latin_pre_tokenizer_matches_reference_for_all_character_pairs(
    tokenizer, tokenizer_file
):
    pre_tokenize = make_latin_pre_tokenizer(json.loads(read_tokenizer(tokenizer_file)))
    for first in map(chr, range(256)):
        text = (
            "".join(f"{first}{chr(second)}" for second in range(256))
            + f"{first}'LL'rex'Ve"
        )
        expected = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(text)
        )
        assert pre_tokenize(text).split(" ") == [pre_token for pre_token, _ in expected]
    assert pre_tokenize("e\u0301") is None and pre_tokenize("a<|endoftext|>") is None


def test_encoder_matches_reference_tokenizer_on_random_text(tokenizer, tokenizer_file):
    rng = random.Random(0)
    fragments = [*map(chr, range(256)), *"aSÉß.,!?)\"' " * 40]
    fragments += ["\N{COMBINING CARON}", "'s", "<|endoftext|>"] * 10
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(10_000)]
    ids, offsets = DocumentEncoder(read_tokenizer(tokenizer_file), end_id=5).encode(
        pa.array(texts)
    )
    actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
    assert actual == [encode_token_ids(tokenizer, text) + [5] for text in texts]
