"""Tests that the plain-word fast path yields the same token IDs as the reference tokenizer."""

import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetspan.llm.plain_words import build_plain_word_encoder
from fleetspan.llm.vocabularies import (
    WORD_TOKENIZER_FILE,
    read_vocabulary,
    tokenizer_encoder,
)
from fleetspan.llm.words import build_id_lists

TEXT_FRAGMENTS = [
    *"abeTHÉéñßÿÞЖжЁΣİ×µ中7'.,;:!?#$%&*\")(-<|>",
    *" \n\t\r\x0b\x0c\x1c\x85\xa0́̆",
    *["the", "Ing", "'s", "'LL", "</w>", "<|endoftext|>", "<|ENDOFTEXT|>"],
    *[" "] * 15,
]


def random_texts(seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(1000)
    ]


def assert_matches_reference_tokenizer(tokenizer_bytes, batches, cache_bytes=1 << 20):
    encode = tokenizer_encoder(tokenizer_bytes, cache_bytes)
    reference = Tokenizer.from_buffer(tokenizer_bytes)
    for texts in batches:
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("cache_bytes", [1 << 10, 1 << 20])
def test_mixed_texts_match_reference_tokenizer(cache_bytes):
    edge_cases = [
        [""],
        ["7"],
        ["Word"],
        ["word,", " Word", "\nword"],
        ["a" * 50_000 + "." * 500],
    ]
    batches = [*edge_cases, *map(random_texts, range(4)), *edge_cases]
    assert_matches_reference_tokenizer(
        read_vocabulary(WORD_TOKENIZER_FILE), batches, cache_bytes
    )


def test_only_non_plain_words_use_fallback_encoder():
    fallback_words = []

    def encode_fallback(words):
        fallback_words.extend(words)
        return build_id_lists([0] * (len(words) + 1), [])

    tokenizer = Tokenizer.from_buffer(read_vocabulary(WORD_TOKENIZER_FILE))
    encode = build_plain_word_encoder(tokenizer, encode_fallback, 1 << 20)
    encode([" Straße,", " it's", "\n\nÉTÉ!!", " 42", " слово."])
    assert fallback_words == [" it's", " 42"]


@pytest.mark.parametrize("step", ["normalizer", "pre_tokenizer"])
def test_fast_path_is_disabled_when_tokenizer_preserves_case_or_spaces(step):
    tokenizer = Tokenizer.from_str(
        json.dumps(json.loads(read_vocabulary(WORD_TOKENIZER_FILE)) | {step: None})
    )
    assert build_plain_word_encoder(tokenizer, list, 1 << 20) is None


@pytest.mark.parametrize("token", ["theb", "?#"])
def test_added_tokens_inside_plain_words(token):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(WORD_TOKENIZER_FILE))
    tokenizer.add_tokens([token])
    assert_matches_reference_tokenizer(
        tokenizer.to_str().encode(), [[f"a a{token}. b"], random_texts(0)]
    )
