"""Tests that the phrase Bloom filter has no false negatives and a low false positive rate."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feeline.llm.arrays import LOWER_ASCII
from feeline.llm.phrase_filter import PhraseBloomFilter
from tests.llm.corpus import generate_text

WORDS = st.sampled_from(["a", "B", "b", "é", "漢字", "12"])


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.lists(WORDS, min_size=1, max_size=5).map(" ".join)), max_size=3
    ),
    st.lists(st.lists(WORDS, max_size=30).map(" ".join), min_size=1),
)
def test_has_no_false_negatives(phrase_batches, texts):
    phrases = [phrase for batch in phrase_batches for phrase in batch]
    bloom_filter = PhraseBloomFilter(len(phrases), bytes(LOWER_ASCII))
    for batch in phrase_batches:
        bloom_filter.add(pa.array(batch, pa.string()))
    for text, is_candidate in zip(
        texts, bloom_filter.may_occur_in(pa.array(texts)), strict=True
    ):
        contains_phrase = any(
            f" {phrase.lower()} " in f" {text.lower()} " for phrase in phrases
        )
        assert is_candidate or not contains_phrase


def test_false_positive_rate_is_low():
    phrases = [generate_text(seed, 13) for seed in range(2000)]
    bloom_filter = PhraseBloomFilter(len(phrases), bytes(LOWER_ASCII))
    bloom_filter.add(pa.array(phrases))
    unrelated_texts = [generate_text(seed, 300) for seed in range(2000, 2500)]
    assert bloom_filter.may_occur_in(pa.array(unrelated_texts)).mean() < 0.03
    assert bloom_filter.may_occur_in(
        pa.array(map(" ".join, zip(unrelated_texts, phrases)), pa.string())
    ).all()
