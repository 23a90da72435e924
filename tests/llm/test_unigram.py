"""Trie-based token counts match a reference Viterbi search over the full text."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from feeline.llm import inputs, jobs, unigram
from feeline.llm.unigram import PrefixTrie, UnigramModel, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    read_sample_texts,
)

PIECES = st.from_regex("▁{0,2}[ab]{1,3}|▁+", fullmatch=True)


def viterbi(text, scores):
    """Return the best (log probability, -token count), with byte fallback for unknown characters."""
    text = text.replace(" ", "▁")
    unk_score = min(scores.values()) - 10
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        candidates = [
            (best[-1][0] + unk_score, best[-1][1] - len(text[end - 1].encode()))
        ]
        for start in range(max(0, end - 16), end):
            if text[start:end] in scores:
                candidates.append(
                    (best[start][0] + scores[text[start:end]], best[start][1] - 1)
                )
        best.append(max(candidates))
    return best[-1]


def test_trie_shares_nodes_for_common_prefixes():
    trie = PrefixTrie(pa.array(["tea", "ten", "t", "in", "téa"]))
    assert trie.depths.tolist() == [0, 1, 1, 2, 2, 2, 3, 3, 3]
    assert trie.depths[trie.terminals].tolist() == [3, 3, 1, 2, 3]


@given(
    st.dictionaries(PIECES, st.integers(-6, -1), min_size=1),
    st.lists(st.text("ab é", max_size=15), max_size=6),
)
@settings(max_examples=150, deadline=None, database=None)
def test_small_vocabularies_with_tied_scores_match_viterbi(scores, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(unigram, "_BLOCK_NODES", 5)
        _, counts, log_probs = UnigramModel(scores).measure(
            pa.array(texts, pa.string())
        )
    assert list(zip(log_probs, -counts)) == [viterbi(text, scores) for text in texts]


def test_token_counts_match_full_document_viterbi(spark, data_dir):
    model = UnigramModel.from_sentencepiece(
        inputs.vocabulary_path(inputs.PIECE_VOCABULARY)
    )
    texts = [*EDGE_CASE_TEXTS, *read_sample_texts(data_dir)[:30]]
    rows = collect_sorted(count_tokens(make_documents_df(spark, texts), model))
    for row, text in zip(rows, texts, strict=True):
        log_prob, negated_count = viterbi(
            f" {text}" if text else "", model.log_probabilities
        )
        assert row["n_tokens"] == -negated_count
        assert row["log_probability"] == pytest.approx(log_prob)


def test_bpe_vocabulary_counts_approximate_sentencepiece(spark, data_dir):
    bpe_tokenizer = sentencepiece.SentencePieceProcessor(
        inputs.vocabulary_path(inputs.PIECE_VOCABULARY)
    )
    expected = sum(map(len, bpe_tokenizer.encode(read_sample_texts(data_dir))))
    rows = collect_sorted(jobs.token_counts(spark, str(data_dir / "sf0.001")))
    assert sum(row["n_tokens"] for row in rows) == pytest.approx(expected, rel=0.06)


def test_rejects_piece_crossing_word_boundary():
    with pytest.raises(ValueError, match="spans two words"):
        UnigramModel({"a▁b": -1.0})
