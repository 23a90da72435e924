"""Language identification with a linear softmax classifier over averaged hashed subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). It is
trained with stochastic gradient descent on a bounded sample and then applied to each full text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, octet_length, pmod, xxhash64

from feeline.frames import summarize
from feeline.llm.arrays import (
    NUM_CODE_POINTS,
    DictionaryEncodedPieces,
    flatten_code_points,
    row_sums,
    unicode_class,
)
from feeline.llm.columns import named, text_of
from feeline.llm.runtime import with_arrow_columns

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
_LONGEST_SUBWORD = 4
_BUCKET_BITS = 20
_BLOCK_POSITIONS = 1 << 16
# Every Nth sampled text is held out for score calibration.
_CALIBRATION_STRIDE = 5
_CALIBRATION_PASSAGES = 6000
_LONGEST_PASSAGE = 512
_WORD_SUFFIX = re.compile(r"\S{0,30}")

type Labelled = Sequence[tuple[str, int]]


@dataclass(frozen=True)
class LanguageModel:
    """A trained, picklable language classifier whose size is independent of the corpus size.

    ``rows`` maps a subword's hash bucket to its embedding row; row 0 is the zero vector used for
    out-of-vocabulary subwords. Logits are multiplied by ``scale * n_subwords ** power`` to
    calibrate probabilities across text lengths. ``usual_familiarity`` is the 5th percentile of
    vocabulary coverage (the fraction of subwords seen in training) over held-out passages.
    """

    languages: tuple[str, ...]
    rows: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    power: float = 0.0
    usual_familiarity: float = 0.0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, its probability and the vocabulary coverage per text."""
        logits, n_subwords, coverage = self.evidence(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_subwords = n_subwords > 0
            probs = _softmax(
                logits[has_subwords]
                * self.scale
                * n_subwords[has_subwords, None] ** self.power
            )
            labels[has_subwords] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_subwords] = probs.max(axis=1)
        return labels, scores.round(6), coverage

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the raw logits, subword count and vocabulary coverage per text."""
        table, head = self.embeddings, self.weights
        if len(self.languages) < table.shape[1]:
            # Averaging is linear, so project first and average fewer dimensions.
            table = table @ head
            head = np.eye(len(self.languages))
        columns = np.vstack([np.arange(len(table)) > 0, table.T]).astype(np.float64)

        words = DictionaryEncodedPieces.at_spaces(texts)
        sums = np.zeros((1 + len(columns), len(words.distinct)))
        for buckets, first, offsets in _subword_blocks(words.distinct):
            rows = self.rows.take(buckets).astype(np.intp)
            block_sums = sums[:, first : first + len(offsets) - 1]
            block_sums[0] += row_sums(np.count_nonzero(buckets, axis=0), offsets)
            for total, column in zip(block_sums[1:], columns):
                total += row_sums(column.take(rows).sum(axis=0), offsets)
        totals = np.array([words.totals(values) for values in sums])
        means = totals / np.maximum(totals[0], 1)
        return means[2:].T @ head, totals[0], means[1]


def train_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "lang",
    max_sample_bytes: int = 3_000_000,
    dimensions: int = 16,
    epochs: int = 2,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on labeled rows whose text contains at least one letter.

    The training sample consists of deduplicated full texts, with a budget of ``max_sample_bytes``
    split evenly across languages. Texts are sampled by content hash, so the model is independent
    of row order and partitioning. Any text larger than the per-language budget is skipped.
    If there are no usable rows, the model has no languages and labels every text as undetermined.
    """
    sample = _sample_training_texts(docs, text_col, label_col, max_sample_bytes, seed)
    rng = np.random.default_rng(seed)
    train_texts, held_out = [], []
    for label, texts in enumerate(sample.values()):
        for i, text in enumerate(texts, 1):
            (train_texts if i % _CALIBRATION_STRIDE else held_out).append((text, label))
    examples = list(_split_passages(train_texts, rng))
    model = _fit_sgd(tuple(sample), examples, dimensions, epochs, learning_rate, rng)
    return _calibrate(model, held_out, rng) if held_out else model


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score`` and a ``rejected`` flag.

    A prediction is rejected if its score is below ``min_score`` or its vocabulary coverage is
    below half of ``model.usual_familiarity`` (e.g. for an unseen script). Rejected rows still get
    the most likely language, with ties broken by label in code point order. Null texts and texts
    without letters are labeled 'und' with score 0 and rejected.

    All rows are preserved and classified independently on their full text. Existing columns with
    the same names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def classify(texts: pa.Array) -> list:
        labels, scores, coverage = broadcast_model.value.predict(texts)
        low_coverage = coverage < broadcast_model.value.usual_familiarity / 2
        return [labels, scores, (scores == 0) | (scores < min_score) | low_coverage]

    schema = "lang_pred string, score double, rejected boolean"
    return with_arrow_columns(docs, classify, schema, text_of(text_col))


def _sample_training_texts(
    docs: DataFrame, text_col: str, label_col: str, max_bytes: int, seed: int
) -> dict[str, list[str]]:
    """Return a stratified sample of training texts, keyed by language in code point order."""
    text = text_of(text_col)
    labeled_df = docs.select(
        named(label_col).cast("string").alias("label"),
        text.alias("text"),
        octet_length(text).alias("n_bytes"),
        (pmod(xxhash64(lit(seed), text), 2**53) / 2**53).alias("lot"),
    ).filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    sizes = summarize(
        labeled_df.filter(f"n_bytes <= {max_bytes}"), ["label"], total="sum(n_bytes)"
    ).take(_MAX_LANGUAGES + 1)
    if len(sizes) > _MAX_LANGUAGES:
        raise ValueError(
            f"{label_col} has over {_MAX_LANGUAGES} values, too many for languages"
        )
    if not sizes:
        return {}

    # Downsample each language to a few times its budget to keep the window partitions small.
    budget = max_bytes // len(sizes)
    fractions = create_map(
        *(lit(x) for label, total in sizes for x in (label, 3 * budget / total))
    )
    sampled_df = labeled_df.filter(
        (col("lot") < fractions[col("label")]) & (col("n_bytes") <= budget)
    )
    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy("label").orderBy("lot", "text")
    )
    candidates_df = sampled_df.distinct().select(
        "label", cumulative_bytes.alias("so_far"), "text"
    )
    sample: dict[str, list[str]] = {}
    for label, _, content in sorted(
        candidates_df.filter(f"so_far <= {budget}").collect()
    ):
        sample.setdefault(label, []).append(content)
    return sample


def _split_passages(
    texts: Labelled, rng: np.random.Generator
) -> Iterator[tuple[str, int]]:
    """Split texts into random-length passages so training covers single words up to paragraphs."""
    for text, label in texts:
        start = 0
        while start < len(text):
            end = _WORD_SUFFIX.match(
                text, start + int(_LONGEST_PASSAGE ** rng.random())
            ).end()
            yield text[start:end], label
            start = end


def _fit_sgd(
    languages: tuple[str, ...],
    examples: Labelled,
    dimensions: int,
    epochs: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimize cross-entropy loss using SGD with linear learning rate decay."""
    letters, offsets = _normalize_letters(
        pa.array([text for text, _ in examples], pa.string())
    )
    bags, seen = [], np.zeros(1 << _BUCKET_BITS, bool)
    buckets = _hash_subwords(letters, 0, offsets[-1])
    for start, end, (_, label) in zip(offsets, offsets[1:], examples):
        example_buckets = buckets[:, start:end]
        bucket_ids, counts = np.unique(
            example_buckets[example_buckets > 0], return_counts=True
        )
        if len(bucket_ids):
            seen[bucket_ids] = True
            bags.append((bucket_ids, (counts / counts.sum()).astype(np.float32), label))

    bucket_to_row = (np.cumsum(seen) * seen).astype(np.int32)
    embeddings = np.zeros((seen.sum() + 1, dimensions), np.float32)
    weights = rng.standard_normal((dimensions, len(languages)), np.float32)
    # Enforce a minimum step count; otherwise a tiny sample would barely update the embeddings.
    n_steps = max(epochs * len(bags), 1000) if bags else 0
    for step, i in enumerate(rng.permutation(n_steps).tolist()):
        bucket_ids, frequencies, label = bags[i % len(bags)]
        row_ids = bucket_to_row.take(bucket_ids)
        vectors = embeddings.take(row_ids, axis=0)
        mean = frequencies @ vectors
        error = _softmax(mean @ weights)
        error[label] -= 1
        error *= learning_rate * (1 - step / n_steps)
        embeddings[row_ids] = vectors - frequencies[:, None] * (weights @ error)
        weights -= mean[:, None] * error
    return LanguageModel(languages, bucket_to_row, embeddings, weights)


def _calibrate(
    model: LanguageModel, held_out: Labelled, rng: np.random.Generator
) -> LanguageModel:
    """Grid-search the logit scaling that minimizes log loss on held-out passages.

    Only misclassifications constrain the scale from above, and they are rare, so a small held-out
    set is split repeatedly at different random boundaries.
    """
    examples = []
    while len(examples) < _CALIBRATION_PASSAGES:
        examples.extend(_split_passages(held_out, rng))
    sample_indices = rng.permutation(len(examples))[:_CALIBRATION_PASSAGES]
    texts, labels = zip(*(examples[i] for i in sample_indices))
    logits, n_subwords, coverage = model.evidence(pa.array(texts))
    target_indices = np.arange(len(labels)), np.array(labels)

    def log_loss(scaling: tuple[float, float]) -> float:
        probs = _softmax(logits * scaling[0] * n_subwords[:, None] ** scaling[1])
        return -np.log(probs[target_indices] + 1e-9).mean()

    scale, power = min(
        product(np.geomspace(0.01, 4, 25), np.linspace(0, 1, 6)), key=log_loss
    )
    baseline_coverage = (
        np.quantile(coverage[n_subwords > 0], 0.05) if n_subwords.any() else 0.0
    )
    return replace(model, scale=scale, power=power, usual_familiarity=baseline_coverage)


def _subword_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield bounded-size subword blocks as (buckets, first text index, text offsets in block)."""
    letters, offsets = _normalize_letters(texts)
    for start in range(0, offsets[-1], _BLOCK_POSITIONS):
        end = min(start + _BLOCK_POSITIONS, offsets[-1])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, end)
        block_offsets = np.clip(offsets[first : last + 1], start, end) - start
        yield _hash_subwords(letters, start, end), first, block_offsets


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and offsets, with 0 for non-letters and before each text."""
    code_points, offsets = flatten_code_points(texts)
    letters = np.insert(_build_lowercase_table().take(code_points), offsets[:-1], 0)
    return np.pad(letters, (0, _LONGEST_SUBWORD)), offsets + np.arange(len(offsets))


def _hash_subwords(letters: np.ndarray, start: int, end: int) -> np.ndarray:
    """Return the hash bucket for each subword length and start position, or 0 if invalid.

    A valid subword contains at least one letter and may include a word boundary at either end.
    """
    shifted = [
        letters[start + shift : end + shift] for shift in range(_LONGEST_SUBWORD)
    ]
    valid_masks = [shifted[0] > 0, shifted[0] | shifted[1] > 0, shifted[1] > 0]
    for inner_chars in shifted[2:-1]:
        valid_masks.append(valid_masks[-1] & (inner_chars > 0))
    buckets = np.empty((_LONGEST_SUBWORD, end - start), np.uint32)
    digest = np.uint32(0x811C9DC5)
    for bucket, next_chars, is_valid in zip(buckets, shifted, valid_masks):
        digest = (digest ^ next_chars) * np.uint32(0x9E3779B1)
        np.multiply(digest >> 32 - _BUCKET_BITS, is_valid, out=bucket)
    return buckets


@cache
def _build_lowercase_table() -> np.ndarray:
    table = np.zeros(NUM_CODE_POINTS, np.uint32)
    code_points = np.flatnonzero(unicode_class(r"\p{L}"))
    table[code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in code_points.tolist()
    ]
    return table


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
