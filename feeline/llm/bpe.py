"""Byte-level BPE encoding and decoding, with merges vectorized over padded matrices.

The distinct pre-tokens of a batch are bucketed by length. In each iteration, every row of a bucket's
matrix merges its leftmost lowest-rank pair and shifts the rest left; finished rows are removed.
"""

import base64
import hashlib
import heapq
from collections.abc import Mapping
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from feeline.llm.arrays import (
    PairHashTable,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    pack_ids,
)
from feeline.llm.columns import named, text_of
from feeline.llm.pretokens import STANDARD_SPLIT_PATTERN, pretokenize
from feeline.llm.runtime import with_arrow_columns

# Maximum pre-token length in bytes for each bucket.
_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
_PAD = _NO_MERGE = np.iinfo(np.int32).max


class BytePairCodec:
    """Byte-level BPE codec. A token's id is also its merge rank: lower ids merge first."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = STANDARD_SPLIT_PATTERN
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        merges = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pattern = pattern
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merges = PairHashTable(merges, _NO_MERGE)

    @classmethod
    def from_file(cls, path: str, pattern: str = STANDARD_SPLIT_PATTERN) -> Self:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special token strings are treated as ordinary text."""
        pretokens = pretokenize(texts, self._pattern)
        return pretokens.concatenated(self._encode_pieces(pretokens.distinct))

    def decode(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode each list of token ids to bytes, skipping null and out-of-vocabulary ids."""
        flat_ids = ids.flatten()
        offsets = ids.offsets.to_numpy()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        data, byte_offsets = flatten_bytes(
            self._tokens.take(pc.if_else(in_range, flat_ids, None)).fill_null(b"")
        )
        return to_binary_array(data, byte_offsets[offsets - offsets[0]])

    def _encode_pieces(self, pretokens: pa.Array) -> pa.ListArray:
        # A pre-token found in the vocabulary maps directly to its id, even if no merges produce it.
        vocab_ids = pc.index_in(pretokens, self._tokens).fill_null(-1).to_numpy()
        buckets = np.searchsorted(_WIDTHS, pc.binary_length(pretokens).to_numpy())
        indices = [np.flatnonzero(vocab_ids >= 0)]
        encoded = [to_list_array(vocab_ids[indices[0]], np.arange(len(indices[0]) + 1))]
        for bucket in np.unique(buckets[vocab_ids < 0]):
            indices.append(np.flatnonzero((buckets == bucket) & (vocab_ids < 0)))
            data, offsets = flatten_bytes(pretokens.take(indices[-1]))
            merge = (
                self._merge_matrix if bucket < len(_WIDTHS) else self._merge_long_rows
            )
            encoded.append(merge(self._byte_ids.take(data), offsets))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(indices), kind="stable")
        )

    def _merge_matrix(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply merges to all rows at once. A padding column on each side avoids bounds checks."""
        lengths = np.diff(offsets)[:, None]
        columns = np.arange(lengths.max() + 2)
        token_mask = (columns > 0) & (columns <= lengths)
        tokens, ranks, merged = np.full((3, *token_mask.shape), _PAD, np.int32)
        tokens[token_mask] = ids
        pair_mask = token_mask & (columns < lengths)
        ranks[pair_mask] = self._merges.get(
            tokens[pair_mask], tokens[:, 1:][pair_mask[:, :-1]]
        )

        rows = np.arange(len(tokens))
        while len(rows):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), pos]
            if (done := min_rank == _NO_MERGE).any():
                merged[rows[done], : tokens.shape[1]] = tokens[done]
                rows, tokens, ranks, pos, min_rank = (
                    x[~done] for x in (rows, tokens, ranks, pos, min_rank)
                )
            prefix_mask = columns[: tokens.shape[1] - 1] <= pos[:, None]
            tokens = np.where(prefix_mask, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(prefix_mask, ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            tokens[row_idx, pos] = min_rank
            ranks[row_idx, pos - 1] = self._merges.get(
                tokens[row_idx, pos - 1], min_rank
            )
            ranks[row_idx, pos] = self._merges.get(min_rank, tokens[row_idx, pos + 1])
        token_mask = merged != _PAD
        return to_list_array(
            merged[token_mask], lengths_to_offsets(token_mask.sum(axis=1))
        )

    def _merge_long_rows(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        rows = [self._merge_long_row(row) for row in np.split(ids, offsets[1:-1])]
        return to_list_array(
            np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
        )

    def _merge_long_row(self, ids: np.ndarray) -> np.ndarray:
        """Merge in the same order as ``_merge_matrix``, using a heap to avoid quadratic time."""
        tokens = np.pad(ids, 1, constant_values=_PAD)
        ranks = self._merges.get(tokens[:-1], tokens[1:])
        prev_pos = np.arange(len(tokens)) - 1
        next_pos = np.arange(len(tokens)) + 1
        heap = sorted(rank << 32 | pos for pos, rank in enumerate(ranks.tolist()))
        while (entry := heapq.heappop(heap)) >> 32 != _NO_MERGE:
            rank, pos = divmod(entry, 1 << 32)
            if ranks[pos] != rank:
                continue
            left = int(prev_pos[pos])
            removed = next_pos[pos]
            right = next_pos[next_pos[pos]]
            tokens[pos], tokens[removed], ranks[removed] = rank, _PAD, _NO_MERGE
            next_pos[pos], prev_pos[right] = right, pos
            window = tokens[[left, pos, right]]
            for pair_pos, new_rank in zip(
                (left, pos), self._merges.get(window[:2], window[1:]).tolist()
            ):
                ranks[pair_pos] = new_rank
                heapq.heappush(heap, new_rank << 32 | pair_pos)
        return tokens[tokens != _PAD]


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add ``ids``, the token ids of the full text. Null or empty text gives an empty array.

    Every row is kept and encoded independently. An existing ``ids`` column is replaced.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)
    return with_arrow_columns(
        docs,
        lambda texts: [codec_bc.value.encode(texts)],
        "ids array<int>",
        text_of(text_col),
    )


def decode_ids(df: DataFrame, codec: BytePairCodec, ids_col: str = "ids") -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, skipping null and unknown ids."""
    codec_bc = df.sparkSession.sparkContext.broadcast(codec)
    ids = coalesce(named(ids_col), array())
    return with_arrow_columns(
        df, lambda batch: [codec_bc.value.decode(batch)], "decoded binary", ids
    )


def encode_and_verify(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text", keep_ids: bool = True
) -> DataFrame:
    """Encode each text as ``encode_texts`` does, and decode it again in the same pass.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256``, which must equal the digest of the text. Adds ``ids`` if ``keep_ids`` is set.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)

    def round_trip(texts: pa.Array) -> list:
        ids = codec_bc.value.encode(texts)
        digests = [
            [hashlib.sha256(payload).hexdigest() for payload in payloads]
            for payloads in (pack_ids(ids), codec_bc.value.decode(ids).to_pylist())
        ]
        return [ids.value_lengths(), *digests, *([ids] if keep_ids else [])]

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        schema += ", ids array<int>"
    return with_arrow_columns(docs, round_trip, schema, text_of(text_col))
