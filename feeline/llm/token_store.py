"""Store token ids as ORC, in document order, for training jobs to read in parallel.

ORC run-length encodes the integers, and its stripes can be read by separate tasks. Row indexes and
a Bloom filter on the document id narrow a document lookup to a single 1,000-row group.
"""

import json
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.models import Model

from feeline.frames import project, summarize
from feeline.llm.arrays import (
    to_list_array,
    chunk_slices,
    flatten_bytes,
    lengths_to_offsets,
)
from feeline.llm.columns import named, text_of
from feeline.llm.pretokens import pretokenize
from feeline.llm.runtime import releasing_shuffles, ship_package
from feeline.llm.shards import DEFAULT_SHARD_BYTES, RangePartitioner
from feeline.operators.sizes import broadcast_if_small

_STORE_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_ROW_OVERHEAD_BYTES = 32
# The smallest row index stride that ORC allows.
_ROWS_PER_INDEX_ENTRY = 1000
_REMEMBERED_BYTES = 64 << 20

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the remaining bytes, in
# order, to code points starting at U+0100.
_UNPRINTABLE = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_UNICODE = np.array(
    [0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)],
    "<u2",
)


class TokenEncoder:
    """Wraps a ``tokenizers`` tokenizer to encode full texts without adding special tokens.

    Special token strings in the input are treated as ordinary text.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._by_pretoken = _has_plain_byte_level_input(json.loads(definition))

    @classmethod
    def from_file(cls, path: str) -> Self:
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, caching by pre-token when pre-tokens are independent."""
        if not self._by_pretoken:
            encoded = self._tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encoded], pa.list_(pa.int32())
            )
        pretokens = pretokenize(texts)
        return pretokens.concatenated(self._pretoken_ids.of(pretokens.distinct))

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _pretoken_ids(self) -> "_PretokenIds":
        return _PretokenIds(self._tokenizer.model)


class _PretokenIds:
    """Arrow-backed cache of token ids by pre-token. The model is called only on cache misses.

    When the cache exceeds its size limit, it evicts everything except the latest batch's
    pre-tokens, which include the frequent ones.
    """

    def __init__(self, model: Model):
        self._model = model
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def of(self, unique_pretokens: pa.LargeBinaryArray) -> pa.ListArray:
        hits = pc.index_in(self._pieces, unique_pretokens)
        cache_indices = np.full(len(unique_pretokens), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        uncached = unique_pretokens.take(misses)
        pretokens = pa.concat_arrays([self._pieces, uncached])
        ids = pa.concat_arrays([self._ids, self._tokenize(uncached)])
        batch_ids = ids.take(cache_indices)
        fits_cache = pretokens.nbytes + ids.nbytes <= _REMEMBERED_BYTES
        self._pieces, self._ids = (
            (pretokens, ids) if fits_cache else (unique_pretokens, batch_ids)
        )
        return batch_ids

    def _tokenize(self, pretokens: pa.LargeBinaryArray) -> pa.ListArray:
        data, offsets = flatten_bytes(pretokens)
        mapped_text = _BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")
        ids, id_offsets = [], [0]
        for start, end in pairwise(offsets.tolist()):
            ids += [token.id for token in self._model.tokenize(mapped_text[start:end])]
            id_offsets.append(len(ids))
        return to_list_array(pa.array(ids, pa.int32()), np.array(id_offsets))


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: TokenEncoder,
    *,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = DEFAULT_SHARD_BYTES,
    stripe_bytes: int = 16 << 20,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to the new directory ``path``.

    Rows are range-partitioned by integer id, with one ORC file per roughly ``shard_bytes`` of text.
    The manifest records each shard's starting token offset. It is written last and commits the
    store.

    Null or empty text is encoded as just ``end_id``. Null ids sort first, and rows with duplicate
    ids are all stored, ordered by text. Other columns are ignored. Empty input produces an empty
    store.
    """
    spark = docs.sparkSession
    ship_package(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    texts = docs.select(
        named(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text")
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": _ROWS_PER_INDEX_ENTRY,
        "orc.row.index.stride": _ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    with releasing_shuffles(spark):
        size_expr = f"octet_length(text) + {_ROW_OVERHEAD_BYTES}"
        ordered = RangePartitioner.plan(texts, "doc_id", size_expr, shard_bytes).sort(
            texts, "doc_id", "text"
        )
        encoded = ordered.mapInArrow(
            lambda batches: _encode_shard(batches, broadcast_encoder.value, end_id),
            _STORE_SCHEMA,
        )
        encoded.write.options(**orc_options).orc(f"{path}/tokens")

    shard_stats = summarize(
        _read_token_files(spark, path),
        ["shard"],
        first_doc_id="min(doc_id)",
        last_doc_id="max(doc_id)",
        n_documents="count(*)",
        n_tokens="sum(n_tokens)",
    )
    # Safe to collect to the driver: there is one row per shard and the shard count is bounded.
    manifest = shard_stats.toArrow().sort_by("shard")
    shard_starts = pa.array(
        lengths_to_offsets(manifest["n_tokens"].to_numpy())[:-1], pa.int64()
    )
    manifest = spark.createDataFrame(
        manifest.append_column("shard_start", shard_starts)
    )
    manifest.coalesce(1).write.parquet(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to ORC, which prunes by statistics and Bloom filters.
    """
    shard_starts = spark.read.parquet(f"{path}/manifest").select("shard", "shard_start")
    joined = _read_token_files(spark, path).join(
        broadcast_if_small(shard_starts), "shard"
    )
    return project(
        joined, "doc_id", start="shard_start + offset", n_tokens="n_tokens", ids="ids"
    )


def _read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STORE_SCHEMA).orc(f"{path}/tokens")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        for rows in (batch[chunk] for chunk in chunk_slices(batch["text"])):
            ids = encoder.encode(rows["text"])
            raw_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
            terminated_ids = np.insert(
                ids.flatten().to_numpy(), raw_offsets[1:], end_id
            )
            offsets = raw_offsets + np.arange(len(raw_offsets))
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "shard": rows["shard"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(terminated_ids, offsets),
                }
            )
            tokens_written += len(terminated_ids)


def _has_plain_byte_level_input(definition: dict) -> bool:
    """Return whether the model is deterministic and gets only standard byte-level pre-tokens."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
