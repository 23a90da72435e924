"""Write web pages as sharded WARC archives that are byte-for-byte reproducible.

Each task writes one range of page ids to temporary files and renames each completed file to a
content-addressed name, so task retries are idempotent. The archive becomes visible once Spark
commits the manifest, and readers open only the files listed in it.
"""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import from_arrow_schema

from feeline.frames import project, union_all
from feeline.llm.columns import named, text_of
from feeline.llm.runtime import MIN_HOT_DOCUMENTS, releasing_shuffles, ship_package
from feeline.llm.shards import DEFAULT_SHARD_BYTES, MAX_SHARDS, RangePartitioner
from feeline.llm.warc_records import Page, format_record, parse_records
from feeline.operators.skew import with_group_totals
from feeline.sources.files import Folder
from feeline.sources.scratch import stage_to_parquet

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_bytes": pa.int64(),
        "n_records": pa.int64(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
        "sha256": pa.string(),
        "split_offsets": pa.list_(pa.int64()),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "file": pa.string(),
    }
)
# Target uncompressed size of an input split. Splits start on record boundaries.
_SPLIT_BYTES = 8 << 20
_HEADER_BYTES = 500


class _GzipMember(NamedTuple):
    """A WARC record compressed as a standalone gzip member."""

    shard: int
    page_id: int | None
    raw_bytes: int
    content: bytes


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    min_revisit_bytes: int = 1000,
    max_file_bytes: int = 10**9,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Write one WARC record per row, ordered by integer id, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the largest id
    become response records and the rest become revisit records. Files roll over before their
    compressed size exceeds ``max_file_bytes``, though a single-record file may be larger. ``path``
    must not contain a committed archive, and must be accessible to both Spark and pyarrow.

    Null payloads are written as empty, and null or empty URLs are read back as null. Rows with a
    null id sort first and are written as responses, without deduplication. Duplicate rows each get
    a record with a unique record id. Other columns are ignored. Empty input produces an archive
    with no WARC files.
    """
    spark = pages.sparkSession
    folder = Folder(spark, path)
    if folder.names_in("manifest"):
        raise FileExistsError(f"{path} already holds an archive")
    ship_package(spark)
    records = pages.select(
        named(id_col).cast("long").alias("page_id"),
        text_of(url_col).alias("url"),
        coalesce(named(payload_col).cast("binary"), lit(b"")).alias("payload"),
    )
    write_partition = partial(
        _write_shard,
        uri=folder.uri,
        date=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        max_file_bytes=max_file_bytes,
    )
    with releasing_shuffles(spark):
        metadata = project(
            records,
            "page_id",
            "url",
            size="length(payload)",
            digest="unhex(sha2(payload, 256))",
        )
        metadata = stage_to_parquet(metadata)
        partitioner = RangePartitioner.plan(
            metadata, "page_id", f"size + {_HEADER_BYTES}", shard_bytes
        )
        # Revisit marker rows have a null URL, so each sorts just before its page. This avoids a
        # join, and the payloads are shuffled only once.
        with_markers = union_all([records, _find_revisits(metadata, min_revisit_bytes)])
        ordered = partitioner.sort(with_markers, "page_id", "url", "payload")
        files = ordered.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
        # One row per WARC file, written as a single Parquet file so that the commit is atomic.
        manifest = files.repartition(1).sortWithinPartitions("file")
        manifest.write.parquet(f"{path}/manifest", mode="append")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive's file names, sizes, id ranges and digests. File names sort in id order."""
    return spark.read.parquet(f"{path}/manifest")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the records of an archive written by ``write_warc``, verifying their digests.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) describe the full payload. For a
    revisit, ``payload`` is null and ``refers_to`` is the id of the page that stores it. Large
    files are split across multiple tasks.
    """
    ship_package(spark)
    splits = project(
        read_manifest(spark, path).selectExpr(
            "*", "posexplode(split_offsets) AS (number, start)"
        ),
        "file",
        "start",
        end="coalesce(get(split_offsets, number + 1), n_bytes)",
    )
    schema = (
        _RECORDS_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else _RECORDS_SCHEMA
    )
    read_partition = partial(_read_splits, uri=Folder(spark, path).uri, schema=schema)
    n_tasks = min(max(1, splits.count()), MAX_SHARDS)
    return splits.repartition(n_tasks).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _find_revisits(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``page_id``, ``digest`` and ``original`` page of each revisit record."""
    with_originals = with_group_totals(
        metadata.where(f"size >= {min_bytes} AND page_id IS NOT NULL"),
        "digest",
        {"original": "max(struct(page_id, url))"},
        min_rows=MIN_HOT_DOCUMENTS,
    )
    return with_originals.where("page_id < original.page_id").select(
        "page_id", "digest", "original"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, max_file_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_index = file_bytes = 0

    def assign_file(member: _GzipMember) -> tuple[int, int]:
        nonlocal file_index, file_bytes
        if file_bytes and file_bytes + len(member.content) > max_file_bytes:
            file_index, file_bytes = file_index + 1, 0
        file_bytes += len(member.content)
        return member.shard, file_index

    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (shard, serial), members in groupby(_compress_records(rows, date), assign_file):
        entry = _write_file(uri, f"pages-{shard:05d}-{serial:05d}", members)
        yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)


def _compress_records(rows: Iterator[dict], date: str) -> Iterator[_GzipMember]:
    """Format and compress the sorted pages, applying the revisit markers that precede each one."""
    for page_id, page_rows in groupby(rows, itemgetter("page_id")):
        originals: dict[bytes, Page] = {}
        for (url, payload), group in groupby(page_rows, itemgetter("url", "payload")):
            if payload is None:
                originals = {
                    marker["digest"]: Page(**marker["original"]) for marker in group
                }
                continue
            original = (
                originals.get(hashlib.sha256(payload).digest()) if originals else None
            )
            for duplicate_index, row in enumerate(group):
                record = format_record(
                    Page(page_id, url), payload, date, duplicate_index, original
                )
                yield _GzipMember(
                    row["shard"], page_id, len(record), zlib.compress(record, wbits=31)
                )


def _write_file(uri: str, stem: str, members: Iterator[_GzipMember]) -> dict:
    """Write one WARC file, move it to its final path, and return its manifest entry."""
    filesystem, folder = _resolve_filesystem(uri)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{stem}-{uuid4().hex}.open"
    digest = hashlib.sha256()
    entry = {"n_bytes": 0, "n_records": 0, "split_offsets": [0]}
    split_bytes = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for member in members:
            if split_bytes >= _SPLIT_BYTES:
                entry["split_offsets"].append(entry["n_bytes"])
                split_bytes = 0
            stream.write(member.content)
            digest.update(member.content)
            split_bytes += member.raw_bytes
            entry["n_bytes"] += len(member.content)
            entry["n_records"] += 1
            entry.setdefault("first_page_id", member.page_id)
            entry["last_page_id"] = member.page_id
    name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
    if filesystem.get_file_info(f"{folder}/{name}").is_file:
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, f"{folder}/{name}")
    return {**entry, "file": name, "sha256": digest.hexdigest()}


def _read_splits(
    batches: Iterator[pa.RecordBatch], uri: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_filesystem(uri)
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{folder}/{split['file']}") as source:
            content = source.read_at(split["end"] - split["start"], split["start"])
        if len(content) < split["end"] - split["start"]:
            raise ValueError(f"{split['file']} is shorter than the manifest says")
        records = parse_records(
            io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
        )
        yield pa.RecordBatch.from_pylist([record | split for record in records], schema)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a pyarrow filesystem and path, mapping ``s3a`` to ``s3``."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
