"""Helpers for building small test corpora. The texts are synthetic, and some are deliberately malformed."""

import random
from collections.abc import Iterable, Sequence
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "WORD",
    "12 345 !?",
    "It's we'll they'RE ''s 'd  two   spaces \n\n tail  ",
    "naïve Éclair İstanbul \N{KELVIN SIGN}elvin ß 漢字かな 😀 no\xa0break \x00 \x1c \x85",
    "<|endoftext|> ▁marked",
    "same line\nsame line\n \n \nsame line",
    "a a a a a a a a a a a a",
    "x" * 3000 + " " * 700 + "=" * 900,
    " ".join(f"w{i % 7919}" for i in range(20_000)),
    "word",
)

_SYLLABLES = {
    "aa": ("ka", "lo", "mi", "su", "te", "na", "ri", "ho"),
    "bb": ("strö", "ach", "ung", "ber", "ein", "zwi", "keit", "te"),
    "cc": ("qué", "ción", "lla", "ños", "dor", "es", "mi", "ado"),
}
LANGUAGES = tuple(_SYLLABLES)


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_document_table(
    texts: Sequence[str | None], ids: Iterable | None = None, **string_columns
) -> pa.Table:
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    overrides = {
        name: pa.array(values, pa.string()) for name, values in string_columns.items()
    }
    return pa.table(columns | overrides)


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], ids=None, **string_columns
) -> DataFrame:
    return spark.createDataFrame(make_document_table(texts, ids, **string_columns))


def make_benchmark_table(items: Iterable[tuple[int | None, str | None]]) -> pa.Table:
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )


def make_page_table(pages: Iterable[tuple]) -> pa.Table:
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, page)) for page in pages], schema
    )


def with_conflicting_columns(table: pa.Table) -> pa.Table:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = """
        SCORE lang_pred rejected held_out label n_tokens ids secrets redacted n_words licenses base
        contaminated n_hit item_ids key doc id size digest component_id host kept shard payload a.b
    """
    for name in column_names.split():
        table = table.append_column(name, pa.array(["clash"] * len(table), pa.string()))
    return table


def write_tables(output_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()


def read_sample_texts(data_dir: Path) -> list[str]:
    table = pq.read_table(data_dir / "sf0.001" / "documents.parquet").sort_by("doc_id")
    return table["text"].to_pylist()


def generate_unicode_coverage_texts() -> list[str]:
    """Generate texts with each character of the first four Unicode planes followed by a contraction.

    The contraction is a separate token only after a letter or number, so the token ids reveal how
    each character was classified.
    """
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    return [
        "".join(f"{chr(code_point)}'s " for code_point in batch)
        for batch in batched(code_points, 4096)
    ]
