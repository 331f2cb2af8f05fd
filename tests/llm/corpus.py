"""Test documents and helpers. All documents, including the malformed ones, are synthetic."""

import os
import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from tests.rows import make_df

Docs = Sequence[tuple[int | None, str | None]]

SYLLABLES = "ka lo mi ne pu ra si to vu wé xa yo zü bri cho dra fle gno".split()

# Names that collide with operators' intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "doc",
    "cell",
    "rank",
    "size",
    "words",
    "keeper",
    "removed",
    "a.b",
)


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new random words."""
    words = text.split(" ")
    for idx in rng.sample(range(len(words)), num_edits):
        words[idx] = random_text(rng, 1)
    return " ".join(words)


EDGE_CASE_DOCS: Docs = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c "),
    (4, "One"),
    (5, "The same row, twice."),
    (5, "The same row, twice."),
    (5, "Another text under that id"),
    (6, "The same row, twice."),
    (None, "A text without an id"),
    (-7, "Café İΣ ß \U0001f315 漢字\x00\x1f 12,5 it's <|endoftext|>x"),
    (2**62, random_text(random.Random(0), 30_000)),
    (8, "ab" * 20_000),
]


def documents(spark: SparkSession, rows: Docs, *conflicting_names: str) -> DataFrame:
    """Build a documents DataFrame with a map column and extra columns to test name collisions."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    extra_columns = {
        name: lit(name) for name in (*CONFLICTING_COLUMNS, *conflicting_names)
    }
    extra_columns["tags"] = create_map(lit("id"), "doc_id")
    return make_df(spark, records, "doc_id long, text string").withColumns(
        extra_columns
    )


def assert_extra_columns_preserved(rows: Iterable) -> None:
    for row in rows:
        assert [row[name] for name in CONFLICTING_COLUMNS] == list(CONFLICTING_COLUMNS)
        assert row.tags == {"id": row.doc_id}


def write_documents(output_dir: Path, rows: Docs, labels: Sequence[tuple] = ()) -> str:
    """Write the ``documents`` and ``labels`` tables as Parquet and return their directory."""
    texts = pa.array([text for _, text in rows], pa.string())
    document_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": texts,
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.repeat("made up", len(rows)),
        "n_chars": pa.array([len(text or "") for _, text in rows], pa.int64()),
    }
    label_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in labels], pa.int64()),
        "quality": pa.array([quality for _, quality in labels], pa.int32()),
    }
    pq.write_table(pa.table(document_columns), output_dir / "documents.parquet")
    pq.write_table(pa.table(label_columns), output_dir / "labels.parquet")
    return str(output_dir)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_token_ids(texts: Iterable[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def brute_force_components[T](
    items: Iterable[T], has_edge: Callable[[T, T], bool]
) -> dict[T, frozenset[T]]:
    """Map each item to its connected component by comparing all pairs."""
    components = {item: frozenset([item]) for item in items}
    for a, b in combinations(list(components), 2):
        if b not in components[a] and has_edge(a, b):
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components
