import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    documents,
    reference_token_ids,
    tokenizer_path,
    write_documents,
)
from tickloom.llm import bpe, queries
from tickloom.llm.tokens import TextEncoder, library_encoder

EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "'ll",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "́",
    "Σ",
    "aaa",
    "İ",
    "9",
]
TEXTS = st.lists(st.text() | st.sampled_from(EDGE_CASE_STRINGS)).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def coders(request):
    spec_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return (
        bpe.Codec(spec_json),
        library_encoder(spec_json),
        Tokenizer.from_str(spec_json),
    )


def assert_matches_reference_tokenizer(coders, texts):
    codec, cached_encoder, reference = coders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert cached_encoder(pa.array(texts))[0].tolist() == ids.flatten().to_pylist()
    assert codec.decode(ids).to_pylist() == reference.decode_batch(expected, False)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1))
def test_codec_matches_reference_tokenizer_on_arbitrary_text(coders, texts):
    assert_matches_reference_tokenizer(coders, texts)


def test_repetitive_words_merge_leftmost_first(coders):
    rng = random.Random(1)
    words = ["".join(rng.choices("aaahe!", k=rng.randint(1, 70))) for _ in range(3000)]
    assert_matches_reference_tokenizer(
        coders, [*words, *("a" * n for n in range(1, 130)), "o" * 50_001]
    )


def test_cache_eviction_does_not_change_results():
    def encode_as_bytes(texts):
        ids = [list("".join(text.split()).encode()) for text in texts]
        return pa.array(ids, pa.list_(pa.int32()))

    encoder = TextEncoder(encode_as_bytes, memo_bytes=60)
    for n in range(30):
        text = f"a {n} bb {n * n} a"
        assert (
            bytes(encoder(pa.array([text]))[0].tolist())
            == text.replace(" ", "").encode()
        )


def test_byte_level_vocabulary_round_trips_edge_case_texts(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    docs = documents(spark, EDGE_CASE_DOCS, "ids", "decoded")
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert [row.decoded for row in rows] == [text or "" for _, text in EDGE_CASE_DOCS]
    assert_extra_columns_preserved(rows)
    invalid_ids_df = spark.sql(
        "SELECT * FROM VALUES (array(64, NULL, -1, 99999, 65)), (NULL) AS t(ids)"
    )
    assert [row.decoded for row in bpe.decode(invalid_ids_df, path).collect()] == [
        "ab",
        "",
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_round_trip_query_hashes_ids_and_decoded_texts(spark, tmp_path, rows):
    reference = Tokenizer.from_file(tokenizer_path())
    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(text for _, text in rows), strict=True
    ):
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc_id, len(ids), *digests))
    actual_df = queries.bpe_round_trip(spark, write_documents(tmp_path, rows))
    assert_same_rows(actual_df.collect(), expected)


def test_rejects_unsupported_tokenizer():
    spec = json.loads(Path(tokenizer_path()).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(json.dumps(spec | {"pre_tokenizer": None}))
