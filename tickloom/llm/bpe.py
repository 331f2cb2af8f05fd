"""Byte-pair encoding (BPE) and decoding of full documents.

The vocabulary is a ``tokenizers`` JSON file for a byte-level BPE model. That library handles the
Unicode normalisation and pre-tokenisation configured in the file. Special tokens, merges
(see :mod:`tickloom.llm.merge_tree`) and decoding are implemented here.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from tickloom.llm.arrays import (
    SLICE_BYTES,
    list_array,
    lengths_to_offsets,
    spans_by_size,
    text_slices,
)
from tickloom.llm.columns import text_or_empty, unnest_columns, nest_columns
from tickloom.llm.merge_tree import MergeTable
from tickloom.llm.tokens import TextEncoder, distribute_tokenizer

# Byte-level BPE maps these bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)), 0x100)
)


def encode(docs_df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``ids``, the token IDs of the full text, without inserting special tokens.

    A special token that appears literally in a text maps to its ID. Null and empty texts produce
    no IDs. Rows are encoded independently, so duplicates are preserved and empty input returns no
    rows.
    """
    get_codec = distribute_tokenizer(docs_df.sparkSession, tokenizer, Codec)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(get_codec().encode, text_slices(batches))

    return docs_df.withColumn("ids", encode_udf(text_or_empty()))


def decode(df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``decoded``, the text decoded from the ``ids`` column, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown IDs are
    skipped, and a null or empty list decodes to an empty string.
    """
    get_codec = distribute_tokenizer(df.sparkSession, tokenizer, Codec)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start, end in spans_by_size(_lengths(id_lists), SLICE_BYTES // 4):
                yield get_codec().decode(id_lists[start:end])

    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(docs_df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return the result of :func:`encode` followed by :func:`decode`, in a single pass."""
    get_codec = distribute_tokenizer(docs_df.sparkSession, tokenizer, Codec)

    @arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(get_codec().encode, text_slices(batches)):
            yield pa.StructArray.from_arrays(
                [ids, get_codec().decode(ids)], ["ids", "decoded"]
            )

    nested_df = nest_columns(docs_df, both=round_trip_udf(text_or_empty()))
    return unnest_columns(nested_df, ids=col("both.ids"), decoded=col("both.decoded"))


class Codec:
    """Encodes and decodes Arrow arrays with a single BPE vocabulary."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        _validate_tokenizer_spec(spec)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        self._table = MergeTable([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        self._inner_ids, self._final_ids = np.zeros(
            (2, max(_CODEPOINT_TO_BYTE) + 1), np.int64
        )
        for codepoint in _CODEPOINT_TO_BYTE:
            self._inner_ids[codepoint] = vocab[chr(codepoint)]
            self._final_ids[codepoint] = vocab[chr(codepoint) + suffix]

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_patterns = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._split_special = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(spec | overrides))
        self._normalize = (
            preprocessor.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._cut = preprocessor.pre_tokenizer.pre_tokenize_str

        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 2)]
        )
        self._decodes_bytes = spec["decoder"] is not None
        self._encoder = TextEncoder(self._encode_strings)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each of the non-null ``texts`` as a list of token IDs."""
        return list_array(*self._encoder(texts))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(_lengths(id_lists))
        if tokens.null_count:
            offsets = lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets]
        token_lists = list_array(tokens.drop_null(), offsets)
        if not self._decodes_bytes:
            return pc.binary_join(token_lists, " ")
        joined = pc.binary_join(token_lists, "").to_pylist()
        raw_bytes = (
            text.translate(_CODEPOINT_TO_BYTE).encode("latin-1") for text in joined
        )
        return pa.array(
            [data.decode(errors="replace") for data in raw_bytes], pa.string()
        )

    def _encode_strings(self, texts: list[str]) -> pa.ListArray:
        words, text_offsets, special_ids = [], [0], {}
        for text in texts:
            for part in self._split_special(text):
                if part in self._special:
                    # Add a single-symbol placeholder word; its ID is overwritten below.
                    special_ids[len(words)] = self._special[part]
                    words.append("!")
                else:
                    words += [word for word, _ in self._cut(self._normalize(part))]
            text_offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codepoints = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids[codepoints]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._final_ids[codepoints[last_indices]]
        symbols[last_indices[list(special_ids)]] = list(special_ids.values())
        ids, offsets = self._table.merge(symbols, lengths)
        return list_array(ids, offsets[text_offsets])


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or '"ByteLevel"' not in json.dumps(spec["pre_tokenizer"])
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in added_tokens
            for option in unsupported_token_options
        )
        or not all(token["content"].isascii() for token in added_tokens)
    ):
        raise ValueError(
            "only plain byte-level BPE with literal ASCII special tokens is supported"
        )
