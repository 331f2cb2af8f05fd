"""Tokenization with the ``tokenizers`` library, using a per-worker cache of encoded words."""

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.llm.arrays import list_array, lengths_to_offsets, split_words, text_slices

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Size limits for each worker's word cache and for the uncached text encoded in one call.
_MAX_CACHE_BYTES = 48 * 2**20
_MAX_BYTES_PER_CALL = 2**18

EncodeFn = Callable[[list[str]], pa.ListArray]


def get_default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)


def distribute_tokenizer[T](
    spark: SparkSession, path: str | None, factory: Callable[[str], T]
) -> Callable:
    """Broadcast a tokenizer file and return a getter that applies ``factory`` once per worker."""
    definition = Path(path or get_default_tokenizer_path()).read_text(encoding="utf-8")
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> T:
        # Workers cache broadcast values across tasks.
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["definition"])
        return state["built"]

    return get_or_create


class TextEncoder:
    """Encodes texts, caching per word if ``encode`` treats whitespace only as a separator."""

    def __init__(self, encode: EncodeFn, memo_bytes: int = _MAX_CACHE_BYTES) -> None:
        self._encode = encode
        self._memo_bytes = memo_bytes
        probe = " One, two\t3\n\n'd\x0b.\x0c.\r  end "
        self._by_word = encode([probe]).flatten() == encode(probe.split()).flatten()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text if set."""
        if self._by_word:
            words, counts = split_words(texts.cast(pa.string()))
            id_lists = self._recall(words.dictionary).take(words.indices)
            starts = lengths_to_offsets(counts)
        else:
            id_lists = self._encode_all(texts)
            starts = np.arange(len(texts) + 1)
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()[starts].astype(np.int64)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_all(self, texts: pa.Array) -> pa.ListArray:
        batches = (
            batch.to_numpy(False).tolist()
            for batch in text_slices([texts], _MAX_BYTES_PER_CALL)
        )
        return pa.concat_arrays([self._ids[:0], *map(self._encode, batches)])

    def _recall(self, words: pa.Array) -> pa.ListArray:
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._memo_bytes
        ):
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._ids = pa.concat_arrays([self._ids, self._encode_all(cache_misses)])
        self._words = pa.concat_arrays([self._words, cache_misses])
        # The allocator would otherwise retain the memory from the previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)


def library_encoder(definition: str) -> TextEncoder:
    """Return an encoder with special tokens, truncation and padding disabled."""
    # Spark allocates one core per task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> pa.ListArray:
        id_lists = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        )
        return list_array(
            np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1]), offsets
        )

    return TextEncoder(encode)
