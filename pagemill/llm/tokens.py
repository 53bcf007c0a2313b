"""Tokenize documents with a byte-level BPE vocabulary and split them to fit the sequence length."""

import json
import os
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pagemill.llm.batches import (
    SPACE_BYTE,
    split_batches,
    broadcast_model,
    flatten_to_bytes,
    map_batches,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    as_binary_array,
)

MAX_SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
# Size limit of each Python worker's token id cache, measured in bytes of distinct words.
CACHE_BYTES = 24 << 20
WORDS_PER_CALL = 2048

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer splits regardless of context.

    These lie between a letter and an ASCII non-letter, and between a visible ASCII character and
    a space. Only ASCII and Latin-1 letters are considered.
    """
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_letter_end = is_letter.copy()
    is_letter_end[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_letter_end[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split[1:-1] |= (
        (data[:-1] > SPACE_BYTE) & (data[:-1] < 0x7F) & (data[1:] == SPACE_BYTE)
    )
    return is_split


class BytePairEncoder:
    """BPE encoder that produces the same ids as ``tokenizers`` but caches them per word."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        required_settings = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
        if (
            config["normalizer"]
            or not required_settings.items() <= pre_tokenizer.items()
        ):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        self._definition = json.dumps(config | {"truncation": None, "padding": None})
        self._added = [token["content"] for token in config["added_tokens"]]
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in self._added:
            lengths[vocabulary[token]] = len(token.encode())
        return lengths

    def _learn(self, words: pa.LargeBinaryArray) -> None:
        ids = [np.empty(0, np.uint32)]
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = words.slice(start, WORDS_PER_CALL).view(pa.large_string())
            (encoded,) = self._tokenizer.encode_batch_fast(
                [chunk.to_numpy(False).tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids.append(np.array(encoded.ids, np.uint32))
        ids = np.concatenate(ids)
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_to_bytes(words)[1]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, pa.LargeListArray.from_arrays(bounds, ids)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = flatten_to_bytes(texts)
        is_split = _find_safe_split_points(data)
        for token in self._added:
            # Texts that contain an added token are passed to the tokenizer unsplit.
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                is_split[offsets[row] : offsets[row + 1]] = False
        is_split[offsets] = True
        bounds = np.flatnonzero(is_split)
        words = as_binary_array(data, bounds).dictionary_encode()

        if self._words.nbytes > CACHE_BYTES:
            self._forget()
        batch_idx = pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words.dictionary), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.dictionary.take(cache_misses))

        ids = self._ids.take(cache_idx[words.indices.to_numpy()])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)],
        )


def _tokenize_batches(
    encoder: Broadcast, max_tokens: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        ids, offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // max_tokens)
        row_idx = segment_ids(n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        stop = n_tokens[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * max_tokens
        start = np.maximum(stop - max_tokens, 0)
        packed_ids = as_binary_array(
            ids.astype("<u4", copy=False).view(np.uint8),
            4 * lengths_to_offsets(stop - start),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": packed_ids.cast(pa.binary()),
            }
        )


def tokenize_into_pieces(
    documents: DataFrame,
    vocabulary_path: str,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of at most ``max_tokens``.

    Only a document's first piece may be shorter than ``max_tokens``. The result has
    ``PIECES_SCHEMA``, with token ids packed as little-endian uint32. A null or empty text yields a
    single piece containing only ``end_id``. Null and duplicate document ids are passed through, and
    other columns are ignored. No shuffle is required.
    """
    encoder = broadcast_model(documents.sparkSession, BytePairEncoder(vocabulary_path))
    texts = documents.selectExpr(
        "make_valid_utf8(text) AS text", "bigint(doc_id) AS doc_id"
    )
    return map_batches(
        texts, partial(_tokenize_batches, encoder, max_tokens, end_id), PIECES_SCHEMA
    )
