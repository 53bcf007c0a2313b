"""Helpers for vectorized text processing, with each batch represented as flat NumPy arrays."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per byte of text, so this limit bounds task memory.
BATCH_BYTES = 2 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SPACE_BYTE = 0x20
# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive numbers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that their first column exceeds ``max_bytes`` by at most one value."""
    for batch in batches:
        values = batch.column(0)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
        starts = np.flatnonzero(run_start_mask(offsets // max_bytes))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` while limiting executor memory overhead.

    Default batches of long texts would take tens of MB each, in several copies, so this lowers the
    session's Arrow batch size limit unless one is already set. Workers also release unused Arrow
    memory after each output batch.
    """
    conf = df.sparkSession.conf
    conf.set(ARROW_BATCH_BYTES_CONF, conf.get(ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield result
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    schema: str,
    drop: Sequence[str] = (),
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by applying ``func`` to ``inputs`` as Arrow arrays.

    Existing columns with the same names are replaced. Columns in ``drop`` are not returned to Spark.
    """
    added_schema = StructType.fromDDL(schema)
    retained_schema = df.drop(*added_schema.names, *drop).schema
    types = to_arrow_schema(added_schema).types
    n_inputs = len(inputs)
    names = retained_schema.names + added_schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes):
            results = map(pa.array, func(*batch.columns[:n_inputs]), types)
            yield pa.record_batch([*batch.columns[n_inputs:], *results], names)

    input_cols = [value.alias(f"_input_{i}") for i, value in enumerate(inputs)]
    input_df = df.select(*input_cols, *map(column, retained_schema.names))
    input_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    return map_batches(
        input_df,
        append_columns,
        StructType(retained_schema.fields + added_schema.fields),
    )


class _PickledValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors, along with its class definition."""
    return spark.sparkContext.broadcast(_PickledValue(model))


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """View ``data`` as an Arrow binary array whose values are delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def find_word_bounds(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run in ``word_mask``. Runs never cross text boundaries."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(word_mask & ~continues_word[:-1]),
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
    )


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab to carriage return)."""
    return (data != SPACE_BYTE) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in one flat buffer, each followed by exactly one space."""

    data: np.ndarray
    # ``offsets`` holds each word's byte offset in ``data``, and ``firsts`` the index of each text's
    # first word. Both end with the respective total.
    offsets: np.ndarray
    firsts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        data, offsets = flatten_to_bytes(texts)
        return cls.between(
            data, offsets, *find_word_bounds(is_non_whitespace(data), offsets)
        )

    @classmethod
    def between(
        cls, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Words":
        """Extract the words at byte ranges ``[start, end)`` from texts at ``offsets`` in ``data``."""
        words_and_gaps = as_binary_array(
            data, np.append(np.column_stack([starts, ends]), len(data))
        )
        words = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        padded_words = pc.binary_join_element_wise(words, empty, space)
        return cls(*flatten_to_bytes(padded_words), np.searchsorted(starts, offsets))

    @classmethod
    def of_phrases(cls, phrases: pa.Array) -> "Words":
        """Build an instance from the output of the ``phrases`` method."""
        data, phrase_offsets = flatten_to_bytes(phrases)
        word_offsets = np.append(0, np.flatnonzero(data == SPACE_BYTE) + 1)
        return cls(data, word_offsets, np.searchsorted(word_offsets, phrase_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``width`` words.

        Windows never cross text boundaries.
        """
        n_windows = np.maximum(self.counts - width + 1, 0)
        return segment_ids(n_windows), concat_ranges(self.firsts[:-1], n_windows)

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.LargeBinaryArray:
        """Return the given word ranges as byte strings. The ranges may overlap."""
        selected_words = as_binary_array(self.data, self.offsets).take(
            concat_ranges(starts, lengths)
        )
        data, offsets = flatten_to_bytes(selected_words)
        return as_binary_array(data, offsets[lengths_to_offsets(lengths)])
