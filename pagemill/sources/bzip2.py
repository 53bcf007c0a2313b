"""Read one byte range of a bzip2 file and report how much of it could be verified.

Spark's text source can also split bzip2 files, but it silently reads an error page, or a file
truncated between two blocks, as a shorter file, and it fails the whole job on a checksum mismatch.
A loader needs to know which archives are intact. Each task therefore finds the blocks that start in
its range, decompresses them with the standard library, and reports the checksums for Spark to
combine per file.
"""

import bz2
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import tee
from typing import NamedTuple

from pyarrow import NativeFile

# bzip2 format: a stream consists of a header, blocks and a trailer. Blocks and trailers are not
# byte-aligned, and each starts with a magic number followed by a checksum.
SIGNATURE = b"BZh"
HEADER = re.compile(b"BZh[1-9]")
HEADER_BITS = 32
BLOCK_MAGIC = 0x314159265359
TRAILER_MAGIC = 0x177245385090
MAGIC_BITS = 48
CHECKSUM_BITS = 32
MAX_BLOCK_BITS = 21 * 900_000

_SEARCH_BYTES = 1 << 18


class Segment(NamedTuple):
    """A verified block with its ``data``, or a trailer (plus any next header) with no data."""

    start_bit: int
    stop_bit: int
    checksum: int
    data: bytes | None


def _rotate_left(checksum: int, n_bits: int) -> int:
    n_bits %= CHECKSUM_BITS
    return (checksum << n_bits | checksum >> CHECKSUM_BITS - n_bits) & 0xFFFFFFFF


@dataclass
class RangeIntegrityCheck:
    """Partial checksum state for one byte range, combined per file to verify its integrity.

    A stream's checksum is a rotate-and-XOR fold of its block checksums. ``fold`` is the partial
    result for this range alone. If a stream ends in this range, ``expected_fold`` is the value
    that all earlier ranges must combine to for the stream's checksum to match.
    """

    verified_bits: int = 0
    n_blocks: int = 0
    fold: int = 0
    expected_fold: int | None = None

    def add(self, segment: Segment) -> None:
        """Add the range's next segment. A trailer with a conflicting checksum stays unverified."""
        if segment.data is None:
            self.fold ^= segment.checksum
            expected = _rotate_left(self.fold, -self.n_blocks)
            if self.expected_fold not in (None, expected):
                return
            self.expected_fold = expected
        else:
            self.fold = _rotate_left(self.fold, 1) ^ segment.checksum
            self.n_blocks += 1
        self.verified_bits += segment.stop_bit - segment.start_bit


def _read_bits(file: NativeFile, start_bit: int, n_bits: int) -> int:
    """Read ``n_bits`` bits as an integer, zero-padding past the end of the file."""
    start_byte = start_bit // 8
    stop_byte = (start_bit + n_bits + 7) // 8
    data = file.read_at(stop_byte - start_byte, start_byte).ljust(
        stop_byte - start_byte, b"\0"
    )
    return (
        int.from_bytes(data) >> (8 * stop_byte - start_bit - n_bits) & (1 << n_bits) - 1
    )


def _iter_magic_positions(
    file: NativeFile, start: int
) -> Iterator[tuple[int, int | None]]:
    """Yield the bit position and value of each magic number from byte ``start`` onward.

    The end of each searched chunk is also yielded, with None, so that callers can stop early.
    """
    for offset in range(start, file.size(), _SEARCH_BYTES):
        data = file.read_at(_SEARCH_BYTES + 5, offset)
        matches = []
        for magic in (BLOCK_MAGIC, TRAILER_MAGIC):
            for shift in range(8):
                byte_pattern = (magic << 8 - shift).to_bytes(7)[1:6]
                index = 0
                while (index := data.find(byte_pattern, index + 1)) > 0:
                    position = 8 * (offset + index - 1) + shift
                    if _read_bits(file, position, MAGIC_BITS) == magic:
                        matches.append((position, magic))
        yield from sorted(matches)
        yield 8 * (offset + _SEARCH_BYTES), None


def _decompress_block(
    file: NativeFile, start_bit: int, lookahead: Iterator[tuple]
) -> Segment | None:
    """Decompress a block by wrapping it in a standalone stream.

    The block ends at a later magic number, but not necessarily the next one, because the same bit
    pattern can occur by chance in compressed data.
    """
    checksum = _read_bits(file, start_bit + MAGIC_BITS, CHECKSUM_BITS)
    for stop_bit, magic in lookahead:
        n_bits = stop_bit - start_bit
        if n_bits > MAX_BLOCK_BITS:
            break
        if magic is None:
            continue
        stream = _read_bits(file, start_bit, n_bits) << MAGIC_BITS | TRAILER_MAGIC
        stream = (stream << CHECKSUM_BITS | checksum) << -n_bits % 8
        n_bytes = (n_bits + MAGIC_BITS + CHECKSUM_BITS + 7) // 8
        decompressor = bz2.BZ2Decompressor()
        try:
            data = decompressor.decompress(b"BZh9" + stream.to_bytes(n_bytes))
        except OSError:
            continue
        if decompressor.eof and not decompressor.unused_data:
            return Segment(start_bit, stop_bit, checksum, data)
    return None


def _parse_trailer(file: NativeFile, start_bit: int) -> Segment | None:
    """Parse a trailer, or return None unless it is followed by EOF or another stream."""
    checksum = _read_bits(file, start_bit + MAGIC_BITS, CHECKSUM_BITS)
    stop_byte = (start_bit + MAGIC_BITS + CHECKSUM_BITS + 7) // 8
    if stop_byte == file.size():
        return Segment(start_bit, 8 * stop_byte, checksum, None)
    if stop_byte + 4 < file.size() and HEADER.match(file.read_at(4, stop_byte)):
        return Segment(start_bit, 8 * stop_byte + HEADER_BITS, checksum, None)
    return None


def iter_segments(file: NativeFile, start: int, stop: int) -> Iterator[Segment]:
    """Yield the segments that start in bytes ``[start, stop)``, skipping corrupt data.

    Contiguous segments past the range are yielded too, so a reader can complete its last record.
    """
    positions = _iter_magic_positions(file, start)
    next_bit = max(8 * start, HEADER_BITS)
    while candidate := next(positions, None):
        position, magic = candidate
        if position > max(8 * stop, next_bit):
            return
        if magic is None or position < next_bit:
            continue
        positions, lookahead = tee(positions)
        is_block = magic == BLOCK_MAGIC
        segment = (
            _decompress_block(file, position, lookahead)
            if is_block
            else _parse_trailer(file, position)
        )
        if segment:
            next_bit = segment.stop_bit
            yield segment
