"""Block-level bzip2 decompression, starting at an arbitrary offset.

bzip2 blocks are compressed independently. Each starts with a 48-bit magic number, which need not be byte-aligned,
followed by the CRC of its content. The bits between two magic numbers therefore form a standalone bzip2 stream once
wrapped in a synthetic header and trailer. If a magic number occurs by chance in the compressed data, its block
fails as if it were corrupt.
"""

from __future__ import annotations

import bz2
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO, NamedTuple

from crawlgraph import files
from crawlgraph.sources.compression import CorruptDataError

# Magic numbers: the digits of pi start a block, and those of sqrt(pi) precede the end-of-stream CRC.
_BLOCK_MARK = 0x314159265359
_END_MARK = 0x177245385090
_MARK_BITS, _CRC_BITS, _HEADER_BITS = 48, 32, 32
_HEADER = re.compile(rb"BZh[1-9]")
_READ_BYTES = 1 << 20
# A block holds at most 900,000 symbols of up to 20 bits each.
_MAX_BLOCK_BYTES = 3 << 20


class Block(NamedTuple):
    """A bzip2 block, or a stream trailer if ``content`` is None.

    ``offset`` is the byte in which its magic number starts, and ``crc`` is the checksum that follows the magic number.
    """

    offset: int
    crc: int
    content: bytes | None


@dataclass
class CrcAccumulator:
    """Partial checksum of a range of blocks, used to verify stream CRCs, which no single range can do alone.

    A stream's CRC is the XOR of its block CRCs, each rotated left by the number of blocks that follow it. So if every
    CRC in a file is rotated right by the running count of ``blocks``, they all XOR to zero.
    """

    blocks: int = 0
    check: int = 0

    def add(self, block: Block) -> None:
        self.blocks += block.content is not None
        self.check ^= (
            block.crc << _CRC_BITS | block.crc
        ) >> self.blocks % _CRC_BITS & 0xFFFFFFFF


def read_blocks(location: str, start: int) -> Iterator[Block]:
    """Yield blocks and stream trailers from byte offset ``start``. Raise ``CorruptDataError`` on corrupt data."""
    with files.open_stream(location, start) as stream:
        prefix = stream.peek(16)[:16]
        if start == 0 and not (
            _HEADER.match(prefix) and _marks(prefix)[:1] == [_HEADER_BITS]
        ):
            raise CorruptDataError("no bzip2 header")
        for bit_pos, bits, num_bits, is_last in _split_at_magic_numbers(stream):
            if (remaining_bits := num_bits - _MARK_BITS - _CRC_BITS) < 0:
                raise CorruptDataError("a bzip2 block is cut short")
            magic, crc = divmod(bits >> remaining_bits, 1 << _CRC_BITS)
            if magic == _END_MARK:
                _validate_stream_end(bits, remaining_bits - -bit_pos % 8, is_last)
            yield Block(
                start + bit_pos // 8,
                crc,
                (
                    _decompress_block(bits, num_bits, crc)
                    if magic == _BLOCK_MARK
                    else None
                ),
            )


def read_range_chunks(
    location: str,
    start: int,
    start_skip: int,
    end: int | None,
    end_skip: int | None,
    crc_acc: CrcAccumulator | None = None,
) -> Iterator[bytes]:
    """Yield the decompressed bytes between two positions, each a block offset plus a byte offset into its content."""
    for block in read_blocks(location, start):
        if block.offset == end:
            yield block.content[start_skip:end_skip]
            return
        if crc_acc:
            crc_acc.add(block)
        if block.content is not None:
            yield block.content[start_skip:]
            start_skip = 0


def _split_at_magic_numbers(stream: BinaryIO) -> Iterator[tuple[int, int, int, bool]]:
    """Split the stream at magic numbers, yielding (bit offset, bits as an integer, bit count, is last) per segment."""
    data, bytes_consumed, magic_positions = b"", 0, []
    while chunk := stream.read(_READ_BYTES):
        if len(data) > _MAX_BLOCK_BYTES:
            raise CorruptDataError("a bzip2 block does not end")
        data += chunk
        magic_positions = _marks(data)
        for start_bit, end_bit in pairwise(magic_positions):
            yield 8 * bytes_consumed + start_bit, _bits(
                data, start_bit, end_bit
            ), end_bit - start_bit, False
        if magic_positions:
            bytes_to_drop = magic_positions[-1] // 8
            data = data[bytes_to_drop:]
            bytes_consumed = bytes_consumed + bytes_to_drop
    if magic_positions:
        last_start = magic_positions[-1] % 8
        yield 8 * bytes_consumed + last_start, _bits(
            data, last_start, 8 * len(data)
        ), 8 * len(data) - last_start, True


def _marks(data: bytes) -> list[int]:
    """Return the bit offsets of magic numbers, found by searching for their five whole bytes at each bit alignment."""
    positions = []
    for magic in (_BLOCK_MARK, _END_MARK):
        for shift in range(8):
            whole_bytes = (magic << 8 - shift).to_bytes(7, "big")[1:6]
            byte_pos = 0
            while (byte_pos := data.find(whole_bytes, byte_pos + 1)) > 0:
                bit_pos = 8 * (byte_pos - 1) + shift
                if (
                    bit_pos + _MARK_BITS <= 8 * len(data)
                    and _bits(data, bit_pos, bit_pos + _MARK_BITS) == magic
                ):
                    positions.append(bit_pos)
    return sorted(positions)


def _bits(data: bytes, start: int, end: int) -> int:
    return (
        int.from_bytes(data[start // 8 : (end + 7) // 8], "big") >> -end % 8
        & (1 << end - start) - 1
    )


def _validate_stream_end(bits: int, trailing_bits: int, is_last: bool) -> None:
    has_header = trailing_bits == _HEADER_BITS and _HEADER.match(
        (bits & 0xFFFFFFFF).to_bytes(4, "big")
    )
    if not (trailing_bits == 0 if is_last else has_header):
        raise CorruptDataError("other bytes follow a bzip2 stream")


def _decompress_block(bits: int, num_bits: int, crc: int) -> bytes:
    with_trailer = (bits << _MARK_BITS | _END_MARK) << _CRC_BITS | crc
    num_bits = num_bits + _MARK_BITS + _CRC_BITS
    try:
        return bz2.decompress(
            b"BZh9"
            + (with_trailer << -num_bits % 8).to_bytes((num_bits + 7) // 8, "big")
        )
    except (OSError, ValueError) as error:
        raise CorruptDataError(str(error)) from error
