"""WARC 1.1 record format: serialize individual records and recover all intact records from an archive."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

HEADER_END = b"\r\n\r\n"
MAX_RECORD_BYTES = 1 << 28

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_LINE_BYTES = len(b"WARC/1.1\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 1 << 20
_SMALL_MEMBER_BYTES = 1 << 22
_INFLATE_CHUNK_BYTES = 1 << 13
# A chunk that fails to decompress produces no output, so corrupt members are retried with smaller chunks.
_RECOVERY_CHUNK_BYTES = 64


class Record(NamedTuple):
    """An intact record with its header fields (keyed by lowercase name) and content block.

    `offset` and `length` give its byte range in the file, or that of its gzip member if compressed.
    """

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range in which no intact record or member starts. `reason` names the check that failed at its start.

    A gap within a gzip member uses that member's offset and length and stores its own bytes in `inflated`.
    """

    offset: int
    length: int
    reason: str
    inflated: bytes | None = None


class CorruptArchiveError(Exception):
    """Raised when a record or gzip member fails validation."""


def compress_record(fields: dict[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record, including its content length and block digest, as a standalone gzip member."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "WARC-Block-Digest": digest}.items()
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(header + HEADER_END + block + HEADER_END, level, _GZIP_WINDOW)


def scan_archive(
    archive: bytes,
    most_record_bytes: int = MAX_RECORD_BYTES,
    uncompressed: bool = False,
) -> Iterator[Record | Gap]:
    """Yield records and gaps that together cover every byte of a compressed, `uncompressed` or mixed archive.

    After a validation failure, the scan advances one byte and resumes at the next gzip member or version line,
    so a truncated record or incorrect length cannot cause later records to be skipped. The same applies within
    a multi-record member, such as a file compressed as a whole. `most_record_bytes` limits the size of each
    record; the decompressed size of a member is unlimited.
    """
    if most_record_bytes < 1:
        raise ValueError("most_record_bytes must be positive")
    position, gap_start, reason = 0, None, ""
    while position < len(archive):
        is_gzip_member = not uncompressed and archive.startswith(_GZIP_MAGIC, position)
        try:
            if is_gzip_member:
                items, end = _read_member(archive, position, most_record_bytes)
            else:
                record = _read_record(archive, position, most_record_bytes)
                items, end = [record], position + record.length
        except CorruptArchiveError as error:
            if gap_start is None:
                gap_start, reason = position, str(error)
            if is_gzip_member:
                yield from _recover_records(archive, position, most_record_bytes)
            next_match = _RECORD_START.search(archive, position + 1)
            position = next_match.start() if next_match else len(archive)
            continue
        if gap_start is not None:
            yield Gap(gap_start, position - gap_start, reason)
        yield from items
        position, gap_start = end, None
    if gap_start is not None:
        yield Gap(gap_start, position - gap_start, reason)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the first line."""
    lines = _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


class _GzipMemberReader:
    """Single-pass reader that lazily decompresses a gzip member.

    `ahead` buffers the unconsumed bytes. Once decompression stops, either `end` or `damage` is set.
    """

    def __init__(
        self, archive: bytes, start: int, chunk_bytes: int = _INFLATE_CHUNK_BYTES
    ):
        self._archive = archive
        self._position = start
        self._step_bytes = chunk_bytes
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        self.ahead = bytearray()
        self.end = None
        self.damage = None

    def fill(self, size: int) -> bool:
        """Decompress until at least `size` bytes are buffered, and return whether that many are available."""
        while len(self.ahead) < size and not (self.end or self.damage):
            chunk = self._archive[self._position : self._position + self._step_bytes]
            self._position += len(chunk)
            try:
                self.ahead += self._inflater.decompress(chunk)
            except zlib.error:
                self.damage = "corrupt_member"
            if self._inflater.eof:
                self.end = self._position - len(self._inflater.unused_data)
            elif not chunk:
                self.damage = "truncated_member"
        return len(self.ahead) >= size

    def items(
        self, most_bytes: int, offset: int, length: int
    ) -> Iterator[Record | Gap]:
        """Yield records and gaps with the given `offset` and `length`. Gaps longer than `most_bytes` are split."""
        gap, reason = bytearray(), ""
        self.fill(_MAX_HEADER_BYTES)
        while self.ahead:
            try:
                record = _read_record(self.ahead, 0, most_bytes, self.fill)
            except CorruptArchiveError as error:
                reason, next_match = reason or str(error), _VERSION_LINE.search(
                    self.ahead, 1
                )
                # Keep the end of the buffer, which may contain a partial version line.
                bytes_to_skip = (
                    next_match.start()
                    if next_match
                    else max(len(self.ahead) - _VERSION_LINE_BYTES, 1)
                )
                gap += self.ahead[:bytes_to_skip]
                self._consume(bytes_to_skip)
                while len(gap) > most_bytes:
                    yield Gap(
                        offset, length, reason, bytes(memoryview(gap)[:most_bytes])
                    )
                    del gap[:most_bytes]
                continue
            if gap:
                yield Gap(offset, length, reason, bytes(gap))
                gap, reason = bytearray(), ""
            self._consume(record.length)
            yield Record(offset, length, record.fields, record.block)
        if gap:
            yield Gap(offset, length, reason, bytes(gap))

    def _consume(self, size: int) -> None:
        del self.ahead[:size]
        self.fill(_MAX_HEADER_BYTES)


def _read_member(
    archive: bytes, start: int, most_bytes: int
) -> tuple[Iterable[Record | Gap], int]:
    """Read the gzip member at `start` and return its records and gaps along with its end offset.

    Integrity can only be verified at the end of a member, so large members are decompressed twice: once to
    validate them and once to read them.
    """
    reader = _GzipMemberReader(archive, start)
    fits_in_buffer = not reader.fill(_SMALL_MEMBER_BYTES)
    while reader.fill(_SMALL_MEMBER_BYTES):
        reader.ahead.clear()
    if reader.damage:
        raise CorruptArchiveError(reader.damage)
    byte_range = start, reader.end - start
    if fits_in_buffer:
        items_to_check = items = list(reader.items(most_bytes, *byte_range))
    else:
        items_to_check, items = (
            _GzipMemberReader(archive, start).items(most_bytes, *byte_range)
            for _ in range(2)
        )
    reason = ""
    for item in items_to_check:
        if isinstance(item, Record):
            return items, reader.end
        reason = reason or item.reason
    if reason:
        raise CorruptArchiveError(reason)
    return [], reader.end


def _recover_records(archive: bytes, start: int, most_bytes: int) -> Iterator[Record]:
    """Yield records from a corrupt member that match their block digest and are followed by another record.

    Recovered records have length 0 because the entire member is also quarantined.
    """
    reader = _GzipMemberReader(archive, start, _RECOVERY_CHUNK_BYTES)
    for item in reader.items(most_bytes, start, 0):
        is_verified = (
            isinstance(item, Record)
            and _parse_block_digest(item.fields)[0] in _DIGEST_ALGORITHMS
        )
        if is_verified and _VERSION_LINE.match(reader.ahead):
            yield item


def _read_record(
    data: bytes | bytearray,
    start: int,
    most_bytes: int,
    fill_buffer: Callable[[int], bool] | None = None,
) -> Record:
    """Parse and validate the record at `start`. If `data` is partial, `fill_buffer` extends it to a given size."""
    if not _VERSION_LINE.match(data, start):
        raise CorruptArchiveError("no_version_line")
    header_end = data.find(HEADER_END, start, start + _MAX_HEADER_BYTES)
    header = data[start : max(header_end, start)]
    fields = parse_header_fields(header)
    # A truncated header merges with the next header, resulting in two record IDs.
    if (
        not all(fields.get(name) for name in _REQUIRED_FIELDS)
        or header.lower().count(b"\nwarc-record-id:") > 1
    ):
        raise CorruptArchiveError("bad_header")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptArchiveError("bad_length")
    block_start = header_end + len(HEADER_END)
    block_end = block_start + int(fields["content-length"])
    buffer_filled = fill_buffer is not None and fill_buffer(
        min(block_end, start + most_bytes) + len(HEADER_END)
    )
    ends_past_buffer = buffer_filled and len(data) < block_end + len(HEADER_END)
    if not ends_past_buffer and not data.startswith(HEADER_END, block_end):
        raise CorruptArchiveError("bad_length")
    if block_end - start > most_bytes:
        raise CorruptArchiveError("oversized")
    block = bytes(memoryview(data)[block_start:block_end])
    if not _matches_digest(block, *_parse_block_digest(fields)):
        raise CorruptArchiveError("bad_digest")
    return Record(start, block_end + len(HEADER_END) - start, fields, block)


def _parse_block_digest(fields: dict[str, str]) -> tuple[str, str]:
    algorithm, _, digest = fields.get("warc-block-digest", "").lower().partition(":")
    return algorithm, digest


def _matches_digest(block: bytes, algorithm: str, expected: str) -> bool:
    """Check the block against the expected Base16 or Base32 digest. Passes if the algorithm is missing or unknown."""
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
