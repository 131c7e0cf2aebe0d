"""Extract zip archives inside Spark tasks, since Spark has no zip codec.

This module only decompresses text and splits it into line-aligned blocks; Spark parses the lines. It
is pickled by value and shipped to the executors, so it must not import the rest of the library.
"""

import codecs
import io
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa

BLOCK_BYTES = 1 << 20

BLOCK_SCHEMA = pa.schema(
    [
        ("delivery_id", pa.int64()),
        ("member", pa.string()),
        ("fault", pa.string()),
        ("header", pa.string()),
        ("first_line", pa.int64()),
        ("text", pa.string()),
    ]
)


def _validate_member(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> str | None:
    """Return a member's rejection reason, or None. Reads to EOF, which raises on a checksum mismatch."""
    fault = None if member.filename.endswith(".csv") else "not_csv"
    decoder = codecs.getincrementaldecoder("utf-8")()
    with archive.open(member) as stream:
        while True:
            chunk = stream.read(BLOCK_BYTES)
            try:
                decoder.decode(chunk, final=not chunk)
            except UnicodeDecodeError:
                fault = fault or "not_utf8"
            if not chunk:
                return fault or (None if member.file_size else "empty")


def _read_member_blocks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[dict]:
    header, first_line = None, 1
    with archive.open(member) as stream:
        while text := (stream.read(BLOCK_BYTES) + stream.readline()).decode():
            header = text.partition("\n")[0] if header is None else header
            yield {
                "member": member.filename,
                "header": header,
                "first_line": first_line,
                "text": text,
            }
            first_line += text.count("\n")


def _error_block(fault: str, member: str | None = None) -> dict:
    return {"member": member, "fault": fault, "first_line": 1, "text": ""}


def _read_archive_blocks(content: bytes | None) -> Iterator[dict]:
    """Yield an archive's blocks, validating all members first so a corrupt archive emits no partial data."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [
            (member, _validate_member(archive, member))
            for member in archive.infolist()
            if not member.is_dir()
        ]
    except MemoryError:
        raise
    except Exception:
        # Corruption can raise almost any exception type, depending on which byte is affected.
        yield _error_block("damaged" if content else "no_content")
        return
    if not members:
        yield _error_block("no_members")
    for member, fault in members:
        yield from (
            [_error_block(fault, member.filename)]
            if fault
            else _read_member_blocks(archive, member)
        )


def unzip_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract (``delivery_id``, ``content``) rows into small record batches matching ``BLOCK_SCHEMA``."""
    for batch in batches:
        blocks, buffered_size = [], 0
        for delivery_id, content in zip(batch["delivery_id"], batch["content"]):
            for block in _read_archive_blocks(content.as_py()):
                blocks.append({"delivery_id": delivery_id.as_py(), **block})
                buffered_size += len(block["text"])
                if buffered_size >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA)
                    blocks, buffered_size = [], 0
        if blocks:
            yield pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA)
