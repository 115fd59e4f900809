"""Seekable Zstandard files: independent frames and a trailing seek table.

The layout is the public seekable format: every frame can be decompressed
alone, and a skippable frame at the end lists each frame's compressed size,
decompressed size and checksum. Ordinary Zstandard tools read the file as one
stream. Files are reached through Arrow's file systems, so the same code
writes to shared disks and object stores.
"""

from __future__ import annotations

import struct
import uuid

import xxhash
import zstandard
from pyarrow import fs

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
ENTRY = struct.Struct("<III")
CHECKSUM_FLAG = 0x80


# Uncompressed bytes of the frames that one task reads back.
TASK_BYTES = 64_000_000


def read_tasks(frame_bytes: int) -> int:
    """How many tasks should read frames of so many bytes.

    The rows that name frames are tiny, so Spark cannot tell the work from their size.
    """
    return 1 + frame_bytes // TASK_BYTES


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def open_fs(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


class FrameWriter:
    """Writes one file under ``folder``; ``name`` is new for every attempt of a task.

    A task that is run again therefore never touches an earlier attempt's
    file; readers take the names from the rows that the successful task returned.
    """

    def __init__(self, folder: str, suffix: str, level: int = 3):
        self.name = f"{uuid.uuid4().hex}{suffix}"
        system, path = open_fs(folder)
        system.create_dir(path, recursive=True)
        self._file = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self._zstd = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []
        self.offset = 0

    def write(self, data: bytes) -> tuple[int, int]:
        """Append one frame; returns its offset in the file and its compressed size."""
        frame, at = self._zstd.compress(data), self.offset
        self._file.write(frame)
        self._entries.append(ENTRY.pack(len(frame), len(data), _checksum(data)))
        self.offset += len(frame)
        return at, len(frame)

    def close(self) -> None:
        table = b"".join(self._entries) + FOOTER.pack(len(self._entries), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        self._file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self._file.close()


class FrameReader:
    """Random access to the frames of one file; only the frames asked for are read."""

    def __init__(self, path: str):
        system, inner = open_fs(path)
        self._file = system.open_input_file(inner)
        size = self._file.size()
        count, flags, magic = FOOTER.unpack(self._file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUM_FLAG:
            raise ValueError(f"{path} has no seek table with checksums")
        table = self._file.read_at(count * ENTRY.size, size - FOOTER.size - count * ENTRY.size)
        self.frames, at = [], 0
        for length, full, checksum in ENTRY.iter_unpack(table):
            self.frames.append((at, length, full, checksum))
            at += length

    def __len__(self) -> int:
        return len(self.frames)

    def read(self, number: int) -> bytes:
        at, length, full, checksum = self.frames[number]
        data = zstandard.ZstdDecompressor().decompress(self._file.read_at(length, at), max_output_size=full)
        if _checksum(data) != checksum:
            raise ValueError(f"frame {number} fails its checksum")
        return data

    def __enter__(self) -> FrameReader:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()
