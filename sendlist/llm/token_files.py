"""Token ids in seekable binary files.

Each file holds documents in ascending order of their identifier, grouped into
independent Zstandard frames with checksums; a trailing seek table locates the
frames, so a reader decompresses only the frames of the documents it asks for.

A frame, all integers little-endian: the number of documents (uint32), the
ids in the file before this frame (uint64), each document's identifier (int64,
the smallest value for null) and token count (uint32), then the ids (uint32).
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sendlist.llm.frames import FrameReader, FrameWriter, read_tasks
from sendlist.llm.tables import load
from sendlist.llm.words import WordEncoder, gather
from sendlist.session import new_work_dir

END_ID = 2
FRAME_TOKENS = 1 << 18
# Pieces that the tokenizer encodes as one text.
PIECES_AT_ONCE = 1000
HEADER = struct.Struct("<IQ")
NULL_ID = -(2**63)
INDEX = "doc_id bigint, part int, file string, frame int, slot int, n_tokens bigint"


class TextTokenizer:
    """A byte-level tokenizer of the tokenizers library that encodes each distinct piece of text once."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_str(definition.decode())
        # A text that spells out an added token is encoded whole, as pieces do not show it.
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # Byte-level vocabularies write a space as this letter.
        self._opens = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._opens[[i for token, i in self._tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True
        self._pieces = WordEncoder(self._encode_pieces)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and each piece's number of ids."""
        # A piece is cut from what stands before its only space, so pieces that start with it are encoded many at a time.
        joined = np.fromiter((p[:1] == " " != p[-1] and not p[1].isspace() and not p[-1].isspace() and p.count(" ") == 1 for p in pieces), bool, len(pieces))
        ids: list[np.ndarray] = []
        sizes = np.zeros(len(pieces), dtype=np.int64)
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        for start in range(0, len(order), PIECES_AT_ONCE):
            rows = order[start : start + PIECES_AT_ONCE]
            part = [pieces[i] for i in rows.tolist()]
            if joined[rows].all():
                found = np.array(self._tokenizer.encode("".join(part), add_special_tokens=False).ids, dtype=np.int32)
                starts = np.flatnonzero(self._opens[found])  # these pieces hold one space, at their start
                if len(starts) == len(part):
                    ids.append(found)
                    sizes[rows] = np.diff(np.append(starts, len(found)))
                    continue
            for row, encoding in zip(rows.tolist(), self._tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                ids.append(np.array(encoding.ids, dtype=np.int32))
                sizes[row] = len(encoding.ids)
        flat, own = np.concatenate([np.zeros(0, np.int32), *ids]), sizes[order]
        starts = np.zeros(len(pieces), dtype=np.int64)
        starts[order] = np.cumsum(own) - own
        return gather(flat, starts, sizes), sizes

    def encode(self, texts: pa.StringArray) -> Iterator[bytes]:
        """The ids of every text, as little-endian 32-bit integers."""
        at = 0
        for ids, counts in self._pieces.encode(texts):
            special = [pc.match_substring(texts.slice(at, len(counts)), token) for token in self._added]
            whole = reduce(pc.or_, special).to_pylist() if special else [False] * len(counts)
            for i, (end, count) in enumerate(zip(np.cumsum(counts), counts)):
                if whole[i]:
                    yield np.array(self._tokenizer.encode(texts[at + i].as_py(), add_special_tokens=False).ids, dtype="<u4").tobytes()
                else:
                    yield ids[end - count : end].tobytes()
            at += len(counts)


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes) -> TextTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextTokenizer(definition)


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """A tokenizer's JSON file for all executors; by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def pack_frame(before: int, documents: list[tuple[int | None, bytes]]) -> bytes:
    ids = np.array([NULL_ID if i is None else i for i, _ in documents], dtype="<i8")
    counts = np.array([len(tokens) // 4 for _, tokens in documents], dtype="<u4")
    return HEADER.pack(len(documents), before) + ids.tobytes() + counts.tobytes() + b"".join(t for _, t in documents)


def unpack_frame(data: bytes) -> tuple[int, list[tuple[int | None, np.ndarray]]]:
    """The ids in the file before the frame, and each document's identifier and ids."""
    n, before = HEADER.unpack_from(data)
    ids = np.frombuffer(data, "<i8", n, HEADER.size)
    counts = np.frombuffer(data, "<u4", n, HEADER.size + 8 * n)
    tokens = np.frombuffer(data, "<u4", offset=HEADER.size + 12 * n)
    ends = np.cumsum(counts, dtype=np.int64)
    return before, [(None if i == NULL_ID else int(i), tokens[end - count : end]) for i, count, end in zip(ids, counts, ends)]


def write_tokens(df: DataFrame, folder: str, tokenizer: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every text's ids, each followed by ``END_ID``, and return the index of the files.

    Null and empty texts hold the end id only. Rows without identifier stand
    last; rows that repeat one stand side by side. The index, one row per
    document, is written to ``folder/index``; ``part`` numbers the files in order.
    """
    files, end = f"{folder}/tokens", np.array([END_ID], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        encoder, writer, part = _tokenizer(tokenizer.value), None, TaskContext.get().partitionId()
        documents: list[tuple[int | None, bytes]] = []
        frame = before = size = 0

        def flush() -> pa.RecordBatch:
            writer.write(pack_frame(before, documents))
            n = len(documents)
            columns = [[i for i, _ in documents], [part] * n, [writer.name] * n, [frame] * n, list(range(n)), [len(t) // 4 for _, t in documents]]
            kinds = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "part", "file", "frame", "slot", "n_tokens"])

        for batch in batches:
            writer = writer or (FrameWriter(files, ".tokens.zst") if batch.num_rows else None)
            for doc_id, ids in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text"))):
                documents.append((doc_id, ids + end))
                size += len(ids) // 4 + 1
                if size >= FRAME_TOKENS:
                    yield flush()
                    before, frame, size = before + size, frame + 1, 0
                    documents.clear()
        if documents:
            yield flush()
        if writer:
            writer.close()

    order = [F.asc_nulls_last("id")]
    rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return df.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids binary`` from the frames that ``index`` names.

    ``start`` counts the ids of all documents before this one; ``ids`` holds
    little-endian unsigned 32-bit integers. Filter the result of a filtered
    index again by identifier: frames are read whole.
    """
    return _read_frames(index, folder, "ids binary", lambda ids: ids.tobytes())


def _read_frames(index: DataFrame, folder: str, column: str, value) -> DataFrame:
    spark = index.sparkSession
    # One row per file, so the driver sees as many rows as there are files.
    sizes = spark.read.schema(INDEX).parquet(f"{folder}/index").groupBy("part", "file").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0, *(r["n"] for r in sizes)]).tolist()
    before_file = spark.createDataFrame([(r["file"], s) for r, s in zip(sizes, starts)], "file string, before bigint")
    name = column.split()[0]

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (file, before_file), frames in batch.groupby(["file", "before"])["frame"]:
                with FrameReader(f"{folder}/tokens/{file}") as reader:
                    for number in sorted(frames):
                        before, documents = unpack_frame(reader.read(number))
                        counts = np.array([len(ids) for _, ids in documents], dtype=np.int64)
                        yield pd.DataFrame({
                            "doc_id": pd.array([i for i, _ in documents], dtype="Int64"),
                            "start": before_file + before + np.cumsum(counts) - counts,
                            "n_tokens": counts,
                            name: [value(ids) for _, ids in documents],
                        })

    frames = index.select("file", "frame").distinct().join(F.broadcast(before_file), "file")
    return frames.repartition(read_tasks(4 * starts[-1]), "file", "frame").mapInPandas(read, f"doc_id bigint, start bigint, n_tokens bigint, {column}")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids, read the files back and report position, length and checksum."""
    folder = new_work_dir(spark, "token-files")
    index = write_tokens(load(spark, data_dir, "documents"), folder, load_tokenizer(spark))
    return _read_frames(index, folder, "ids_crc32 bigint", lambda ids: zlib.crc32(ids.tobytes()))
