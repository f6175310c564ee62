"""Write token ids as Arrow streams of equal-length sequences and read documents back.

A file holds the ids of a range of documents in ascending order, cut into sequences of
``sequence_length`` ids. Its columns:

* ``ids``: fixed-size list of unsigned 16-bit ids (32-bit for larger vocabularies);
* ``mask``: fixed-size list, false on the padding that ends the last sequence;
* ``doc_ids`` and ``ends``: the documents that end in the sequence, and where.

All batches of a file but the last hold the same number of sequences, and rows of a
fixed-size list lie at a fixed distance. So :class:`TokenFile`, which maps a file into memory,
reaches any sequence without copying. Files are written under a name of the
attempt's own; only those that a finished task reports are ever read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asterion.config import new_workspace
from asterion.llm.storage import stored
from asterion.llm.token_ids import default_tokenizer, word_encoder

END_ID = 2
SEQUENCE_LENGTH = 2048
SEQUENCES_AT_ONCE = 512


def file_schema(sequence_length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema(
        [
            ("ids", pa.list_(id_type, sequence_length)),
            ("mask", pa.list_(pa.bool_(), sequence_length)),
            ("doc_ids", pa.list_(pa.int64())),
            ("ends", pa.list_(pa.int32())),
        ]
    )


class SequenceWriter:
    """Cuts a stream of documents into sequences and writes them in batches."""

    def __init__(self, sink, sequence_length: int, id_type: pa.DataType):
        self.length, self.kind = sequence_length, id_type
        self.out = pa.ipc.new_stream(sink, file_schema(sequence_length, id_type))
        self.ids: list[np.ndarray] = []
        self.docs: list[int] = []
        self.ends: list[int] = []
        self.waiting = self.total = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.waiting += len(ids)
        self.total += len(ids)
        self.docs.append(doc_id)
        self.ends.append(self.waiting)
        while self.waiting >= SEQUENCES_AT_ONCE * self.length:
            self.write(SEQUENCES_AT_ONCE)

    def write(self, rows: int) -> None:
        """Write the first ``rows`` sequences of what is waiting; past its end comes padding."""
        size = rows * self.length
        ids = np.concatenate(self.ids) if len(self.ids) > 1 else self.ids[0]
        body = np.zeros(size, self.kind.to_pandas_dtype())
        body[: len(ids)] = ids[:size]
        mask = np.arange(size) < len(ids)
        ends = np.array(self.ends)
        done = int(np.searchsorted(ends, size, "right"))
        row = (ends[:done] - 1) // self.length
        bounds = pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32())
        self.out.write_batch(
            pa.record_batch(
                [
                    pa.FixedSizeListArray.from_arrays(pa.array(body), self.length),
                    pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
                    pa.ListArray.from_arrays(bounds, pa.array(self.docs[:done], pa.int64())),
                    pa.ListArray.from_arrays(bounds, pa.array(ends[:done] - row * self.length, pa.int32())),
                ],
                schema=self.out_schema,
            )
        )
        self.ids = [ids[size:]]
        self.waiting = max(0, len(ids) - size)
        self.docs, self.ends = self.docs[done:], (ends[done:] - size).tolist()

    @property
    def out_schema(self) -> pa.Schema:
        return file_schema(self.length, self.kind)

    def close(self) -> None:
        if self.waiting:
            self.write(-(-self.waiting // self.length))
        self.out.close()


class TokenFile:
    """Random access to the sequences of one token file, which is mapped into memory.

    ``file[i]`` gives the ids and the mask of sequence ``i`` without copying them: both are
    views of the file. ``path`` must be one that the machine can map, so not in an object store.
    """

    def __init__(self, path: str):
        self.batches = list(pa.ipc.open_stream(pa.memory_map(path.removeprefix("file://"))))
        self.rows = self.batches[0].num_rows if self.batches else 0  # all batches but the last have as many

    def __len__(self) -> int:
        return sum(batch.num_rows for batch in self.batches)

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= i < len(self):
            raise IndexError(f"the file has {len(self)} sequences, none numbered {i}")
        ids, mask = self.batches[i // self.rows].columns[:2]
        length = ids.type.list_size
        at = i % self.rows * length
        return ids.values.slice(at, length).to_numpy(), mask.values.slice(at, length)


def write_token_files(
    docs: DataFrame,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Encode all documents in ascending id order into files below ``folder``.

    Returns one row per file: ``file`` (its place in that order), ``path``, ``n_ids``. A
    null or empty text holds the end id alone; documents that repeat an id all count.
    """
    path = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, first, last = word_encoder(path), None, None, None
        kind = pa.uint16() if encoder.tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/{uuid.uuid4().hex}.arrows"
        end = np.array([END_ID], "<u4")
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                if writer is None:
                    store.create_dir(root)
                    sink, first = store.open_output_stream(name), doc_id
                    writer = SequenceWriter(sink, sequence_length, kind)
                writer.add(doc_id, np.concatenate([np.frombuffer(encoder.encode(text.as_py() or ""), "<u4"), end]))
                last = doc_id
        if writer:
            writer.close()
            sink.close()
            yield pa.record_batch([[first], [last], [f"{folder}/{name.rpartition('/')[2]}"], [writer.total]], names=["a", "b", "c", "d"])

    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id")
    files = stored(
        ordered.sortWithinPartitions("doc_id").mapInArrow(write, "first_doc long, last_doc long, path string, n_ids long"),
        "token_files",
    )
    return files


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document in the files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``."""
    before = Window.orderBy("first_doc", "last_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                for columns in documents_in(path, start):
                    yield pa.record_batch(columns, names=["a", "b", "c", "d"])

    spread = placed.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_in(path: str, start: int) -> Iterator[list[pa.Array]]:
    """The documents of one file, batch by batch, numbered from ``start``."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as source, pa.ipc.open_stream(source) as batches:
        rest = np.zeros(0, "<u4")
        for batch in batches:
            ids, mask, docs, ends = batch.columns
            length = ids.type.list_size
            flat = ids.flatten().to_numpy()[: mask.flatten().true_count].astype("<u4")
            row = np.repeat(np.arange(batch.num_rows), ends.value_lengths().to_numpy(zero_copy_only=False))
            stops = len(rest) + row * length + ends.flatten().to_numpy()
            flat = np.concatenate([rest, flat])
            begins = np.concatenate([[0], stops]).astype(np.int64)
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)]
            yield [docs.flatten(), pa.array(start + begins[:-1]), pa.array(np.diff(begins)), pa.array(crc, pa.int64())]
            rest, start = flat[begins[-1] :], start + int(begins[-1])


def token_files_folder(docs: DataFrame) -> str:
    """A fresh shared folder for token files."""
    return new_workspace(docs.sparkSession, "llm/tokens")
