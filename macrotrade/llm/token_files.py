"""Token ids in Arrow files of equal-length sequences.

Every file is in Arrow's random-access format. Its rows are sequences of fixed length
(``ids``) with a mask of the ids in use, both fixed-size lists, so that a reader maps the
file and takes any sequence without copying or decoding. Documents follow each other
without gaps in key order; a second file beside each lists where they start. Only the
last sequence of a file is padded.

Files are written by the tasks that hold the texts, under a name of their own until
complete, so a repeated task replaces its file with an equal one.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotrade.llm.corpus import written
from macrotrade.llm.pieces import tokenizer_path, word_pieces
from macrotrade.session import new_work_dir, ship_package

END_ID = 1
SEQUENCE = 1024
BATCH_SEQUENCES = 512
ROWS = 2000


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in batches."""

    def __init__(self, sink, small: bool, length: int):
        self.kind, self.length, self.total, self.waiting = (np.uint16 if small else np.uint32), length, 0, []
        self.held = 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(self.kind), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind))
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= BATCH_SEQUENCES * self.length:
            self.flush(self.held // self.length * self.length)

    def flush(self, n: int) -> None:
        """Write the first ``n`` waiting ids; a sequence that they do not fill is padded."""
        ids = np.concatenate([np.zeros(0, self.kind), *self.waiting])
        self.waiting, self.held = [ids[n:]], len(ids) - n
        used = np.ones(n, bool)
        padding = -n % self.length
        columns = [np.pad(c, (0, padding)) for c in (ids[:n], used)]
        for i in range(0, n + padding, BATCH_SEQUENCES * self.length):
            self.file.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(c[i:i + BATCH_SEQUENCES * self.length]), self.length)
                for c in columns], schema=self.schema))

    def close(self) -> None:
        self.flush(self.held)
        self.file.close()


def _write(folder: str, tokenizer: str, length: int, end_id: int):
    """Encode a partition in order into one file; returns its number, path and size."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        store, root = filesystem(folder)
        name, own = f"{root}/part-{part:06d}", f"{root}/.{uuid.uuid4().hex}"
        pieces, keys, counts = word_pieces(tokenizer), [], []
        with store.open_output_stream(f"{own}.arrow") as sink:
            writer = SequenceWriter(sink, pieces.small, length)
            for batch in batches:
                texts = batch["text"].tolist()
                for i in range(0, len(texts), ROWS):
                    for ids in pieces.sequences(texts[i:i + ROWS]):
                        writer.add(np.append(ids, np.uint32(end_id)))
                        counts.append(len(ids) + 1)
                keys.append(batch["key"].to_numpy())
            writer.close()
        index = pa.table({"key": pa.array(np.concatenate(keys) if keys else [], pa.int64(), from_pandas=True),
                          "n_ids": pa.array(counts, pa.int64())})
        with store.open_output_stream(f"{own}.index") as sink, pa.ipc.new_file(sink, index.schema) as file:
            file.write_table(index)
        store.move(f"{own}.arrow", f"{name}.arrow")
        store.move(f"{own}.index", f"{name}.index")
        yield pd.DataFrame({"part": [part], "path": [f"{folder}/part-{part:06d}"], "n_ids": [writer.total]})
    return run


def write_tokens(docs: DataFrame, folder: str | None = None, tokenizer: str | None = None,
                 key: str = "doc_id", text: str = "text", length: int = SEQUENCE,
                 end_id: int = END_ID) -> DataFrame:
    """Write the ids of all texts in ascending ``key`` order; one row per file written.

    ``folder`` is a path or URI that every executor can write to, by default a new one
    beside the checkpoints. Each text is followed by ``end_id``; null and blank texts are
    that id alone. A null key comes first, equal keys in order of their texts. Rows have
    ``part`` (the files' order), ``path`` without suffix, ``n_ids`` and ``start``, the
    number of ids in all files before.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or new_work_dir(spark, "tokens")
    ordered = (docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("binary").alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))
    files = written(ordered.mapInPandas(_write(folder, tokenizer or tokenizer_path(), length, end_id),
                                        "part int, path string, n_ids long"), "token-files")
    upto = F.sum("n_ids").over(Window.orderBy("part"))
    return files.withColumn("start", upto - F.col("n_ids"))


def open_tokens(path: str) -> tuple[pa.ipc.RecordBatchFileReader, pa.Table]:
    """A written file's sequences, mapped where the store allows it, and its documents."""
    store, name = filesystem(path)
    local = isinstance(store, fs.LocalFileSystem)
    source = pa.memory_map(f"{name}.arrow") if local else store.open_input_file(f"{name}.arrow")
    with store.open_input_file(f"{name}.index") as index:
        return pa.ipc.open_file(source), pa.ipc.open_file(index).read_all()


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The documents of each file with the checksum of their ids."""
    for batch in batches:
        for file in batch.itertuples():
            sequences, index = open_tokens(file.path)
            counts = index["n_ids"].to_numpy()
            sums = np.zeros(len(counts), np.int64)
            doc, left, crc = 0, int(counts[0]) if len(counts) else 0, 0
            for b in range(sequences.num_record_batches):
                ids = sequences.get_batch(b).column("ids").flatten().to_numpy().astype("<u4")
                at = 0
                while doc < len(counts) and at < len(ids):
                    part = ids[at:at + left]
                    crc, at, left = zlib.crc32(part, crc), at + len(part), left - len(part)
                    if not left:
                        sums[doc], doc, crc = crc, doc + 1, 0
                        left = int(counts[doc]) if doc < len(counts) else 0
            yield pd.DataFrame({"key": index["key"].to_pandas().astype("Int64"),
                                "start": file.start + np.cumsum(counts) - counts,
                                "n_ids": counts, "crc": sums})


def read_documents(files: DataFrame) -> DataFrame:
    """Per document of the written ``files``: ``key``, ``start``, ``n_ids`` and ``crc``.

    ``start`` counts the ids of all documents before; ``crc`` is the CRC-32 of the ids as
    little-endian 32-bit numbers.
    """
    return (files.select("path", "start").repartition(files.count() or 1)
            .mapInPandas(_read, "key long, start long, n_ids long, crc long"))
