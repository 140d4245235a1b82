"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

A folder contains ``part-NNNNNN.arrows`` files and a Parquet ``manifest``, which is written last and lists
them. Documents are packed in ascending ``doc_id`` order across the files and may span multiple
sequences. Only a file's last sequence is padded. Each row is one sequence:

- ``input_ids``: a fixed-size list of unsigned 16-bit ids, or 32-bit ones for a larger vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false for padding;
- ``doc_ids`` and ``doc_starts``: the ids and start offsets of the documents that begin in this sequence.

Tasks write and read the files through PyArrow, so the folder must be on a file system that it supports.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shockframe.llm import corpus
from shockframe.llm.corpus import DOC_ID, DOC_KEY, TEXT
from shockframe.llm.tokens import ID_DTYPE, Vocabulary, make_batch_encoder
from shockframe.operators.ordered import Pieces, with_running_totals
from shockframe.sources import files

MANIFEST = "manifest"
MANIFEST_DDL = (
    "part int, file string, n_documents bigint, n_sequences bigint, n_tokens bigint"
)
SEQUENCE_LENGTH = 2048
SEQUENCE_BATCH_SIZE = 256
DOCUMENT_BATCH_SIZE = 256


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    pad_id: int = 0,
) -> None:
    """Tokenize each row's full text, append ``end_id``, and write the token ids to a new folder.

    Null or empty text produces only ``end_id``. Each row is a separate document: null document ids sort first,
    and rows with the same id are ordered by a hash of their text. An empty table produces an empty manifest.
    Each task streams one range partition to a temporary file and then renames it, so retries are idempotent.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    uri = files.qualify_path(spark, folder)
    fits_uint16 = max(vocabulary.highest_id(), end_id, pad_id) < 2**16
    layout = _TokenFileLayout(length, np.uint16 if fits_uint16 else np.uint32, pad_id)
    encode = make_batch_encoder(spark, vocabulary, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in encode(batches)
            for row in zip(batch[DOC_ID].to_pylist(), batch["ids"])
        )
        packed_batches = layout.fill(
            (doc_id, np.frombuffer(ids.as_buffer(), ID_DTYPE)) for doc_id, ids in rows
        )
        first_batch = next(packed_batches, None)
        if first_batch is None:
            return
        part = TaskContext.get().partitionId()
        entry = {
            "part": part,
            "file": f"part-{part:06d}.arrows",
            "n_documents": 0,
            "n_sequences": 0,
            "n_tokens": 0,
        }
        filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
        temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
        final_path = f"{path}/{entry['file']}"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
            sink, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], packed_batches):
                writer.write_batch(batch)
                entry["n_documents"] += len(batch["doc_ids"].flatten())
                entry["n_sequences"] += len(batch)
                entry["n_tokens"] += batch["attention_mask"].flatten().true_count
        # An earlier task attempt may have committed this file, and not every file system can overwrite on rename.
        if filesystem.get_file_info(final_path).is_file:
            filesystem.delete_file(temp_path)
        else:
            filesystem.move(temp_path, final_path)
        yield pa.RecordBatch.from_pylist([entry | {"part": np.int32(part)}])

    sorted_docs = (
        docs.select(*corpus.doc_key_columns(), TEXT)
        .orderBy(*DOC_KEY)
        .select(DOC_ID, TEXT)
    )
    sorted_docs.mapInArrow(write_partition, MANIFEST_DDL).write.parquet(
        f"{folder}/{MANIFEST}"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of files and their counts, adding ``start``, the total token count of all earlier files."""
    manifest = spark.read.schema(MANIFEST_DDL).parquet(f"{folder}/{MANIFEST}")
    running_totals = with_running_totals(
        manifest, Pieces.find(manifest, [], col("part")), ["n_tokens"]
    )
    return running_totals.selectExpr(
        *manifest.columns, "n_tokens_so_far - n_tokens AS start"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset) and ``ids`` (binary-encoded 32-bit integers)."""
    uri = files.qualify_path(spark, folder)
    output_schema = pa.schema(
        {DOC_ID: pa.int64(), "start": pa.int64(), "ids": pa.binary()}
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with _open(f"{uri}/{entry['file']}") as source:
                documents = _iter_documents(pa.ipc.open_stream(source), entry["start"])
                while document_batch := list(islice(documents, DOCUMENT_BATCH_SIZE)):
                    yield pa.record_batch(
                        list(zip(*document_batch)), schema=output_schema
                    )

    manifest = read_manifest(spark, folder)
    repartitioned = manifest.repartitionById(max(manifest.count(), 1), "part")
    return repartitioned.select("file", "start").mapInArrow(
        read_partition, f"{DOC_ID} bigint, start bigint, ids binary"
    )


class TokenFile:
    """Random access to the sequences of one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, path: str) -> None:
        with _open(path) as source:
            self.batches = list(pa.ipc.open_stream(source))

    def __len__(self) -> int:
        return len(self.batches[0]) * (len(self.batches) - 1) + len(self.batches[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return views of a sequence's token ids and its bit-packed attention mask."""
        batch_index, row_index = divmod(range(len(self))[index], len(self.batches[0]))
        ids, mask = (
            self.batches[batch_index][name][row_index].values
            for name in ("input_ids", "attention_mask")
        )
        return ids.to_numpy(zero_copy_only=True), mask


@dataclass(frozen=True)
class _TokenFileLayout:
    length: int
    dtype: type
    pad_id: int

    def fill(
        self, documents: Iterable[tuple[int | None, np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        """Pack documents into batches of fixed-length sequences. Only the last batch may be partial."""
        capacity = self.length * SEQUENCE_BATCH_SIZE
        chunks, n_tokens, doc_ids, starts = [], 0, [], []
        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            starts.append(n_tokens)
            while len(ids):
                chunk = ids[: capacity - n_tokens]
                ids = ids[capacity - n_tokens :]
                chunks.append(chunk.astype(self.dtype))
                n_tokens += len(chunk)
                if n_tokens == capacity:
                    yield self._batch(np.concatenate(chunks), doc_ids, starts)
                    chunks, n_tokens, doc_ids, starts = [], 0, [], []
        if chunks:
            yield self._batch(np.concatenate(chunks), doc_ids, starts)

    def _batch(
        self, ids: np.ndarray, doc_ids: list[int | None], starts: list[int]
    ) -> pa.RecordBatch:
        padded = np.pad(ids, (0, -len(ids) % self.length), constant_values=self.pad_id)
        row_indices, doc_starts = np.divmod(np.array(starts, np.int64), self.length)
        list_offsets = np.searchsorted(
            row_indices, np.arange(len(padded) // self.length + 1)
        ).astype(np.int32)
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, self.length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(ids), self.length
            ),
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, pa.array(doc_ids, pa.int64())
            ),
            "doc_starts": pa.ListArray.from_arrays(
                list_offsets, doc_starts.astype(np.int32)
            ),
        }
        return pa.record_batch(columns)


def _open(path: str) -> pa.NativeFile:
    filesystem, fs_path = (
        pyarrow.fs.FileSystem.from_uri(path)
        if ":/" in path
        else (pyarrow.fs.LocalFileSystem(), path)
    )
    return (
        pa.memory_map(fs_path)
        if filesystem.type_name == "local"
        else filesystem.open_input_file(fs_path)
    )


def _iter_documents(
    batches: Iterable[pa.RecordBatch], offset: int
) -> Iterator[tuple[int | None, int, bytes]]:
    """Yield each document's id, start offset and token ids from the batches of a file starting at token ``offset``."""
    current_doc, chunks = None, []
    for batch in batches:
        ids = (
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy()
            .astype(ID_DTYPE)
        )
        doc_starts = batch["doc_starts"]
        length = batch["input_ids"].type.list_size
        starts = (
            doc_starts.value_parent_indices().to_numpy() * length
            + doc_starts.flatten().to_numpy()
        )
        continuation, *new_doc_chunks = np.split(ids, starts)
        chunks.append(continuation)
        for doc_id, start, chunk in zip(
            batch["doc_ids"].flatten().to_pylist(), starts.tolist(), new_doc_chunks
        ):
            if current_doc:
                yield *current_doc, b"".join(chunks)
            current_doc = (doc_id, offset + start)
            chunks = [chunk]
        offset += len(ids)
    if current_doc:
        yield *current_doc, b"".join(chunks)
