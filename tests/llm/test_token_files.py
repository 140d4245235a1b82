import os
import random
import zlib
from itertools import accumulate
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shockframe.llm import __main__ as command_line
from shockframe.llm import tokens
from shockframe.llm.queries import read_table
from shockframe.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from shockframe.llm.tokens import Vocabulary, encode_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import get_sample_dir, collect_sorted_tuples

DOCUMENT_ROWS = EDGE_CASE_DOCUMENTS + [(n, generate_text(n, n)) for n in range(150)]


def decode_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


@pytest.fixture(scope="module")
def folder(spark, vocabulary, tmp_path_factory) -> str:
    """Return a directory of token files with sequences short enough that documents span sequences and batches."""
    path = f"{tmp_path_factory.mktemp('tokens')}/with space"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(
            create_documents_df(spark, DOCUMENT_ROWS, "ids", "text_hash"),
            path,
            vocabulary,
            end_id=2,
            length=16,
            pad_id=9,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return path


def test_per_word_encoding_matches_full_text_encoding(spark, vocabulary, encode):
    rng = random.Random(8)
    fragments = [
        *"aB's.1Σİ \t\n\r\x0b\x0c\x1c\x85\u00a0\u2003\u0301\u200b🙂",
        "<|endoftext|>",
        "'re",
        "x" * 40,
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(2000)]
    texts += [
        "".join(rng.choices(tokens.PLAIN_LETTERS + "×÷0" + " .,'! " * 8, k=60))
        for _ in range(2000)
    ]
    with patch.object(tokens, "MAX_KNOWN_WORDS", 100):
        encoded_df = encode_documents(
            create_documents_df(spark, list(enumerate(texts))), vocabulary, end_id=7
        )
        assert [
            decode_token_ids(ids) for _, ids in collect_sorted_tuples(encoded_df)
        ] == [[*encode(text), 7] for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.load(path, word_wise=True)
    _, ids = encode_documents(
        create_documents_df(spark, [(1, "two  words\n")]),
        Vocabulary.load(path),
        end_id=0,
    ).first()
    assert decode_token_ids(ids) == [
        *Tokenizer.from_file(path).encode("two  words\n").ids,
        0,
    ]


def test_edge_case_documents_round_trip_in_order(spark, folder, encode):
    stored_rows = read_token_files(spark, folder).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [
        doc_id for doc_id, _ in sort_rows(DOCUMENT_ROWS)
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) // 4 for row in stored_rows[:-1]),
    ]
    assert sort_rows(
        [(r.doc_id, decode_token_ids(r.ids)) for r in stored_rows]
    ) == sort_rows([(n, [*encode(text), 2]) for n, text in DOCUMENT_ROWS])


def test_files_are_plain_arrow_streams_with_zero_copy_random_access(spark, folder):
    all_token_ids = [
        token_id
        for row in read_token_files(spark, folder).orderBy("start").collect()
        for token_id in decode_token_ids(row.ids)
    ]
    entries = read_manifest(spark, folder).orderBy("part").collect()
    assert len(entries) > 1 and sorted(os.listdir(folder)) == [
        "manifest",
        *(entry.file for entry in entries),
    ]
    for entry in entries:
        schema = pa.ipc.open_stream(f"{folder}/{entry.file}").schema
        assert schema.types[:2] == [pa.list_(pa.uint16(), 16), pa.list_(pa.bool_(), 16)]
        baseline_bytes, token_file = pa.total_allocated_bytes(), TokenFile(
            f"{folder}/{entry.file}"
        )
        sequences = [token_file[index] for index in reversed(range(len(token_file)))][
            ::-1
        ]
        assert (
            pa.total_allocated_bytes() <= baseline_bytes
            and len(token_file) == entry.n_sequences
        )
        padding = 16 * len(token_file) - entry.n_tokens
        file_token_ids = all_token_ids[entry.start : entry.start + entry.n_tokens]
        assert (
            padding < 16
            and np.concatenate([ids for ids, _ in sequences]).tolist()
            == file_token_ids + [9] * padding
        )
        assert [bit for _, mask in sequences for bit in mask.to_pylist()] == [
            True
        ] * len(file_token_ids) + [False] * padding


def test_write_handles_large_ids_and_empty_input_and_rejects_existing_directory(
    spark, vocabulary, folder, tmp_path
):
    write_token_files(
        create_documents_df(spark, [(1, None)]),
        f"{tmp_path}/wide",
        vocabulary,
        end_id=70_000,
        length=1,
    )
    assert [
        decode_token_ids(row.ids)
        for row in read_token_files(spark, f"{tmp_path}/wide").collect()
    ] == [[70_000]]
    write_token_files(
        create_documents_df(spark, []), f"{tmp_path}/empty", vocabulary, end_id=2
    )
    assert read_token_files(spark, f"{tmp_path}/empty").count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, []), folder, vocabulary, end_id=2)


def test_sample_index_matches_per_document_encoding(spark, encode, tmp_path):
    docs = (
        read_table(spark, get_sample_dir("sf0.001"), "documents")
        .orderBy("doc_id")
        .collect()
    )
    encoded_docs = [np.array([*encode(row.text), 2], "<u4") for row in docs]
    start_offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row.doc_id, start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(docs, start_offsets, encoded_docs)
    ]
    with patch.object(command_line, "build_session", lambda: spark):
        command_line.main(
            ["tokenize", "--data", get_sample_dir("sf0.001"), "--out", str(tmp_path)]
        )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/result")
    ) == expected and any(tmp_path.glob("tokens/*.arrows"))
