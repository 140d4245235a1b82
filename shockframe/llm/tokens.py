"""Tokenize text using a tokenizer file from the ``tokenizers`` library.

In Spark, each text's token ids are stored as one binary value of little-endian unsigned 32-bit integers.
"""

import os
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import filterfalse
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from shockframe.llm.batches import configure_arrow_batch_size, slice_texts
from shockframe.llm.corpus import DOC_ID, TEXT

ID_BYTES = 4
ID_DTYPE = "<u4"
# Together these limit each worker's word cache to about 60 MB.
MAX_KNOWN_WORDS = 340_000
MAX_CACHED_WORD_BYTES = 32
# Matches UTF-8 words made up only of ASCII and accented Western European letters.
PLAIN_WORD_PATTERN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
PLAIN_LETTERS = "".join(
    letter
    for letter in map(chr, range(256))
    if PLAIN_WORD_PATTERN.fullmatch(letter.encode())
)
# Replacements that separate a period or comma from the preceding letter.
TRAILING_PUNCTUATION_PATTERNS = {
    b" .": re.compile(rb"\.(?<=[a-z]\.)"),
    b" ,": re.compile(rb",(?<=[a-z],)"),
}
DIVIDER = " 0 "
PROBE_TEXT = f" It's.\tone,,  two.b\r\n3 \x0b\x0cWords: {PLAIN_LETTERS} {PLAIN_LETTERS[::-1]} end. "

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition that is broadcast to the executors.

    Set ``word_wise`` only if the tokenizer drops whitespace and encodes each word, and any trailing punctuation,
    independently. Workers then cache token ids per word, which is several times faster.
    """

    definition: str
    word_wise: bool = False

    @classmethod
    def load(cls, path: str, word_wise: bool = False) -> "Vocabulary":
        """Load a local tokenizer file and disable any truncation or padding it configures."""
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        probe = " ".join(
            [
                PROBE_TEXT,
                *(
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        ).encode()
        if word_wise and _encode(tokenizer, probe) != _CachingWordEncoder(
            tokenizer
        ).encode(probe):
            raise ValueError(
                f"The tokenizer in {path} doesn't part words at white space and punctuation"
            )
        return cls(tokenizer.to_str(), word_wise)

    def highest_id(self) -> int:
        return max(Tokenizer.from_str(self.definition).get_vocab().values())


def make_batch_encoder(
    spark: SparkSession, vocabulary: Vocabulary, end_id: int
) -> Callable[[Batches], Batches]:
    """Build an executor-side function that encodes ``(doc_id, text)`` batches as described in ``encode_documents``."""
    configure_arrow_batch_size(spark)
    # Workers reuse broadcast values across tasks, so an encoder cached in this dict is reused too.
    broadcast = spark.sparkContext.broadcast({"definition": vocabulary.definition})
    word_wise = vocabulary.word_wise
    end_bytes = _pack_ids([end_id])

    def encode_batches(batches: Batches) -> Batches:
        if "encode" not in broadcast.value:
            # Spark allocates one core per task, so tokenizer threads would only add contention.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(broadcast.value["definition"])
            broadcast.value["encode"] = (
                _CachingWordEncoder(tokenizer).encode
                if word_wise
                else partial(_encode, tokenizer)
            )
        encode = broadcast.value["encode"]
        for sub_batch in (
            batch[rows] for batch in batches for rows in slice_texts(batch[TEXT])
        ):
            ids = [
                encode(content or b"") + end_bytes
                for content in sub_batch[TEXT].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {DOC_ID: sub_batch[DOC_ID], "ids": pa.array(ids, pa.binary())}
            )

    return encode_batches


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    """Encode full texts as ``(doc_id, ids)``, adding ``end_id`` but no other special tokens. Null is read as empty."""
    texts = docs.select(col(DOC_ID).cast("long"), TEXT)
    return texts.mapInArrow(
        make_batch_encoder(docs.sparkSession, vocabulary, end_id),
        f"{DOC_ID} bigint, ids binary",
    )


def count_tokens(ids: Column) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (octet_length(ids) / ID_BYTES).cast("long")


def _encode(tokenizer: Tokenizer, content: bytes) -> bytes:
    return _pack_ids(
        tokenizer.encode_batch_fast(
            [content.decode(errors="replace")], add_special_tokens=False
        )[0].ids
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _CachingWordEncoder:
    """Caches token ids for the first words seen, which include the frequent ones. Others are re-encoded each time."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.known = tokenizer, {}
        self.spellings = {
            ord(letter): self._spelling(letter) for letter in PLAIN_LETTERS
        }
        self.bare_model = Tokenizer(tokenizer.model)
        self.bare_model.pre_tokenizer = CharDelimiterSplit(" ")
        self.divider = _encode(self.bare_model, DIVIDER.encode())

    def encode(self, content: bytes) -> bytes:
        for replacement, pattern in TRAILING_PUNCTUATION_PATTERNS.items():
            content = pattern.sub(replacement, content)
        words = content.split()
        new_entries = self._encode_new(set(filterfalse(self.known.__contains__, words)))
        if len(self.known) + len(new_entries) <= MAX_KNOWN_WORDS:
            self.known.update(
                (word, ids)
                for word, ids in new_entries.items()
                if len(word) <= MAX_CACHED_WORD_BYTES
            )
        return b"".join(map(self.known.get, words, map(new_entries.get, words)))

    def _encode_new(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Encode cache misses. Plain words share one model call, skipping costly normalization and pre-tokenization."""
        plain_words = list(filter(PLAIN_WORD_PATTERN.fullmatch, words))
        normalized = (
            DIVIDER.encode()
            .join(plain_words)
            .decode(errors="replace")
            .translate(self.spellings)
        )
        word_ids = _encode(self.bare_model, normalized.encode()).split(self.divider)
        encoded = (
            dict(zip(plain_words, word_ids))
            if len(word_ids) == len(plain_words)
            else {}
        )
        return encoded | {
            word: _encode(self.tokenizer, word) for word in words.difference(encoded)
        }

    def _spelling(self, letter: str) -> str:
        """Return the model input for a letter after normalization and pre-tokenization."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )
