"""Finding benchmark passages in training documents by spaced-seed hashing.

Texts are compared as lower-cased words, ignoring punctuation and spacing. A document *overlaps* a
benchmark item where the two can be aligned so that at least 11 of 13 consecutive words agree.

A seed is the hash of the words under a fixed mask, which ignores the other positions. The masks are
chosen so that every overlap has a seed in common, wherever its substitutions fall. Seeds of both
sides are joined, and the words around each hit are then compared, so the result is that of trying
every alignment. A bitmap of the benchmark's seeds keeps nearly all of the corpus out of the join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from shockframe.llm import corpus
from shockframe.llm.batches import (
    WORD_BYTE_CLASSES,
    configure_arrow_batch_size,
    hash_tokens,
    mix_bits,
    slice_texts,
)
from shockframe.llm.corpus import DOC_KEY, TEXT
from shockframe.operators.skew import join_lookup
from shockframe.workspace import materialize

BITMAP_BITS_PER_SEED = 2048
MAX_BITMAP_BITS = 2**28
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"
WORD_BYTES = 4
# What stands for the words beyond the ends of a text. The two differ, so that they never agree.
BEYOND_DOCUMENT, BEYOND_ITEM = 0, 1
SPANS_DDL = "array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class SpacedSeeds:
    """What counts as an overlap, and the masks that find it: '1' is a hashed word, '0' an ignored one.

    Masks that could miss an overlap are refused.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("111111", "11001010011")

    def __post_init__(self) -> None:
        if self.window > 31 or not all(
            mask[0] == mask[-1] == "1" for mask in self.masks
        ):
            raise ValueError(
                "The window can have at most 31 words, and masks must begin and end with '1'"
            )
        placed = [
            {shift + i for i in words}
            for words in self.hashed_words
            for shift in range(self.window - words[-1])
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if all(words.intersection(changed) for words in placed):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {changed}"
                )

    @property
    def hashed_words(self) -> list[list[int]]:
        return [
            [i for i, flag in enumerate(mask) if flag == "1"] for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """How many words before a seed the window around it can begin."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The identity of each contaminated document, with ``item_ids`` and ``spans``.

    ``benchmark`` has ``item_id`` and ``text``. Of items that share a passage, the lowest id stands for
    all. ``spans`` are the merged ranges of overlapping words, counted from 0, without ``stop``.

    An item too short to reach the usual agreement overlaps where it occurs whole. One that is shorter
    than every mask is no evidence and is ignored, as are null and empty texts on either side.
    """
    items = benchmark.select(
        col("item_id").cast("long"), corpus.text_or_empty().alias(TEXT)
    )
    needed = least("n_words", lit(seeds.window - seeds.substitutions)).alias("needed")
    test = materialize(
        _extract_seeds(items, seeds, BEYOND_ITEM)
        .groupBy("seed", col("context").alias("item_context"), needed)
        .agg(F.min("item_id").alias("item_id"))
    )
    texts = docs.select(*corpus.doc_key_columns(), corpus.text_or_empty().alias(TEXT))
    training = materialize(
        _extract_seeds(texts, seeds, BEYOND_DOCUMENT, _build_seed_bitmap(test)).drop(
            "n_words"
        )
    )
    overlaps = _verify_hits(join_lookup(training, test, ["seed"]), seeds)
    return overlaps.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        _merge_spans(sort_array(collect_set(struct("start", "stop")))).alias("spans"),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated``, ``n_overlap_words`` and ``item_id``, the lowest item overlapped, to every row.

    They replace columns of the same name. Repeated rows and rows without an id are judged like any other.
    """
    n_words = aggregate(
        "spans", lit(0).cast("long"), lambda total, span: total + span.stop - span.start
    )
    facts = find_overlaps(docs, benchmark, seeds).select(
        *DOC_KEY,
        lit(True).alias("contaminated"),
        n_words.alias("n_overlap_words"),
        array_min("item_ids").alias("item_id"),
    )
    clean = {"contaminated": False, "n_overlap_words": 0}
    flagged = corpus.with_doc_attributes(docs, materialize(facts))
    return flagged.withColumns(
        {name: coalesce(name, lit(value)) for name, value in clean.items()}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The rows, unchanged, that overlap no benchmark item."""
    return corpus.anti_join_docs(
        docs, materialize(find_overlaps(docs, benchmark, seeds).select(*DOC_KEY))
    )


def _extract_seeds(
    texts: DataFrame, seeds: SpacedSeeds, beyond: int, bitmap: Broadcast | None = None
) -> DataFrame:
    """Replace ``text`` by its seeds, or by those in ``bitmap``, each with its place and the words around it."""
    configure_arrow_batch_size(texts.sparkSession)
    carried = [field for field in texts.schema if field.name != TEXT]
    around = np.arange(-seeds.reach, seeds.window)
    factors = mix_bits(np.arange(1, seeds.window + 1, dtype=np.uint64)) | 1

    def seeds_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        plain = pc.replace_substring_regex(
            pc.utf8_lower(batch[TEXT]), NON_ASCII_SEPARATOR_PATTERN, " "
        )
        hashes, owners = hash_tokens(plain, WORD_BYTE_CLASSES)
        n_words = np.bincount(owners, minlength=len(batch))
        first_words = np.cumsum(n_words) - n_words
        # All texts lie on one line, a window apart, so that nothing reaches from one into the next.
        places = np.arange(len(hashes)) + seeds.window * (owners + 1)
        line = np.full(len(hashes) + seeds.window * (len(batch) + 1), beyond, np.uint64)
        line[places] = hashes
        for words in seeds.hashed_words:
            seed = sum(
                line[i : len(line) - seeds.window + i] * factors[i] for i in words
            )[places]
            hits = (
                np.arange(len(seed))
                if bitmap is None
                else np.flatnonzero(_bitmap_contains(bitmap.value, seed))
            )
            hits = hits[line[places[hits] + words[-1]] != beyond]
            contexts = line[places[hits, None] + around].astype(f"<u{WORD_BYTES}")
            found = {
                "seed": seed[hits].view(np.int64),
                "place": (hits - first_words[owners[hits]]).astype(np.int32),
                "n_words": n_words[owners[hits]].astype(np.int32),
                "context": pa.array(map(bytes, contexts), pa.binary()),
            }
            yield pa.record_batch(
                {field.name: batch[field.name].take(owners[hits]) for field in carried}
                | found
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch[TEXT]):
                yield from seeds_of(batch[rows])

    added = StructType.fromDDL("seed bigint, place int, n_words int, context binary")
    return texts.mapInArrow(run, StructType([*carried, *added]))


def _build_seed_bitmap(test: DataFrame) -> Broadcast:
    """One bit per seed, by the seed's low bits. A crowded bitmap lets more seeds through but loses none."""
    n_bits = min(BITMAP_BITS_PER_SEED << test.count().bit_length(), MAX_BITMAP_BITS)
    cell = shiftright(col("seed").bitwiseAND(n_bits - 1), 6)
    cells = (
        test.groupBy(cell.alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return test.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def _bitmap_contains(bitmap: np.ndarray, seed: np.ndarray) -> np.ndarray:
    return (
        bitmap.take(((seed >> 6) & (len(bitmap) - 1)).view(np.int64)) >> (seed & 63)
    ) & 1


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """The hits that lie in an overlap, with the range from its first agreeing word to its last."""
    word = [
        f"{i * WORD_BYTES + 1}, {WORD_BYTES}" for i in range(seeds.reach + seeds.window)
    ]
    agreeing = (
        f"IF(substr(context, {at}) = substr(item_context, {at}), {1 << i}L, 0L)"
        for i, at in enumerate(word)
    )
    windows = (
        f"(agreeing & {((1 << seeds.window) - 1) << shift}L)"
        for shift in range(seeds.reach + 1)
    )
    covered = " | ".join(
        f"IF(bit_count({bits}) >= needed, {bits}, 0L)" for bits in windows
    )
    # Exploding a single value keeps the comparisons from being copied into every window's test.
    compared = hits.selectExpr(
        "*", f"explode(array({' | '.join(agreeing)})) AS agreeing"
    )
    return (
        compared.withColumn("covered", expr(covered))
        .where("covered != 0")
        .selectExpr(
            *DOC_KEY,
            "item_id",
            f"place - {seeds.reach} + bit_count((covered & -covered) - 1) AS start",
            f"place - {seeds.reach} + length(bin(covered)) AS stop",
        )
    )


def _merge_spans(ordered_spans: Column) -> Column:
    def add(merged: Column, span: Column) -> Column:
        last = try_element_at(merged, lit(-1))
        joined = struct(
            last.start.alias("start"), greatest(last.stop, span.stop).alias("stop")
        )
        extended = array_append(F.slice(merged, 1, size(merged) - 1), joined)
        return when(span.start <= last.stop, extended).otherwise(
            array_append(merged, span)
        )

    return aggregate(ordered_spans, array().cast(SPANS_DDL), add)
