"""Multi-pattern substring matching using equi-joins instead of a cross join.

Each phrase's prefix hashes to a slot that stores the phrase length. Every text position is probed
against those slots, and a candidate substring of that length is extracted only on a hit. Candidates
are then joined to the full phrases, so false positives add work but never reach the output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    contains,
    explode,
    greatest,
    lit,
    lower,
    sequence,
    when,
    xxhash64,
)

from shockframe.operators.skew import fits_broadcast, join_salted

PHRASE = "phrase"
MAX_SLOT_ROWS = 2**22
# Prefix widths in bytes. Each phrase uses the first width that does not exceed its length.
PROBE_WIDTHS = (8, 4, 2, 1)


def normalize_for_search(text: Column) -> Column:
    """Convert text to lowercase UTF-8 bytes, which preserve substring matches and slice in constant time."""
    return lower(text).cast("binary")


def match_phrases(
    texts: DataFrame,
    phrases: DataFrame,
    id_col: str,
    text_col: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join each text exactly once to every row of ``phrases`` whose phrase it contains.

    ``phrases`` must have a ``phrase`` column produced by ``normalize_for_search``. The ``scope`` columns,
    such as language, are additional join keys. Matching is literal and ignores case and word boundaries.
    """
    join_keys = [*scope, PHRASE]
    candidates = _extract_candidates(texts, phrases, text_col, scope)
    if fits_broadcast(phrases):
        return candidates.join(broadcast(phrases), join_keys)
    # Candidates outnumber matches, so drop the text before the shuffle and join it back afterwards.
    matches = join_salted(candidates.select(id_col, *join_keys), phrases, join_keys)
    return texts.join(matches.drop(*scope), id_col)


def _extract_candidates(
    texts: DataFrame, phrases: DataFrame, text_col: str, scope: Sequence[str]
) -> DataFrame:
    """Return one row per text and distinct substring that matches a phrase's prefix hash and length."""
    phrase, length, width, start, content = map(
        col, (PHRASE, "_length", "_width", "_start", "_content")
    )
    lengths_df = phrases.withColumn("_length", F.length(phrase)).where(length > 0)
    lengths_df = lengths_df.withColumn(
        "_width", coalesce(*(when(length >= size, size) for size in PROBE_WIDTHS))
    )
    n_lengths, widths = lengths_df.agg(
        F.size(collect_set(length)), collect_set(width)
    ).first()
    # Each length occurs in at most n_slots rows, so the slot table never exceeds MAX_SLOT_ROWS.
    n_slots = max(MAX_SLOT_ROWS >> n_lengths.bit_length(), 1)

    def hash_to_slot(prefix: Column) -> Column:
        return width * n_slots + xxhash64(*scope, prefix).bitwiseAND(n_slots - 1)

    slots = lengths_df.select(
        hash_to_slot(phrase.substr(lit(1), width)).alias("_slot"), length
    ).distinct()
    probes = (
        texts.withColumn("_content", normalize_for_search(col(text_col)))
        .withColumn("_width", explode(lit(widths or [1])))
        .withColumn(
            "_start", explode(sequence(lit(1), greatest(F.length(content), lit(1))))
        )
        .withColumn("_slot", hash_to_slot(content.substr(start, width)))
    )
    hits = probes.join(broadcast(slots), "_slot").withColumn(
        PHRASE, content.substr(start, length)
    )
    is_duplicate = contains(content.substr(lit(1), start + length - 2), phrase)
    return hits.where((F.length(phrase) == length) & ~is_duplicate).select(
        *texts.columns, PHRASE
    )
