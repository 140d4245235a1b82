"""Quality filtering based on text statistics and similarity to a trusted subset of the corpus.

The similarity score is a log-likelihood ratio between two multinomials over hashed unigrams and bigrams,
one fitted on the trusted documents and one on all documents, normalized by the text's n-gram count.
See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023); this module
uses a fixed threshold instead of resampling. Everything runs as column expressions, and only the
bucket counts are shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    concat,
    concat_ws,
    crc32,
    explode_outer,
    flatten,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shockframe.llm.corpus import DOC_ID, TEXT, text_or_empty
from shockframe.llm.expressions import inclusive_range, let, long_array
from shockframe.operators.skew import join_lookup

# In Spark regexes, whitespace means the ASCII space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = "[#*$%&|<>]"
CONTROL_WHITESPACE = "\t\n\x0b\x0c\r"
# Matching the first character separately lets the regex engine skip non-punctuation quickly.
PUNCTUATION_PATTERN = r"\p{Punct}\p{Punct}*+"
# A trigram key packs the hash into the high bits and the position into these low bits.
POSITION_MASK = 2**31 - 1

NUM_BUCKETS = 2**15
PRIOR_COUNT = 1.0
# Fixed-point scale for log ratios. Integer sums are exact, which keeps verdicts deterministic.
UNIT = 1e-4


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log ratio of trusted probability to corpus probability for each n-gram bucket, in multiples of ``UNIT``."""

    log_ratios: Sequence[int]

    @classmethod
    def fit(
        cls, docs: DataFrame, trusted_ids: DataFrame, num_buckets: int = NUM_BUCKETS
    ) -> "LikelihoodRatio":
        """Fit the ratios in one pass, counting n-grams in all ``docs`` and in those listed in ``trusted_ids``.

        Corpus counts are scaled to the trusted total before ``PRIOR_COUNT`` is added, so both distributions
        get the same smoothing. With no trusted text, every ratio is therefore 1.
        """
        trusted = (
            trusted_ids.select(DOC_ID)
            .dropna()
            .distinct()
            .withColumn("trusted", lit(True))
        )
        flagged = join_lookup(docs.select(DOC_ID, TEXT), trusted, [DOC_ID], "left")
        # Hash in a separate projection so that whole-stage codegen can fuse the explode and the count.
        hashed = flagged.select(
            "trusted",
            _ngram_hashes(_normalize_whitespace(text_or_empty())).alias("grams"),
        )
        ngrams = hashed.select("trusted", explode_outer("grams").alias("gram")).where(
            "gram IS NOT NULL"
        )
        counts = (
            ngrams.groupBy(pmod("gram", lit(num_buckets)))
            .agg(F.count("trusted"), F.count("*"))
            .collect()
        )
        scale = sum(row[1] for row in counts) / max(sum(row[2] for row in counts), 1)
        log_ratios = [0] * num_buckets
        for bucket, n_trusted, n_total in counts:
            log_ratios[bucket] = round(
                math.log((n_trusted + PRIOR_COUNT) / (n_total * scale + PRIOR_COUNT))
                / UNIT
            )
        return cls(log_ratios)

    def per_ngram(self, text: Column) -> Column:
        """Return the mean log ratio per n-gram in nats, or 0 if the text has no tokens."""

        def add_log_ratio(acc: Column, ngram: Column) -> Column:
            return (
                acc
                + long_array(self.log_ratios)[pmod(ngram, lit(len(self.log_ratios)))]
            )

        def mean(ngrams: Column) -> Column:
            return (
                aggregate(ngrams, lit(0).cast("long"), add_log_ratio)
                * UNIT
                / greatest(size(ngrams), lit(1))
            )

        return let(_ngram_hashes(_normalize_whitespace(text)), mean)


@dataclass(frozen=True)
class QualityRules:
    """A fitted likelihood ratio and the thresholds a text must meet.

    The default ``min_log_ratio`` rejects a text whose typical n-gram is 40% less likely in trusted
    text than in the corpus. It is negative because a clean corpus scores 0 on average.
    """

    ratio: LikelihoodRatio
    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.5

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the following quality columns, replacing any with the same name. Null text is treated as empty.

        - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
        - ``n_symbols``: the number of characters from ``#*$%&|<>``;
        - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
        - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once;
        - ``base_failed``: true if there are too few words or too many repeated words;
        - ``kept``: true if ``base_failed`` is false and ``log_ratio`` is at least ``min_log_ratio``.
        """
        verdicts = inline(array(self._verdict()))
        return docs.drop(*docs.select(verdicts).columns).select("*", verdicts)

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``judge`` marks as ``kept``, without adding columns."""
        return docs.where(self._verdict().kept)

    def _verdict(self) -> Column:
        def apply_thresholds(metrics: Column) -> Column:
            counts = metrics.counts
            log_ratio = metrics.log_ratio
            is_repetitive = (
                100 * counts.n_repeat_words > self.max_repeat_percent * counts.n_words
            )
            failed = (counts.n_words < self.min_words) | is_repetitive
            accepted = ~failed & (log_ratio >= self.min_log_ratio)
            return (
                counts.withField("base_failed", failed)
                .withField("kept", accepted)
                .withField("log_ratio", log_ratio)
            )

        def compute_metrics(text: Column) -> Column:
            return struct(
                text_statistics(text).alias("counts"),
                self.ratio.per_ngram(text).alias("log_ratio"),
            )

        return let(let(text_or_empty(), compute_metrics), apply_thresholds)


def text_statistics(text: Column) -> Column:
    """Return a struct of the five counts described in ``QualityRules.judge``. ``text`` must not be null."""
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(_split_on_spaces(_normalize_whitespace(text)), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicates adjacent: O(n log n) instead of O(n^2).

    Hashes are sorted first because that is cheap. Only trigrams with matching hashes are then compared by content.
    """

    def build_sorted_keys(hashes: Column) -> Column:
        def build_key(third_hash: Column, pos: Column) -> Column:
            return (
                xxhash64(hashes[pos], hashes[pos + 1], third_hash)
                .bitwiseAND(~POSITION_MASK)
                .bitwiseOR(pos)
            )

        return sort_array(transform(F.slice(hashes, 3, size(hashes)), build_key))

    def find_candidates(keys: Column) -> Column:
        def pair_if_same_hash(key: Column, prev_key: Column) -> Column:
            return when(
                shiftright(key.bitwiseXOR(prev_key), 31) == 0, array(prev_key, key)
            )

        pairs = transform(
            F.slice(keys, 2, size(keys)), lambda key, i: pair_if_same_hash(key, keys[i])
        )
        return array_distinct(flatten(array_compact(pairs)))

    def to_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("at"),
        )

    def count_covered(ngrams: Column) -> Column:
        repeats = F.filter(
            inclusive_range(1, size(ngrams) - 1),
            lambda i: ngrams[i].words == ngrams[i - 1].words,
        )
        positions = transform(
            repeats,
            lambda i: array(*(ngrams[j].at + k for j in (i - 1, i) for k in range(3))),
        )
        return size(array_distinct(flatten(positions)))

    checksums = transform(words, lambda word: crc32(word.cast("binary")))
    return let(
        sort_array(
            transform(
                let(let(checksums, build_sorted_keys), find_candidates), to_trigram
            )
        ),
        count_covered,
    )


def _normalize_whitespace(text: Column) -> Column:
    """Replace each whitespace character with a space. Unlike a regex, literal replacements work directly on bytes."""
    return reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), CONTROL_WHITESPACE, text
    )


def _split_on_spaces(text: Column) -> Column:
    return array_remove(split(text, " "), "")


def _ngram_hashes(text: Column) -> Column:
    """Hash the text's unigrams and bigrams, treating each run of ASCII punctuation as a separate token."""

    def append_bigrams(unigrams: Column) -> Column:
        next_hashes = F.slice(unigrams, 2, size(unigrams))
        return concat(
            unigrams,
            transform(
                next_hashes, lambda next_hash, i: xxhash64(unigrams[i], next_hash)
            ),
        )

    tokens = _split_on_spaces(regexp_replace(text, PUNCTUATION_PATTERN, " $0 "))
    return let(transform(tokens, lambda token: xxhash64(token)), append_bigrams)
