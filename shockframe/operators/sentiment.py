"""Lexicon-based sentiment scoring for short texts, on a scale from -1 to 1.

The method follows Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis
of Social Media Text" (2014). The lexicon is a table of ``(token, kind, weight)``: a 'word' carries
sentiment, a 'booster' adds its weight to the next words and a 'negator' multiplies them by its weight.
Texts are exploded into tokens and joined to the lexicon, then window functions apply the context rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    get,
    lag,
    least,
    lit,
    lower,
    posexplode_outer,
    replace,
    sqrt,
    struct,
    substring_index,
    when,
)

from shockframe.functions.numbers import increase_magnitude
from shockframe.functions.text import (
    has_lower_case,
    is_upper_case,
    count_occurrences,
    split_words,
    trim_punctuation,
    split_trimmed_words,
)
from shockframe.operators.skew import join_lookup
from shockframe.workspace import create_small_df

# Empirical constants from VADER.
CAPITALS_EMPHASIS = 0.733
BOOSTER_DECAY = (1.0, 0.95, 0.9)
CONTRAST_WORD = "but"
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
EXCLAMATION_EMPHASIS, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_EMPHASIS = (0.0, 0.0, 0.36, 0.54, 0.96)
SATURATION = 15
NEGATION, DAMPING = -0.74, -0.293
SCORE_PRECISION = 4

# VADER's idioms and special phrases as lexicon entries. An 'amplifier' multiplies like a negator, a
# 'near negator' applies only to the next word, and a 'plain' phrase only masks its words from scoring.
SPECIAL_PHRASES = (
    ("bad ass", "word", 1.5),
    ("cut the mustard", "word", 2.0),
    ("hand to mouth", "word", -2.0),
    ("kiss of death", "word", -1.5),
    ("the bomb", "word", 3.0),
    ("the shit", "word", 3.0),
    ("yeah right", "word", -2.0),
    ("just enough", "booster", DAMPING),
    ("kind of", "booster", DAMPING),
    ("sort of", "booster", DAMPING),
    ("least", "near negator", NEGATION),
    ("at least", "plain", 0.0),
    ("very least", "plain", 0.0),
    ("without doubt", "plain", 0.0),
    ("never so", "amplifier", 1.25),
    ("never this", "amplifier", 1.25),
)


def score_texts(
    rows: DataFrame, lexicon: DataFrame, keys: Sequence[str], text: str
) -> DataFrame:
    """Return ``keys`` and a ``sentiment`` score for each row. Keys must be unique; blank text scores 0.

    The rules cover all-caps emphasis, boosters and negators up to three words back, a contrastive 'but',
    and exclamation and question marks.
    """
    words = _explode_words(rows, keys, text, split_trimmed_words(col(text))).drop(
        "words"
    )
    terms = join_lookup(
        words.withColumn("token", lower("word")), lexicon, ["token"], "left"
    )
    return _score_terms(
        terms.withColumn("span", lit(1)), keys, emphasized_kinds=["word"]
    )


def score_texts_with_phrases(
    rows: DataFrame, lexicon: DataFrame, keys: Sequence[str], text: str
) -> DataFrame:
    """Score like ``score_texts``, also handling emoticons, idioms, special phrases and "n't" contractions.

    Lexicon entries may have any number of words. The longest match at a position replaces its
    individual words and any overlapping matches. Its words still count towards the distance
    between other terms. All-caps boosters get extra weight.
    """
    special_df = create_small_df(
        rows.sparkSession, SPECIAL_PHRASES, "token string, kind string, weight double"
    )
    entries = lexicon.unionByName(special_df.join(lexicon, "token", "left_anti"))
    normalized_df = rows.withColumn(text, replace(text, lit("’"), lit("'")))
    candidates = _match_lexicon_entries(
        _explode_words(normalized_df, keys, text, split_words(col(text))), entries
    )

    position = col("place")
    span = col("span")
    is_entry = col("kind").isNotNull()
    window = Window.partitionBy(*keys).orderBy(
        position, is_entry.desc(), span.desc(), "entry"
    )
    max_prev_end = F.max(position + span).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    non_overlapping_df = candidates.withColumn(
        "_free", position >= coalesce(max_prev_end, lit(0))
    ).where("_free")
    is_contraction = ~is_entry & col("token").endswith("n't")
    terms = non_overlapping_df.withColumns(
        {
            "place": (
                F.sum(span).over(window.rowsBetween(Window.unboundedPreceding, 0))
                - span
            ).cast("int"),
            "kind": when(is_contraction, "negator").otherwise(col("kind")),
            "weight": when(is_contraction, NEGATION).otherwise(col("weight")),
        }
    )
    scores = _score_terms(terms, keys, emphasized_kinds=["word", "booster"])
    return (
        rows.select(*keys).join(scores, list(keys), "left").fillna({"sentiment": 0.0})
    )


def _match_lexicon_entries(words: DataFrame, entries: DataFrame) -> DataFrame:
    """Return candidate terms at each position: the word alone, or an entry of ``span`` words starting there."""

    def with_token(df: DataFrame, raw: Column) -> DataFrame:
        """Add the lookup token, trimming punctuation unless under two characters remain (a possible emoticon)."""
        trimmed_df = df.withColumns({"raw": raw, "word": trim_punctuation(raw)})
        token = expr("lower(IF(length(word) > 1, word, raw))")
        return (
            trimmed_df.where("length(raw) > 1").withColumn("token", token).drop("raw")
        )

    entry, span = col("entry"), col("span")
    lookup_df = with_token(
        entries.withColumnRenamed("token", "entry"), substring_index(entry, " ", 1)
    )
    lookup_df = lookup_df.withColumn("span", count_occurrences(entry, " ") + 1).drop(
        "word"
    )
    joined_df = join_lookup(
        with_token(words, col("word")), lookup_df, ["token"], "left"
    )
    ngram = lower(
        trim_punctuation(array_join(F.slice("words", col("place") + 1, span), " "))
    )
    flagged_df = joined_df.withColumn(
        "fits", when(span > 1, ngram == entry).otherwise(span.isNotNull())
    )
    return flagged_df.where("fits OR length(word) > 1").withColumns(
        {"kind": expr("IF(fits, kind, NULL)"), "span": expr("IF(fits, span, 1)")}
    )


def _explode_words(
    df: DataFrame, keys: Sequence[str], text: str, words: Column
) -> DataFrame:
    """Explode texts to one row per word, with text-level features. A text with no words keeps one row."""
    content = col(text)
    n_exclamations = least(count_occurrences(content, "!"), lit(MAX_EXCLAMATIONS))
    n_questions = least(
        count_occurrences(content, "?"), lit(len(QUESTION_EMPHASIS) - 1)
    )
    emphasis = EXCLAMATION_EMPHASIS * n_exclamations + get(
        lit(list(QUESTION_EMPHASIS)), n_questions
    )
    texts = df.select(
        *keys,
        words.alias("words"),
        emphasis.alias("emphasis"),
        has_lower_case(content).alias("mixed_case"),
    )
    return texts.select("*", posexplode_outer("words").alias("place", "word"))


def _score_terms(
    terms: DataFrame, keys: Sequence[str], emphasized_kinds: Sequence[str]
) -> DataFrame:
    position, kind, weight, valence = map(col, ("place", "kind", "weight", "value"))
    is_contrast = col("token") == CONTRAST_WORD
    has_caps_emphasis = (
        kind.isin(*emphasized_kinds) & col("mixed_case") & is_upper_case(col("word"))
    )
    # Filter out irrelevant terms before the shuffle. Keep each text's first word so every text gets a score.
    relevant_terms = terms.where(
        kind.isNotNull() | is_contrast | (coalesce(position, lit(0)) == 0)
    ).select(
        *keys,
        "emphasis",
        position,
        (position + col("span")).alias("next_place"),
        kind,
        when(has_caps_emphasis, increase_magnitude(weight, CAPITALS_EMPHASIS))
        .otherwise(weight)
        .alias("weight"),
        when(is_contrast, position).alias("contrast"),
    )

    window = Window.partitionBy(*keys).orderBy(position)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lag_offsets = {
        f"earlier_{offset}": offset for offset in range(1, len(BOOSTER_DECAY) + 1)
    }
    modifier = struct("next_place", kind, weight)
    scored_df = relevant_terms.withColumns(
        {
            **{
                name: lag(modifier, offset).over(window)
                for name, offset in lag_offsets.items()
            },
            "contrast": F.min("contrast").over(full_window),
            "value": when(kind == "word", weight),
        }
    )
    for name in lag_offsets:
        scored_df = scored_df.withColumn(
            "value", _apply_modifier(valence, position, col(name))
        )

    contrast_pos = col("contrast")
    clause_weight = (
        when(position < contrast_pos, BEFORE_CONTRAST)
        .when(position > contrast_pos, AFTER_CONTRAST)
        .otherwise(1.0)
    )
    sums = scored_df.groupBy(*keys).agg(
        F.sum(valence * clause_weight).alias("total"),
        F.max("emphasis").alias("emphasis"),
    )
    total = increase_magnitude(sums.total, sums.emphasis)
    compound_score = F.round(total / sqrt(total * total + SATURATION), SCORE_PRECISION)
    return sums.select(
        *keys,
        when(F.abs(sums.total) >= 1e-9, compound_score)
        .otherwise(0.0)
        .alias("sentiment"),
    )


def _apply_modifier(valence: Column, position: Column, modifier: Column) -> Column:
    """Adjust a word's valence for a preceding modifier within the lookback distance."""
    words_between = position - modifier.next_place
    decay = get(lit(list(BOOSTER_DECAY)), words_between)
    is_multiplier = modifier.kind.isin("negator", "amplifier") | (
        (modifier.kind == "near negator") & (words_between == 0)
    )
    return (
        when(decay.isNull(), valence)
        .when(
            modifier.kind == "booster",
            increase_magnitude(valence, modifier.weight * decay),
        )
        .when(is_multiplier, valence * modifier.weight)
        .otherwise(valence)
    )
