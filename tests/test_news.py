import math
import random

import pytest
from pyspark.sql.functions import col

from shockframe.operators import keywords
from shockframe.operators.sentiment import score_texts, score_texts_with_phrases
from shockframe.plans import news
from shockframe.queries import news as queries
from shockframe.queries import news_sql
from shockframe.sources.feeds import IDIOMS, LEXICON, OPINIONS
from shockframe.workspace import create_small_df
from tests.odd_feeds import LEXICON_ROWS
from tests.support import (
    assert_same_rows,
    collect_column,
    day,
    run_sql,
    collect_sorted_tuples,
    write_feeds,
)

# Synthetic titles mapped to their expected raw scores (words plus punctuation, before normalization).
COMMON_RULE_CASES = {
    "good": 2,
    "not good": 2 * -0.74,
    "very good": 2.293,
    "very much too bad": -3 - 0.293 * 0.9,
    "not at all that good": 2,
    "not very good": 2.293 * -0.74,
    "very not good": 2 * -0.74 - 0.293 * 0.95,
    "not a , good": 2 * -0.74,
    "slightly meh": 0.1 - 0.293,
    "GOOD news": 2.733,
    "GOOD NEWS": 2,
    "a DÉBÂCLE": -4.233,
    "good BUT weak but strong": 2 * 0.5 + (2.5 - 1.5) * 1.5,
    "(sell-off)!!!!!!": -1.1 - 4 * 0.292,
    "good?": 2,
    "good?? ?": 2.54,
    "bad?????": -3.96,
    "weak weak bad, good good good!": 0,
    "filler " * 5000 + "good": 2,
    "x!": 0,
    " 　": 0,
    None: 0,
}
PHRASE_RULE_CASES = {
    "markets :-)": 1.3,
    "a soft landing, at last": 2.3,
    "not a Soft Landing": 2.3 * -0.74,
    "soft, landing": 0,
    "kind words": 2.4,
    "kind of good": 2 - 0.293,
    "the least good": 2 * -0.74,
    "least liquid good": 2,
    "least liquid pair good": 2,
    "least good bad": 2 * -0.74 - 3,
    "at least good": 2,
    "very at least good": 2 + 0.293 * 0.9,
    "not quite at least good": 2,
    "not kind of good": (2 - 0.293) * -0.74,
    "kind of rather good": 2 - 0.293 * 0.95,
    "not cut the mustard good": 2 * -0.74 + 2,
    "never so good": 2 * 1.25,
    "without doubt strong": 2.5,
    "doesn’t look good": 2 * -0.74,
    "VERY good": 2 + 0.293 + 0.733,
    "the kiss of death": -1.5,
    "can't cut the mustard": 2 * -0.74,
}


def assert_scores(spark, scorer, raw_scores):
    titles_df = create_small_df(spark, enumerate(raw_scores), "id int, title string")
    scored_df = scorer(
        titles_df, create_small_df(spark, LEXICON_ROWS, LEXICON.ddl), ["id"], "title"
    )
    expected = {
        title: round(score / math.sqrt(score**2 + 15), 4)
        for title, score in raw_scores.items()
    }
    assert (
        dict(zip(raw_scores, collect_column(scored_df, "sentiment", "id"), strict=True))
        == expected
    )


def test_score_texts_applies_word_rules(spark, either_scale):
    assert_scores(
        spark, score_texts, {**COMMON_RULE_CASES, "markets :-)": 0, "kind of good": 4.4}
    )


def test_score_texts_with_phrases_applies_word_and_phrase_rules(spark, either_scale):
    assert_scores(
        spark, score_texts_with_phrases, {**COMMON_RULE_CASES, **PHRASE_RULE_CASES}
    )


def test_longest_matching_idiom_overrides_word_scores(spark, tmp_path):
    idioms = [("not bad", 1.0), ("not bad enough", -2.0), ("soft landing", 0.0)]
    raw_scores = {
        "Not bad!": 1.292,
        "very not bad enough": -2.293,
        "soft landing": 0,
        "bad": -3,
        None: 0,
    }
    data_dir = write_feeds(
        tmp_path,
        {LEXICON: LEXICON_ROWS, IDIOMS: idioms, OPINIONS: list(enumerate(raw_scores))},
    )
    expected = [
        round(score / math.sqrt(score**2 + 15), 4) for score in raw_scores.values()
    ]
    assert (
        collect_column(
            queries.opinion_sentiment(spark, data_dir), "sentiment", "article_id"
        )
        == expected
    )


def test_phrase_rules_change_only_titles_with_phrases(spark, odd_dir):
    no_phrase_sql = "SELECT article_id FROM news_articles WHERE NOT regexp_matches(coalesce(title, ''), ':-|soft|doubt')"
    expected = run_sql(
        odd_dir,
        f"SELECT * FROM ({news_sql.HEADLINE_SENTIMENT}) WHERE article_id IN ({no_phrase_sql})",
    )
    actual = queries.headline_sentiment_full_rules(spark, odd_dir).toArrow()
    assert_same_rows(
        actual.join(
            expected.select(["article_id"]), "article_id", join_type="left semi"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "slot_rows", [keywords.MAX_SLOT_ROWS, 1], ids=["roomy slots", "one slot"]
)
def test_match_phrases_agrees_with_brute_force_search(
    spark, either_scale, monkeypatch, slot_rows
):
    monkeypatch.setattr(keywords, "MAX_SLOT_ROWS", slot_rows)
    rng = random.Random(1)
    text_rows = [
        (i, rng.choice("xy"), "".join(rng.choices("aAb.é📉 ", k=rng.randrange(40))))
        for i in range(150)
    ]
    phrase_rows = [
        (i, rng.choice("xy"), text[5 : 5 + rng.randrange(1, 14)])
        for i, _, text in text_rows[:60]
    ]
    phrase_rows += [(100 + i, lang, text) for i, lang, text in text_rows[:5]]
    phrases_df = create_small_df(
        spark, phrase_rows, "phrase_id int, lang string, phrase string"
    )
    matches_df = keywords.match_phrases(
        create_small_df(
            spark,
            [*text_rows, (-1, "x", None), (-2, None, "ab")],
            "id int, lang string, text string",
        ),
        phrases_df.withColumn("phrase", keywords.normalize_for_search(col("phrase"))),
        "id",
        "text",
        scope=["lang"],
    )
    assert collect_sorted_tuples(matches_df.select("id", "phrase_id")) == [
        (text_id, phrase_id)
        for text_id, lang, text in text_rows
        for phrase_id, phrase_lang, phrase in phrase_rows
        if lang == phrase_lang and phrase and phrase.lower() in text.lower()
    ]


def test_chunk_days_and_cap_are_configurable(spark, odd_dir):
    sql = news_sql.NEWS_SENTIMENT.replace("// 31", "// 7").replace("<= 250", "<= 2")
    assert_same_rows(
        queries.news_sentiment(spark, odd_dir, chunk_days=7, cap=2),
        run_sql(odd_dir, sql),
    )


def test_with_sentiment_drops_weekend_news_and_fills_missing_days_with_zero(spark):
    closes_df = create_small_df(
        spark, [(1, day(4)), (1, day(7))], "series_id bigint, obs_date date"
    )
    ddl = "series_id bigint, obs_date date, sentiment double, n_articles bigint"
    joined_df = news.with_sentiment(
        closes_df,
        create_small_df(spark, [(1, day(4), 0.3, 2), (1, day(5), 0.9, 1)], ddl),
    )
    assert collect_sorted_tuples(joined_df) == [(1, day(4), 0.3, 2), (1, day(7), 0, 0)]


def test_salted_cap_matches_sql_when_cap_exceeds_limit_pushdown_threshold(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(news, "MAX_EARLY_LIMIT", 10)
    assert_same_rows(
        queries.cap_per_chunk(spark, odd_dir), run_sql(odd_dir, news_sql.CAP_PER_CHUNK)
    )
