import math
import random
import re
from collections import Counter

import pytest

from shockframe.llm.quality_rules import LikelihoodRatio, QualityRules
from shockframe.llm.queries import quality_rule_verdicts, read_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_no_python_udfs,
    create_documents_df,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import get_sample_dir, collect_sorted_tuples

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
NEUTRAL_RULES = QualityRules(LikelihoodRatio([0]))


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "b",
        "A",
        "#$",
        "é🙂",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\u00a0",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 400)))) for n in range(200)
    ] + EDGE_CASE_DOCUMENTS
    phrase = " ".join(f"w{n}" for n in range(25))
    rows += [
        (300, f"{phrase} {phrase} {phrase.upper()} {phrase.replace('w', 'x')}"),
        (301, "a a a a"),
        (302, "a b a b a"),
    ]
    verdicts_df = NEUTRAL_RULES.judge(
        create_documents_df(spark, rows, "n_words", "kept", "a.b")
    )
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert collect_sorted_tuples(
        verdicts_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    ) == sort_rows(expected)
    assert verdicts_df.where(
        "kept = base_failed OR doc_id = 300 AND NOT kept"
    ).isEmpty()
    assert_no_python_udfs(verdicts_df)


def test_likelihood_ratio_matches_smoothed_multinomial_reference(spark, either_scale):
    texts = ["a b, c a b", "b c d", "x!! y!! x!!", "a x", None]

    def extract_ngrams(text: str | None) -> list:
        tokens = re.findall(r"\w+|[^\w\s]+", text or "")
        return [*tokens, *zip(tokens, tokens[1:])]

    trusted_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts[:2], texts)
    )
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    log_ratios = [
        [
            math.log(
                (trusted_counts[ngram] + 1) / (raw_counts[ngram] * trusted_fraction + 1)
            )
            for ngram in extract_ngrams(text)
        ]
        for text in texts
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)), "trusted")
    model = LikelihoodRatio.fit(
        docs_df,
        create_documents_df(spark, [(0, ""), (1, ""), (1, ""), (None, ""), (9, "")]),
    )
    actual = [
        row.log_ratio
        for row in QualityRules(model).judge(docs_df).orderBy("doc_id").collect()
    ]
    assert actual == pytest.approx(
        [sum(doc_ratios) / max(len(doc_ratios), 1) for doc_ratios in log_ratios],
        abs=1e-4,
    )


def test_drops_noisy_documents_and_keeps_all_clean_documents(spark):
    clean_rows = [(n, generate_text(n, 80)) for n in range(100)] + [
        (None, generate_text(200, 80)),
        (0, generate_text(0, 80)),
    ]
    # These documents deliberately contain excessive symbols.
    noisy_rows = [
        (n, generate_text(n, 80).replace(" ", "$$$ ")) for n in range(100, 110)
    ]
    for rows in (clean_rows, clean_rows + noisy_rows):
        docs_df = create_documents_df(spark, rows, "kept")
        accepted_df = QualityRules(
            LikelihoodRatio.fit(docs_df, docs_df.where("doc_id < 40"))
        ).keep_accepted(docs_df)
        assert collect_sorted_tuples(accepted_df) == sort_rows(
            [(*row, "extra") for row in clean_rows]
        )


def test_empty_input_gives_neutral_likelihood_ratio(spark):
    docs_df = create_documents_df(spark, [(1, generate_text(1, 60))])
    empty_df = create_documents_df(spark, [])
    assert not any(
        LikelihoodRatio.fit(docs_df, empty_df).log_ratios
        + LikelihoodRatio.fit(empty_df, docs_df).log_ratios
    )
    assert NEUTRAL_RULES.judge(empty_df).count() == 0


def test_sample_verdicts_match_labels(spark):
    sample_dir = get_sample_dir("sf0.01")
    verdicts_df = quality_rule_verdicts(spark, sample_dir).where("NOT base_failed")
    outcomes_df = (
        verdicts_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
        .select("quality", "kept")
        .distinct()
    )
    assert collect_sorted_tuples(outcomes_df) == [(0, False), (1, True)]
