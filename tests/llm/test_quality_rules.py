"""Test text statistics against brute force and host rejection against hand-computed cases."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count_if, lit, try_parse_url

from slotledger.llm.quality_rules import drop_rejected, fit_prior, evaluate_documents
from slotledger.llm.queries import quality_verdicts, read_documents
from slotledger.operators.frames import create_local_df
from tests.builders import index_by_key
from tests.llm.texts import LONG_TEXT, make_random_words, make_random_text, split_words

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_statistics_match_brute_force(corpus):
    rng = Random(1)
    parts = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "b\n",
        "\n",
        "\t",
        "\x0b",
        "é😀 ",
        " ",
        "#|",
        "\r\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(300)]
    texts += ["x " * 8, "x " * 9, "ab c " * 4 + "a bc " * 4]
    actual = index_by_key(evaluate_documents(corpus(texts)), "doc_id", *COUNT_COLUMNS)
    assert actual == dict(enumerate(map(plain_statistics, texts)))


def test_full_table_matches_brute_force_and_agrees_with_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    texts = index_by_key(read_documents(spark, data_dir), "doc_id", "text")
    evaluated = quality_verdicts(spark, data_dir)
    expected = {doc_id: plain_statistics(text) for doc_id, text in texts.items()}
    assert index_by_key(evaluated, "doc_id", *COUNT_COLUMNS) == expected
    labelled = evaluated.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    matches_label = (col("kept") == (col("quality") == 1)).cast("int")
    assert labelled.filter("NOT base_failed").agg(avg(matches_label)).first()[0] > 0.98


def test_counts_repeated_words_in_very_long_texts(corpus):
    passage = make_random_text(40, "passage")
    texts = [
        "again " * 1_000_000,
        f"{passage} {LONG_TEXT} {passage}",
        f"{LONG_TEXT} x {LONG_TEXT}",
    ]
    actual = index_by_key(
        evaluate_documents(corpus(texts)), "doc_id", "n_words", "n_repeat_words"
    )
    assert actual == {
        0: (1_000_000, 1_000_000),
        1: (200_080, 80),
        2: (400_001, 400_000),
    }


def test_values_exactly_at_threshold_pass(corpus):
    passage = make_random_text(15, "passage")
    failed_rules_by_text = {
        make_random_text(20, 0): [],
        make_random_text(19, 0): ["too_short"],
        f"{passage} {make_random_text(70, 1)} {passage}": [],
        f"{passage} {make_random_text(69, 1)} {passage}": ["repeated_words"],
        make_random_text(20, 2) + "#" * 5: [],
        make_random_text(20, 2) + "#" * 6: ["symbols"],
        make_random_text(30, 3) + "\nagain" * 3: [],
        make_random_text(30, 3) + "\nagain" * 4: ["repeated_lines"],
        make_random_text(30, 4).upper(): ["capitals"],
    }
    evaluated = evaluate_documents(
        corpus(
            [(doc_id, text, None) for doc_id, text in enumerate(failed_rules_by_text)]
        )
    )
    expected = {
        doc_id: (rules, not rules)
        for doc_id, rules in enumerate(failed_rules_by_text.values())
    }
    assert index_by_key(evaluated, "doc_id", "failed_rules", "kept") == expected


def test_host_rejection_requires_high_failure_rate_and_enough_documents(
    corpus, spark_at_scale
):
    host_counts = {"spam": (36, 40), "unlucky": (2, 3), "giant": (50, 500)}
    host_counts |= {f"site{i}": (i % 7, 30) for i in range(30)}
    pages = [
        (
            "short" if i < n_failed else make_random_text(25, (host, i)),
            f"https://{host}.example/{i}",
        )
        for host, (n_failed, n_documents) in host_counts.items()
        for i in range(n_documents)
    ]
    docs = corpus(
        [(doc_id, *page) for doc_id, page in enumerate(pages)], spark_at_scale
    )
    evaluated = evaluate_documents(docs, try_parse_url("source", lit("HOST")))
    hosts = evaluated.groupBy("host", "host_rejected").agg(
        count_if("kept").alias("kept")
    )
    host_results = index_by_key(hosts, "host", "host_rejected", "kept")
    assert host_results.pop("spam.example") == (True, 0)
    assert host_results["unlucky.example"] == (False, 1)
    assert host_results["giant.example"] == (False, 450)
    assert not any(is_rejected for is_rejected, _ in host_results.values())


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    document_counts = rng.integers(1, 60, 8_000)
    failure_counts = rng.binomial(document_counts, rng.beta(2, 8, len(document_counts)))
    rows = zip(document_counts.tolist(), failure_counts.tolist())
    prior = fit_prior(
        create_local_df(spark, rows, "n_documents bigint, n_failed bigint")
    )
    assert (prior.alpha, prior.beta) == pytest.approx((2, 8), rel=0.1)


def test_handles_edge_case_rows(odd):
    actual = Counter(
        evaluate_documents(odd).select("doc_id", "n_words", "kept").collect()
    )
    blank_rows = {(doc_id, 0, False): 1 for doc_id in (1, 2, 3)}
    assert actual == {
        **blank_rows,
        (4, 60, True): 2,
        (5, 200_000, True): 1,
        (None, 2, False): 1,
    }
    assert sorted(drop_rejected(odd).collect()) == sorted(
        odd.filter("doc_id > 3").collect()
    )


def test_texts_with_same_doc_id_are_evaluated_independently(corpus):
    valid_text = " ".join(make_random_words(30, 0))
    filtered = drop_rejected(corpus([(1, valid_text, None), (1, "short", None)]))
    assert index_by_key(filtered, "doc_id", "text") == {1: valid_text}
