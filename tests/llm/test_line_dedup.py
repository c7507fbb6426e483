"""Test line deduplication against a brute-force search over all runs of consecutive lines."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from slotledger.llm.line_dedup import RunThresholds, dedup_lines, winnow
from slotledger.llm.queries import deduplicated_lines, read_documents
from tests.builders import index_by_key
from tests.llm.texts import make_random_text, split_words


def reference_line_dedup(
    texts: dict, thresholds: RunThresholds = RunThresholds()
) -> dict:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        line_numbers = [i for i, line in enumerate(lines) if split_words(line)]
        stripped_lines = [lines[i].strip(" \t\r\v\f") for i in line_numbers]
        word_counts = [len(split_words(line)) for line in stripped_lines]
        for start, end in combinations(range(len(line_numbers) + 1), 2):
            n_words = sum(word_counts[start:end])
            if n_words >= (
                thresholds.min_words
                if end - start >= thresholds.min_lines
                else thresholds.passage_words
            ):
                if tuple(stripped_lines[start:end]) in seen:
                    removed.update(
                        range(line_numbers[start], [*line_numbers, len(lines)][end])
                    )
                seen.add(tuple(stripped_lines[start:end]))
        remaining_lines = [line for i, line in enumerate(lines) if i not in removed]
        result[doc_id] = ("\n".join(remaining_lines), len(removed))
    return result


@pytest.mark.parametrize(
    "run", [RunThresholds(), RunThresholds(5, 1, 70), RunThresholds(1, 1, 1)]
)
def test_dedup_matches_brute_force(corpus, spark_at_scale, run):
    rng = Random(0)
    line_pool = [
        make_random_text(n_words, i)
        for i, n_words in enumerate([1, 1, 2, 4, 5, 20, 29, 30, 50])
    ]
    line_pool += ["", " ", f" {line_pool[3]}\r"]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(14))) for _ in range(200)]
    deduplicated = dedup_lines(corpus(texts, spark_at_scale), run)
    expected = reference_line_dedup(dict(enumerate(texts)), run)
    assert index_by_key(deduplicated, "doc_id", "text", "n_lines_removed") == expected


def test_full_table_matches_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    expected = reference_line_dedup(
        index_by_key(read_documents(spark, data_dir), "doc_id", "text")
    )
    deduplicated = deduplicated_lines(spark, data_dir)
    assert index_by_key(deduplicated, "doc_id", "text", "n_lines_removed") == expected


def test_removes_duplicate_runs_and_keeps_isolated_short_lines(corpus):
    a, b, c, d = (make_random_text(4, seed) for seed in "abcd")
    passage = make_random_text(50, "passage")
    expected = {
        f"{b}\nelsewhere\n{c}": f"{b}\nelsewhere\n{c}",
        f"{a}\n{b}\n{c}\n{d}\n{passage}": f"{a}\n{b}\n{c}\n{d}\n{passage}",
        f"one\n{a}\n{b}\n\n{c}\n{d}\ntwo": "one\ntwo",
        f"{a}\n{b}\nthree": f"{a}\n{b}\nthree",
        f"four\n{passage}\nfive": "four\nfive",
        "\n".join([d] * 100): d,
        passage: "",
    }
    actual = index_by_key(dedup_lines(corpus(list(expected))), "doc_id", "text")
    assert actual == dict(enumerate(expected.values()))


def test_winnowing_has_expected_fingerprint_density():
    rng = Random(0)
    hashes = [rng.getrandbits(63) for _ in range(5_000)]
    positions = {
        window["pick"]
        for window in winnow(hashes, [1] * len(hashes), RunThresholds(9, 1, 50))
    }
    assert len(positions) == pytest.approx(len(hashes) * 2 / (9 + 1), rel=0.1)


def test_handles_edge_case_rows(odd):
    copies = odd.withColumn("doc_id", col("doc_id") + 10).filter("doc_id > 13")
    deduplicated = dedup_lines(
        odd.union(copies).withColumn("n_lines_removed", lit("mine"))
    )
    assert deduplicated.columns == [*odd.columns, "n_lines_removed"]
    unchanged = deduplicated.filter("n_lines_removed = 0").select(odd.columns)
    assert Counter(unchanged.collect()) == Counter(odd.collect())
    modified = deduplicated.filter("n_lines_removed > 0").select(
        "doc_id", "text", "n_lines_removed"
    )
    assert Counter(modified.collect()) == {(14, "", 1): 2, (15, "", 20_000): 1}
