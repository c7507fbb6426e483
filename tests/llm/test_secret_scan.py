"""Test known secret formats against reference regexes and the randomness model on held-out tokens.

All keys and passwords in this file are fake test values.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, size

from slotledger.llm.queries import read_documents, secret_findings
from slotledger.llm.secret_samples import generate_labelled_samples
from slotledger.llm.secret_scan import (
    TRANSITIONS_PER_CHUNK,
    find_secrets,
    fit_randomness_model,
)
from slotledger.operators.frames import create_local_df
from tests.builders import index_by_key

# Secret kind -> (regex, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
SAMPLE_SCHEMA = "sample string, is_random boolean"


def plain_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_data):
    return fit_randomness_model(
        generate_labelled_samples(read_documents(spark, str(sample_data / "sf0.01")))
    )


def test_known_formats_match_reference_regexes(spark, corpus):
    rng = Random(0)
    parts = [
        "Password",
        "token",
        "API_KEY",
        "apikey",
        "ſecret",
        "secret",
        *"=:= \"'\n😀é",
        "AKIA",
    ]
    parts += ["0123456", "7", "ABCDEF12345", "deadbeef" * 2, "abcdef012345678"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(50))) for _ in range(1_000)]
    texts += ["token=secret: abcdefghij", "😀 ".join(["f" * 32] * 20_000)]
    untrained_model = fit_randomness_model(create_local_df(spark, [], SAMPLE_SCHEMA))
    actual = index_by_key(
        find_secrets(corpus(texts), untrained_model), "doc_id", "secrets"
    )
    assert actual == dict(enumerate(map(plain_spans, texts)))


def test_full_table_detects_known_formats_without_flagging_ordinary_words(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.01")
    texts = index_by_key(read_documents(spark, data_dir), "doc_id", "text")
    for row in secret_findings(spark, data_dir).collect():
        spans = plain_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, *_ in spans)
        assert [row.n_assign, row.n_access, row.n_hex] == [
            kind_counts[kind] for kind in SECRET_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == formatted_spans
        )
        assert row.n_random <= len(spans)


def test_model_distinguishes_held_out_keys_from_identifiers(corpus, model):
    def compute_detection_rate(tokens: list[str]) -> float:
        findings = find_secrets(corpus([f"see {token}." for token in tokens]), model)
        return findings.filter(array_contains("secrets.kind", "random")).count() / len(
            tokens
        )

    rng = Random(0)
    alphabets = (string.ascii_letters, string.ascii_uppercase, string.ascii_lowercase)
    keys = [
        "".join(rng.choices(alphabet + string.digits, k=32))
        for alphabet in alphabets * 100
    ]
    identifiers = [
        name
        for name in {*dir(F), *dir(pytest), *dir(type(corpus([])))}
        if len(name) >= 16
    ]
    assert compute_detection_rate(keys) > 0.95
    assert len(identifiers) > 50 and compute_detection_rate(identifiers) < 0.03


def test_score_is_sum_of_transition_log_ratios(spark, corpus):
    rows = [
        ("xq" * 200, True),
        ("ab" * 200, False),
        (None, True),
        ("zz", None),
        ("é é", False),
    ]
    fitted_model = fit_randomness_model(create_local_df(spark, rows, SAMPLE_SCHEMA))
    ratios = fitted_model.log_ratios
    assert ratios["xq"] > 2 and ratios["ab"] < -2 and ratios["zz"] == 0
    score = corpus(["xqxab"]).select(fitted_model.log_ratio(col("text"))).first()[0]
    assert score == pytest.approx(
        ratios["xq"] + ratios["qx"] + ratios["xa"] + ratios["ab"]
    )
    actual = (
        find_secrets(corpus([f"é {'xq' * 8} {'ab' * 8}"]), fitted_model).first().secrets
    )
    assert actual == [("random", 2, 18)]


def test_each_transition_is_scored_once_across_chunk_boundaries(corpus, model):
    rng = Random(0)
    lengths = [
        0,
        1,
        2,
        *range(TRANSITIONS_PER_CHUNK - 1, TRANSITIONS_PER_CHUNK + 3),
        400 * TRANSITIONS_PER_CHUNK + 1,
    ]
    tokens = [
        "".join(rng.choices(string.ascii_letters, k=length)) for length in lengths
    ]
    scores = corpus(tokens).withColumn("score", model.log_ratio(col("text")))
    expected = [
        sum(model.log_ratios[a + b] for a, b in pairwise(token)) for token in tokens
    ]
    assert index_by_key(scores, "doc_id", "score") == pytest.approx(
        dict(enumerate(expected)), abs=1e-5
    )


def test_handles_edge_case_rows(odd):
    findings = find_secrets(odd, fit_randomness_model(generate_labelled_samples(odd)))
    counts = Counter(findings.select("doc_id", size("secrets")).collect())
    assert counts == Counter((row.doc_id, 0) for row in odd.collect())
