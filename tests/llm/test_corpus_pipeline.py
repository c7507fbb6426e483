"""End-to-end pipeline tests and invariants shared by all corpus queries."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from slotledger.cli import main
from slotledger.llm import bpe, queries
from slotledger.llm.fingerprints import compare_texts
from slotledger.llm.quality_rules import compute_text_statistics
from slotledger.llm.sharding import assign_shards
from slotledger.operators.frames import materialize
from tests.builders import index_by_key
from tests.llm.texts import make_random_text

# Synthetic test data: an invalid byte, a lone surrogate and a truncated multibyte character.
INVALID_UTF8_BYTES = b" \xff a\xed\xa0\x80b \xe2\x82"


@pytest.fixture(scope="module")
def no_documents(corpus, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no_documents")
    corpus([]).write.parquet(f"{data_dir}/documents.parquet")
    corpus([]).selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def damaged_documents(corpus, tmp_path_factory) -> str:
    invalid_suffix = lit(INVALID_UTF8_BYTES).cast("string")
    docs = corpus([make_random_text(60, i) for i in range(3)]).withColumn(
        "text", concat("text", invalid_suffix)
    )
    data_dir = tmp_path_factory.mktemp("damaged_documents")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality", "0 AS toxic")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, corpus):
    shared_text = make_random_text(60, "passage")
    unique_text = make_random_text(30, "own")
    texts = [
        f"{make_random_text(30, 0)}\n{shared_text}",
        "too short",
        f"{make_random_text(30, 0)}\n{shared_text}",
        f"{shared_text}\n{unique_text}",
        make_random_text(200, 4),
        make_random_text(200, 4) + " more",
    ]
    docs, results = corpus(texts), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, ""))
    ids = {
        name: sorted(row.doc_id for row in df.collect()) for name, df in results.items()
    }
    assert ids["quality_rules"] == [0, 2, 3, 4, 5]
    assert ids["line_dedup"] == [0, 3, 4, 5]
    assert ids["near_duplicates"] == [0, 3, 4]
    assert set(Counter(ids["source_mix"]).values()) == {1, 2}
    assert index_by_key(results["line_dedup"], "doc_id", "text", "n_chars")[3] == (
        unique_text,
        len(unique_text),
    )
    decoded = bpe.decode(results.pop("bpe_encoding"), queries.read_vocabulary())
    mixed = results["source_mix"].select("doc_id", "text")
    assert sorted(decoded.collect()) == sorted(mixed.collect())
    assert all(df.dtypes == corpus([]).dtypes for df in results.values())


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.apply_quality_rules, {4, 5}),
        (corpus_pipeline.remove_repeated_lines, {1, 2, 3, 4, 5, None}),
        (corpus_pipeline.remove_near_duplicates, {1, 2, 3, 4, 5, None}),
        (corpus_pipeline.mix_sources, {1, 4, 5, None}),
    ],
)
def test_stages_leave_retained_edge_case_rows_unchanged(spark, odd, stage, ids):
    result = stage(spark, odd, "")
    assert result.dtypes == odd.dtypes
    assert set(result.collect()) == {row for row in odd.collect() if row.doc_id in ids}


def test_encode_tokens_handles_edge_case_rows(spark, odd):
    tokens = corpus_pipeline.encode_tokens(spark, odd, "").selectExpr(
        "doc_id", "n_tokens > 0"
    )
    expected = Counter((row.doc_id, bool(row.text)) for row in odd.collect())
    assert Counter(tokens.collect()) == expected


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, no_documents, query):
    assert query(spark, no_documents).collect() == []


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_invalid_utf8_does_not_drop_documents(spark, damaged_documents, query):
    assert {row.doc_id for row in query(spark, damaged_documents).collect()} == {
        0,
        1,
        2,
    }


def test_invalid_utf8_is_read_as_replacement_characters(spark, damaged_documents):
    docs = queries.read_documents(spark, damaged_documents).where("doc_id = 0")
    expected_text = make_random_text(60, 0) + INVALID_UTF8_BYTES.decode(
        errors="replace"
    )
    assert (
        bpe.round_trip(docs, queries.read_vocabulary()).first().decoded == expected_text
    )
    comparison = compare_texts(
        docs.withColumn("mended", lit(expected_text)), ["mended"]
    ).first()
    assert comparison.fingerprint == comparison.mended_fingerprint


def test_scans_run_without_python_udfs_or_shuffles(spark, sample_data, capsys):
    source = str(sample_data / "sf0.001")
    docs = queries.read_documents(spark, source)
    for query in (queries.secret_findings, queries.license_findings):
        query(spark, source).explain()
    compute_text_statistics(docs).explain()
    assign_shards(docs).rows.explain()
    assert not re.search(r"Python|Arrow|Pandas|\bExchange", capsys.readouterr().out)


def test_queries_run_from_the_command_line(spark, no_documents, tmp_path):
    output_path = str(tmp_path / "licenses")
    main(
        ["license_findings", "--source", no_documents, "--save", output_path],
        queries.QUERIES,
    )
    assert spark.read.parquet(output_path).columns == [
        "doc_id",
        "sentence_ids",
        "licenses",
        "terms",
    ]
