"""Test that corpus queries match their reference SQL definitions, where available."""

from __future__ import annotations

import pytest

from slotledger.definitions import build_definition_sql, has_definition
from slotledger.llm.queries import QUERIES
from tests.comparison import assert_matches_sql
from tests.llm.texts import make_random_text


@pytest.fixture(scope="module")
def awkward_documents(corpus, tmp_path_factory) -> str:
    shared_lines = "\n".join(make_random_text(4, i) for i in range(3))
    spam_texts = [
        None,
        "",
        " \n\t",
        "One",
        "oNE",
        "É two",
        "é two",
        "again " * 40,
        make_random_text(30, 0).upper(),
    ]
    clean_texts = [
        f"{make_random_text(30, 1)}\n{shared_lines}",
        f"{shared_lines}\r\n\n{make_random_text(30, 2)}",
        make_random_text(29, 3),
        make_random_text(32, 3),
    ]
    texts = [
        *[(text, "spam") for text in [*spam_texts, make_random_text(30, 4)]],
        *[(text, "a") for text in clean_texts],
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*texts, (make_random_text(36, 3), None)])
    ]
    data_dir = tmp_path_factory.mktemp("awkward_documents")
    corpus(rows).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [query for query in QUERIES if has_definition(query.__name__)]
)
def test_query_matches_sql_definition(spark, sample_data, awkward_documents, query):
    for source in (str(sample_data / "sf0.01"), awkward_documents):
        assert_matches_sql(
            query(spark, source), build_definition_sql(query.__name__), source
        )
