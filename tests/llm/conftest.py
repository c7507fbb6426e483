"""Small synthetic corpora for the operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from slotledger.operators.frames import create_local_df
from tests.llm.texts import LONG_TEXT, PLAIN_TEXT

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that the operators use for their own intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    *(
        "words",
        "lines",
        "host",
        "kept",
        "size",
        "draw",
        "copies",
        "hash",
        "slot",
        "row",
        "label",
    ),
    *(
        "text_hash",
        "digest",
        "score",
        "grade",
        "secrets",
        "terms",
        "_salt",
        "_decision",
    ),
)


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a document DataFrame factory taking texts (IDs from 0) or (id, text, source) tuples."""

    def make_corpus(texts, session=spark):
        rows = [
            row if isinstance(row, tuple) else (i, row, "a")
            for i, row in enumerate(texts)
        ]
        records = [
            (doc_id, text, "en", source, text and len(text) or None)
            for doc_id, text, source in rows
        ]
        return create_local_df(session, records, SCHEMA)

    return make_corpus


@pytest.fixture(scope="session")
def odd(corpus):
    """Return edge cases: null, blank and long texts, a duplicate, a null ID, colliding columns."""
    rows = [
        (1, None, None),
        (2, "", "a"),
        (3, " \t\r\n", "a"),
        (4, PLAIN_TEXT, "b"),
        (4, PLAIN_TEXT, "b"),
        (5, LONG_TEXT, None),
        (None, "no id", "b"),
    ]
    return corpus(rows).withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("mine")))
