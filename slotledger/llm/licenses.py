"""License detection by sentence matching.

Each text is split into sentences. Those containing a legal keyword are normalized and matched
against known license sentence patterns. The resulting sequence of sentence IDs is then matched
against ordered rules. Each rule consumes the IDs it matches, so a BSD-3-Clause license is not
also reported as BSD-2-Clause. The scan uses only built-in Spark functions and needs no shuffle.

Based on German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification
of Source Code Files", ASE 2010.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
)

from slotledger.llm.expressions import doc_id, let, text_or_empty
from slotledger.llm.license_rules import (
    KEYWORD_PATTERN,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    SPELLING_REPLACEMENTS,
    LICENSE_CATEGORIES,
    LicenseRule,
)

UNKNOWN = "unknown"

# Don't split on a single newline, since notices are line-wrapped, or on the period in "v. 2.0".
_SENTENCE_END_PATTERN = r"(?<!\b[vV])[.!?]\s|\n\W*?\n"


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
) -> DataFrame:
    """Detect licenses in the full text of every row, including duplicates and rows with null IDs.

    Returns ``doc_id``, the ordered ``sentence_ids``, the ordered distinct ``licenses``, and their
    most restrictive category as ``terms``. Unrecognized licensing sentences get the ID
    ``unknown``. ``terms`` is ``unknown`` if the sentences match no rule, and ``none`` if there are
    no license sentences, including for null or empty text. Other columns are ignored.

    Args:
        patterns: mapping from sentence ID to a regex over normalized text.
        rules: license rules, most specific first.
    """
    text = text_or_empty()
    legal_sentences = F.filter(
        split(text, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(KEYWORD_PATTERN),
    )
    ids_per_sentence = transform(
        legal_sentences,
        lambda sentence: let(
            normalise(sentence),
            lambda normalized: _match_sentence_ids(normalized, patterns),
        ),
    )
    sentence_ids = when(
        text.rlike(KEYWORD_PATTERN), flatten(ids_per_sentence)
    ).otherwise(array())
    has_sentences = size("sentence_ids") > 0
    licenses = when(
        has_sentences, _apply_license_rules(rules, col("sentence_ids"))
    ).otherwise(array())
    return (
        docs.select(doc_id(), sentence_ids.alias("sentence_ids"))
        .withColumn("licenses", licenses)
        .withColumn(
            "terms",
            coalesce(
                *[
                    when(_has_license(rules, category), category)
                    for category in LICENSE_CATEGORIES
                ],
                when(has_sentences, UNKNOWN).otherwise("none"),
            ),
        )
    )


def normalise(sentence: Column) -> Column:
    """Lowercase a sentence, strip punctuation and comment markers, and standardize spelling."""
    lowercased = translate(sentence, string.ascii_uppercase, string.ascii_lowercase)
    cleaned = trim(regexp_replace(lowercased, "[^a-z0-9]+", " "))
    return reduce(
        lambda text, replacement: regexp_replace(text, *replacement),
        SPELLING_REPLACEMENTS.items(),
        cleaned,
    )


def _match_sentence_ids(normalized: Column, patterns: Mapping[str, str]) -> Column:
    """Return matching sentence IDs by position. Lines not split by a period can yield several."""
    matches = [
        struct(
            regexp_instr(normalized, lit(rf"\b(?:{pattern})\b")).alias("at"),
            lit(name).alias("id"),
        )
        for name, pattern in patterns.items()
    ]
    matched_ids = sort_array(F.filter(array(*matches), lambda match: match["at"] > 0))[
        "id"
    ]
    mentions_license = normalized.rlike(
        r"\blicensed? (?:under|agreement|terms|identifier)\b"
    )
    fallback_ids = when(mentions_license, lit([UNKNOWN])).otherwise(array())
    return let(
        matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(fallback_ids)
    )


def _apply_license_rules(rules: Sequence[LicenseRule], sentence_ids: Column) -> Column:
    """Replace each rule's matches with its license name, then extract the distinct licenses."""
    sequence = concat(array_join(array_remove(sentence_ids, UNKNOWN), " "), lit(" "))
    for rule in rules:
        sequence = regexp_replace(sequence, rule.pattern, f"<{rule.license}> ")
    return array_distinct(regexp_extract_all(sequence, lit("<([^>]+)>"), 1))


def _has_license(rules: Sequence[LicenseRule], category: str) -> Column:
    license_names = [rule.license for rule in rules if rule.terms == category]
    return exists("licenses", lambda name: name.isin(license_names))
