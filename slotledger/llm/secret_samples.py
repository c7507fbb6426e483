"""Synthetic training data for the secret scanner, for teams without labelled samples.

Real secrets must not be stored, which makes them unsuitable for training. Positive samples come
from hash digests, which are as random as keys. Negative samples are identifiers built by joining
corpus words and common programming terms in several naming styles.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    base64,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    left,
    lit,
    pmod,
    regexp_replace,
    right,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    xxhash64,
)

from slotledger.functions.chance import uniform
from slotledger.llm.expressions import extract_matches, text_or_empty

# Words commonly used in identifiers, regardless of the corpus language.
CODE_WORDS = """
abstract access account action adapter add address allow api application array async attribute
authentication backup base batch block body browser buffer builder button byte cache callback
change channel check child class client close code column command component configuration
connection container content context controller convert copy count create current customer data
database default delete dependency description device directory display document download element
email enable encoding engine environment error event exception execute export factory field file
filter find first format function generate get global group handler header height helper history
host http image import index information initialize input insert instance interface internal
invalid item java job json key keyboard label layout length library limit link list listener load
local lock logger manager map maximum memory message method minimum model module name network next
node notification null number object offset open option order output package page parameter parse
password path payload policy position process product project property provider proxy public query
queue read record remove render report repository request resource response result return role row
schema script search security select server service session set settings size socket source split
start state status storage stream string style support sync system table target task template test
text thread timeout token transaction type unknown update upload url user util validate value
version view widget width window with worker wrapper write
""".split()

_PHRASE_PATTERN = "(?<![A-Za-z0-9])[a-z]{2,20}(?: [a-z]{2,20}){2}(?![A-Za-z0-9])"


def generate_labelled_samples(docs: DataFrame, max_documents: int = 5_000) -> DataFrame:
    """Generate identifiers and random strings (``sample``, ``is_random``) per sampled document.

    Args:
        max_documents: approximate number of documents to sample by id. Each supplies one phrase.
    """
    fraction = max_documents / max(docs.count(), 1)
    seed = xxhash64("doc_id", text_or_empty())
    phrases = (
        docs.filter(uniform("doc_id") <= fraction)
        .select(
            seed.alias("seed"),
            extract_matches(text_or_empty(), _PHRASE_PATTERN).alias("phrases"),
        )
        .select("seed", _seeded_choice(col("phrases"), col("seed")).alias("phrase"))
    )
    code_words = split(lit(" ".join(CODE_WORDS)), " ")
    code_phrase = array(
        *[_seeded_choice(code_words, xxhash64("seed", lit(i))) for i in range(3)]
    )
    both_phrases = array_compact(array(split("phrase", " "), code_phrase))
    phrase_words = phrases.select("seed", explode(both_phrases).alias("words"))
    samples = [
        struct(sample.alias("sample"), lit(is_random).alias("is_random"))
        for is_random, generate in (
            (False, _generate_identifiers),
            (True, _generate_random_strings),
        )
        for sample in generate(col("words"), xxhash64("seed", "words"))
    ]
    return phrase_words.select(inline(array(*samples)))


def _generate_identifiers(words: Column, seed: Column) -> list[Column]:
    capitalised = transform(
        words,
        lambda word: concat(_ascii_upper(left(word, lit(1))), substr(word, lit(2))),
    )
    digits = pmod(seed, 10**12).cast("string")
    return [
        concat_ws("", words),
        concat_ws("", words[0], F.slice(capitalised, 2, 2)),
        concat_ws(
            "", capitalised[0], right(digits, lit(2)), F.slice(capitalised, 2, 2)
        ),
        concat_ws("_", words),
        _ascii_upper(concat_ws("_", words)),
        concat_ws("/", words, right(digits, lit(4))),
        concat_ws("-", regexp_replace(digits, "(....)(?=.)", "$1-"), words),
        concat_ws("-", capitalised),
    ]


def _generate_random_strings(words: Column, seed: Column) -> list[Column]:
    hex_digest = sha2(concat_ws(" ", seed.cast("string"), words), 384)
    base64_digest = base64(unhex(hex_digest))
    alphanumeric = translate(base64_digest, "+/", "")
    return [
        left(hex_digest, lit(32)),
        _ascii_upper(right(hex_digest, lit(16))),
        left(base64_digest, lit(32)),
        translate(right(base64_digest, lit(32)), "+/", "-_"),
        regexp_replace(alphanumeric, "[a-z]", ""),
        regexp_replace(alphanumeric, "[A-Z]", ""),
    ]


def _seeded_choice(choices: Column, seed: Column) -> Column:
    return get(choices, pmod(seed, greatest(size(choices), lit(1))).cast("int"))


def _ascii_upper(ascii_text: Column) -> Column:
    return translate(ascii_text, string.ascii_lowercase, string.ascii_uppercase)
