"""Synthetic text generators and a reference whitespace tokenizer."""

from __future__ import annotations

import re
from random import Random

_SYLLABLES = (
    "an be con da el for gi ho in jo ka le mo nu or pa ri so te un ve wa".split()
)


def make_random_words(count: int, seed: object) -> list[str]:
    rng = Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def make_random_text(word_count: int, seed: object) -> str:
    return " ".join(make_random_words(word_count, seed))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


PLAIN_TEXT = make_random_text(60, "plain")
LONG_TEXT = "\n".join(
    make_random_text(10, line_number) for line_number in range(20_000)
)
