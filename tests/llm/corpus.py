"""Helpers for building small synthetic corpora."""

import random
import re
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from flatledger.llm.queries import END_ID, WORD_TOKENIZER
from flatledger.llm.tokens import tokenizer_file

SYLLABLES = "th an er ou ble in re ti é ü ña sch".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "  two  spaces\tand\x0bother\x0cblanks\r\n\r\n",
    "no break and\x1cseparators\x85here\x00",
    "İstanbul ΟΔΟΣ é ́x ﬁ 😀 漢字かな it's I'LL 12345",
    "a<|endoftext|>b <s> </s> <0x41>",
    "x" * 3000,
]


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


@cache
def bare_words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def documents(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def reference_token_ids(
    texts: list[str | None], name: str = WORD_TOKENIZER
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append `END_ID`."""
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for text in texts
    ]
