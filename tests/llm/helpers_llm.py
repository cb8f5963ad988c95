"""Small tables for the tests of text operations. All texts are made up for the tests."""

from __future__ import annotations

import random

from gridwx.llm.tokens import tokenizer_file


def table(spark, rows, schema="doc_id long, text string, lang string, source string, n_chars long"):
    width = schema.count(",") + 1
    return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], schema)


def prose(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    """``n`` made-up words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def plain_ids(text: str | None) -> list[int]:
    """Token ids by a plain call of the tokenizers library."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids


#: Rows that every operation has to take: nulls, empty texts, odd white space, repeats and non-ASCII text.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "one", "Ünï cödé 語 　 x", "a\tb\r\nc", "<|endoftext|>", "a<|endoftext|>b  <|endoftext|> c", "x" * 5000, "...", "\x00 \x01"]
