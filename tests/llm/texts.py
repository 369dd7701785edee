"""Small corpora that the tests of the text jobs build; all texts are made up."""

from __future__ import annotations

import os
import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, part int, start string, is_toxic string, _hash string, _fingerprint string, slot string, copy string"


def vocabulary(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def sentences(seed: int, words: int, alphabet: int = 400) -> str:
    rng = random.Random(seed)
    pool = ["".join(rng.choice("abdegiklmnoprstuvé") for _ in range(rng.randint(2, 9))) for _ in range(alphabet)]
    return " ".join(rng.choice(pool) + rng.choice(["", "", "", ".", ",", "\n"]) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long and repeated texts, odd white space and strings that tokenizers treat specially."""
    return [None, "", " ", "\n\n", "a", "one two\t three   four\x1c", "x <|endoftext|> y </s> <s>", "née 數據 \U0001f600 12,5",
            "z" * 9000, "a b " * 4000, sentences(1, 6000), sentences(2, 50), sentences(2, 50), " " * 3000 + "end", "it's  ok   ,now ▁ x▁y z"]


def frame(spark, rows: list[tuple]):
    """Documents from ``(doc_id, text)`` or ``(doc_id, text, source)``, with further columns whose names the jobs use themselves."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", 7, "own", 3, *["own"] * 6) for r in rows]
    return spark.createDataFrame(full, SCHEMA)
