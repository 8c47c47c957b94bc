"""Small invented documents with nulls, empty and very long texts, ties and repeated rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, row string"


def rows(texts: list[tuple[int | None, str | None]], lang: str | None = "en") -> list[tuple]:
    """Rows of SCHEMA; the last two columns bear names that operators use for their results."""
    return [(i, t, lang, "s", len(t or ""), "mine", "mine") for i, t in texts]


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    stock = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(1, 9))) for _ in range(vocabulary)]
    picked = [stock[int(rng.random() ** 2 * vocabulary)] for _ in range(words)]
    return " ".join(w + rng.choice(["", "", "", "", ".", ","]) for w in picked)
