"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = (
    "an ber ca do en fi ga her in ka lo mer na on per ra sel ter un ver".split()
)
_COMMON_WORDS = "the of and to in a is that for it".split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the operators' definition of a word."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, words: int = 120) -> str:
    """Generate synthetic prose with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    while words > 0:
        length = min(words, rng.randint(6, 14))
        sampled_words = [
            rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else _random_word(rng)
            for _ in range(length)
        ]
        sentences.append(
            " ".join(sampled_words).capitalize() + "." + rng.choice("  \n")
        )
        words -= length
    return "".join(sentences).strip()


def generate_junk_text(seed: int, words: int = 120) -> str:
    """Generate deliberately corrupted prose: a pipe-delimited menu, all-caps text or symbol-heavy text."""
    clean_words = split_words(prose(seed, words))
    return [
        " | ".join(clean_words),
        "!! ".join(clean_words).upper(),
        "### $$$ ".join(clean_words),
    ][seed % 3]


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(*texts: str | None) -> list[tuple]:
    """Build one ``SCHEMA`` row per text, with sequential IDs starting at 0."""
    return [row(doc_id, text) for doc_id, text in enumerate(texts)]


def row(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    """Build a single row matching ``SCHEMA``."""
    return doc_id, text, lang, source, text and len(text) or None


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, duplicates and ID conflicts."""
    shared_text = prose(900, 80)
    return [
        row(-5, shared_text),
        row(1, None, None, None),
        row(2, ""),
        row(3, " \t\r\n\v\f "),
        row(4, prose(901)),
        row(4, prose(901)),
        row(5, prose(902)),
        row(5, f"{prose(903, 30)}\n{shared_text}", source="books"),
        row(None, shared_text),
        row(None, None, None, None),
        row(6, f"{prose(904, 30_000)}\n{shared_text}", None, "books"),
        row(7, "x" * 50_000),
        row(8, "word " * 5_000),
        row(9, "\n" * 3_000),
        row(
            10,
            "Ünï\N{NO-BREAK SPACE}ço\N{COMBINING ACUTE ACCENT}de 漢字 😀\x00 <|endoftext|> İI\r\nend",
            "zz",
        ),
        row(2**62, shared_text),
    ]


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
