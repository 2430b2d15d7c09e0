"""Synthetic text generators and reference normalization for tests."""

from __future__ import annotations

import random
import unicodedata

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vo", "ned", "pi", "ër", "ul", "zo"]


def generate_text(seed, n_words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed, n_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


def normalize_words(text: str) -> list[tuple[str, int, int]]:
    """Tokenize without regexes into (word, start, end) tuples, normalized as in line dedup."""
    words, start = [], 0
    for end, character in enumerate(text + " "):
        if character.isspace() or character in "、。，；：！？":
            if word := text[start:end].rstrip(".,;:!?"):
                normalized = unicodedata.normalize("NFKC", word).casefold()
                words.append((normalized, start, start + len(word)))
            start = end + 1
    return words


def normalize_line(line: str) -> str:
    has_no_alnum = not any(map(str.isalnum, line))
    return (
        "" if has_no_alnum else " ".join(word for word, _, _ in normalize_words(line))
    )
