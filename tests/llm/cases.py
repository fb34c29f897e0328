"""Made-up texts for the tests of the corpus operators."""

import random

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "zo", "la", "ne") for b in ("l", "st", "r", "nd", "m", "", "ck", "x")]


def prose(seed: int, words: int) -> str:
    """Words at random, with some line breaks and full stops."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "", ".", ",", ".\n"]) for _ in range(words))


def edited(text: str, seed: int, changes: int) -> str:
    """The text with some of its words replaced."""
    rng = random.Random(seed)
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


# Odd texts: null, empty, blank, short, not ASCII, with control characters.
ODD = [None, "", "   \n\t ", "word", "Ünïcödé ß 文字 🙂", "a\x00b\x1fc", "x" * 5000, "na na " * 400, "\n\n\n", "é" * 450]
