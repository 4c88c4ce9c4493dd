"""Invented prose for tests."""

import random


def prose(seed: int, n: int, stock: str = "river stone maple cloud ember quiet north field lantern harbor") -> str:
    rng = random.Random(seed)
    words = [a + b for a in stock.split() for b in ("", "s", "ing", "ward")]
    return " ".join(rng.choice(words) + ("\n" if rng.random() < 0.05 else "") for _ in range(n))
