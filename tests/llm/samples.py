"""Made-up prose for tests."""

from __future__ import annotations

import random


def invented_text(seed: int, n: int) -> str:
    """Made-up prose: ``n`` words of random syllables, a sentence end now and then."""
    chance = random.Random(seed)
    words = ["".join(chance.choice("ba ce di fo gu la me ni".split()) for _ in range(chance.randint(1, 4))) for _ in range(n)]
    return " ".join(w + (". " if chance.random() < 0.1 else "") for w in words)
