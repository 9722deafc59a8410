"""Small document tables that the tests build. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np

SYLLABLES = "ka lo mi ren tu sha ve dor ni pel as qui ör né".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(draw: np.random.Generator, count: int) -> list[str]:
    return ["".join(draw.choice(SYLLABLES, draw.integers(1, 4))) for _ in range(count)]


def documents(seed: int = 1, count: int = 60) -> list[tuple]:
    """Documents with copies, near copies, shared passages, blanks, NULLs and one long text."""
    draw = np.random.default_rng(seed)
    passage = words(draw, 70)
    texts: list[str | None] = []
    for k in range(count):
        own = words(draw, int(draw.integers(1, 160)))
        if k % 5 == 1:
            own = own[:20] + passage[k % 7 :] + own[20:]
        if k % 7 == 3 and texts[-1]:
            own = texts[-1].split(" ")
            if k % 2:
                own[len(own) // 2] = "changed"
        texts.append(" ".join(own))
    texts += [None, "", " \n\t ", "one", "one", " ".join(words(draw, 6000)), "tab\tand\nline  double"]
    return [(k, t, "xx", f"s{k % 4}" if k % 11 else None, 0) for k, t in enumerate(texts)]
