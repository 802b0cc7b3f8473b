"""Small synthetic corpora for tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing ly".split(),
    "de": "sch ung ein ich keit ver ü ö ä tz pf ge lich".split(),
    "fr": "eau que é è ç ment oi eux aux ier elle ou".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words, varied enough to avoid accidental long repeats."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def to_cyrillic(text: str) -> str:
    """Replace the letters a-z with Cyrillic letters."""
    return text.translate({ord("a") + i: 0x430 + i for i in range(26)})


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls, blanks, multibyte and long text, and duplicate IDs and rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, "Ünï cödé \x1c 漢字 😀 \x00 İ"),
        (905, generate_text(905, 60_000)),
        (906, generate_text(906, 50)),
        (906, generate_text(906, 50)),
        (906, generate_text(907, 50)),
        (-908, generate_text(908, 50)),
        (None, generate_text(909, 50)),
        (None, None),
    ]


def normalize_rows(rows) -> list[tuple]:
    """Convert rows to tuples sorted by ``repr`` for null-safe, order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
