"""Invented sentences with and without private data, for training the candidate classifier.

Every name, number and key here is made up by a seeded generator; none belongs to anyone.
"""

from __future__ import annotations

import random

HEX, DIGITS, LETTERS = "0123456789abcdef", "0123456789", "abcdefghijklmnopqrstuvwxyz"
WORDS = ("the", "report", "was", "sent", "on", "time", "and", "people", "found", "it", "near", "river", "les", "und", "para", "house", "with", "long")


def _text(rng: random.Random, pattern: str) -> str:
    """Fill a pattern: # digit, x hex digit, a letter, A capital, * any letter or digit."""
    kinds = {"#": DIGITS, "x": HEX, "a": LETTERS, "A": LETTERS.upper(), "*": LETTERS + LETTERS.upper() + DIGITS}
    return "".join(rng.choice(kinds[c]) if c in kinds else c for c in pattern)


#: Kind, cues that stand before it, and shapes of private values.
PRIVATE = (
    ("secret", ("token = \"", "api_key: ", "secret=", "password: ", "Authorization: Bearer ", "access key "), ("x" * 32, "x" * 40, "*" * 24, "*" * 36, "*" * 20)),
    ("contact", ("call ", "phone: ", "tel. ", "fax ", "mobile ", "reach me at "), ("(###) ###-####", "###-###-####", "0## ### ## ##", "0#### ######", "### ### ####")),
    ("identity", ("SSN ", "social security number ", "tax id: ", "passport no. ", "national id "), ("###-##-####", "### ## ####", "#########")),
    ("account", ("IBAN ", "account: ", "bank account ", "pay to ", "transfer to "), ("AA## #### #### #### #### ##", "AA####################", "AA## AAAA #### #### #### ##")),
)
#: The same for values that only look private.
PUBLIC = (
    ("secret", ("commit ", "sha256: ", "checksum ", "file ", "etag ", "the "), ("x" * 40, "x" * 64, "a" * 22, "a" * 30, "aaaaaaaaaa_aaaaaaaa_aaaa", "aaaaaa-aaaaaaaa-aaaaaaa")),
    ("contact", ("order ", "in ", "from ", "pages ", "invoice ", "version "), ("#### - ####", "####-##-##", "#####-#####", "## ### ###", "1.##.###.##", "#### ####")),
    ("identity", ("isbn ", "part ", "ref ", "sku ", "on ", "order "), ("###-##-####", "#########", "####-##-##", "### ## ####")),
    ("account", ("part ", "model ", "ref ", "serial ", "flight "), ("AA####################", "AA## #### #### ####", "AA##AAAA####")),
)


def labelled_sentences(count: int = 3000, seed: int = 11) -> list[tuple[str, int, int, int]]:
    """(text, start, end, 1 if private) rows, half of them private; about one cue in eight is missing."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        _, cues, shapes = rng.choice((PRIVATE, PUBLIC)[i % 2])
        before = " ".join(rng.choices(WORDS, k=rng.randint(0, 8)))
        cue = rng.choice(cues) if rng.random() < 0.88 else ""
        value = _text(rng, rng.choice(shapes))
        head = f"{before} {cue}"
        tail = rng.choice(("", "\"", ".", ",", " ")) + " " + " ".join(rng.choices(WORDS, k=rng.randint(0, 6)))
        rows.append((head + value + tail, len(head), len(head) + len(value), 1 - i % 2))
    return rows
