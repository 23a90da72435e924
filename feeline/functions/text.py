"""Text normalization for case- and accent-insensitive comparison of identifiers."""

import unicodedata

# Maps each decomposable lowercase Latin letter to its unaccented base letter.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def normalize_text(text: str) -> str:
    """Lowercase ``text``, strip accents and trim surrounding spaces."""
    accented = "".join(_UNACCENTED_LETTERS)
    unaccented = "".join(_UNACCENTED_LETTERS.values())
    without_marks = rf"regexp_replace(lower(trim({text})), r'\p{{M}}', '')"
    return f"translate({without_marks}, '{accented}', '{unaccented}')"
