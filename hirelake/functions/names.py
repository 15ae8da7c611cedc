"""Column expressions that normalize spelling and formatting variants of person names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    translate,
    when,
)

# Cyrillic letters in alphabetical order and their usual Latin transliterations.
_CYRILLIC = "абвгдеёзийклмнопрстуфхцыэ"
_CYRILLIC_TO_LATIN = "abvgdeezijklmnoprstufhcye"

# Greek letters in alphabetical order and their usual Latin transliterations.
_GREEK = "αβγδεζηικλμνοπρςστυφω"
_GREEK_TO_LATIN = "avgdeziiklmnoprsstyfo"

# Letters that transliterate to multiple Latin letters or are dropped.
_MULTI_CHAR_TRANSLITERATIONS = {
    "æ": "ae",
    "œ": "oe",
    "ß": "ss",
    "ж": "zh",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ъ": "",
    "ь": "",
    "ю": "yu",
    "я": "ya",
    "θ": "th",
    "ξ": "x",
    "ου": "ou",
    "ού": "ou",
    "χ": "ch",
    "ψ": "ps",
}

# Latin letters that have a stroke or no distinct Cyrillic equivalent, and their replacements.
_VARIANT_LETTERS = "đłøqwx"
_VARIANT_LETTERS_TO_LATIN = "dlokvh"

# Normalized keys of the placeholder values "N/A", "none", "NULL", "TBD" and "Unknown".
_PLACEHOLDER_KEYS = ("a n", "none", "null", "tbd", "unknovn")

_ANNOTATION_PATTERN = r'\([^()]*+\)|(?<=\s)"[^"]*+"'
_PLAIN_NAME = r"\A[A-Za-z]++(?: [A-Za-z]++)*+\z"


def _build_accent_map() -> dict[str, str]:
    """Map lowercase Latin and Greek letters to unaccented ASCII letters using Unicode NFD decomposition."""
    letters = (chr(code) for code in [*range(0xE0, 0x250), *range(0x390, 0x3CF)])
    to_latin = str.maketrans(_GREEK, _GREEK_TO_LATIN)
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0].translate(to_latin)
        for letter in letters
    }
    return {
        letter: base
        for letter, base in base_letters.items()
        if letter.islower() and base.isascii()
    }


def name_key(name: Column) -> Column:
    """Build a match key from a name's words, normalized to lowercase Latin, sorted and joined by spaces.

    Accents, punctuation, parenthesized notes and quoted nicknames are removed. Cyrillic and Greek are
    transliterated; other scripts are left unchanged.
    """
    ascii_words = split(
        translate(lower(name), _VARIANT_LETTERS, _VARIANT_LETTERS_TO_LATIN), " "
    )
    words = when(name.rlike(_PLAIN_NAME), ascii_words).otherwise(
        _transliterate_to_words(name)
    )
    return array_join(sort_array(words), " ")


def _transliterate_to_words(name: Column) -> Column:
    text = lower(regexp_replace(name, _ANNOTATION_PATTERN, " "))
    for letter, replacement in _MULTI_CHAR_TRANSLITERATIONS.items():
        text = replace(text, lit(letter), lit(replacement))
    accent_map = _build_accent_map()
    letters = "".join(accent_map) + _CYRILLIC + _VARIANT_LETTERS
    latin_text = translate(
        text,
        letters,
        "".join(accent_map.values()) + _CYRILLIC_TO_LATIN + _VARIANT_LETTERS_TO_LATIN,
    )
    return regexp_extract_all(
        regexp_replace(latin_text, r"[\p{M}']", ""), lit(r"[\p{L}\p{N}]++"), 0
    )


def word_order_variants(key: Column) -> Column:
    """Return a name key in original and reversed word order, since a first-letter typo can flip the sort order."""
    return array_distinct(array(key, array_join(reverse(split(key, " ")), " ")))


def is_person_name(key: Column) -> Column:
    """Return whether a name key is neither empty nor a placeholder."""
    return ~key.isin("", *_PLACEHOLDER_KEYS)


def name_format_mask(name: Column) -> Column:
    """Replace each run of uppercase letters with ``A``, lowercase letters with ``a`` and digits with ``9``."""
    mask = name
    for pattern, symbol in (
        (r"\p{Lu}++", "A"),
        (r"[\p{Ll}\p{Lo}\p{M}]++", "a"),
        (r"\p{N}++", "9"),
    ):
        mask = regexp_replace(mask, pattern, symbol)
    # Fast path: most names are two capitalized words, which a single cheap regex detects.
    return when(name.rlike(r"\A[A-Z][a-z]++ [A-Z][a-z]++\z"), "Aa Aa").otherwise(mask)
