"""Personal name normalization and blocking keys for fuzzy matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    left,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    shiftright,
    transform,
    translate,
    xxhash64,
)

# Code points of the Latin, Greek and Cyrillic blocks that contain accented letters.
_ACCENTED_BLOCKS = (range(0x00C0, 0x0250), range(0x0370, 0x0500), range(0x1E00, 0x2000))
# Base forms of stroked and variant letters, which have no Unicode decomposition.
_SPECIAL_LETTERS = {"đ": "d", "ħ": "h", "ı": "i", "ł": "l", "ø": "o", "ς": "σ"}
# Letters and ligatures that expand to two letters.
_MULTI_CHAR_REPLACEMENTS = {
    "ß": "ss",
    "æ": "ae",
    "þ": "th",
    "ĳ": "ij",
    "œ": "oe",
    "ﬁ": "fi",
    "ﬂ": "fl",
}

_ACCENT_FOLDING_MAP = _SPECIAL_LETTERS | {
    letter: unicodedata.normalize("NFD", letter)[0]
    for block in _ACCENTED_BLOCKS
    for letter in map(chr, block)
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def name_words(name: Column) -> Column:
    """The words of a name in written order, in lower case, without accents or punctuation."""
    folded = translate(
        lower(name), "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    for letter, replacement in _MULTI_CHAR_REPLACEMENTS.items():
        folded = replace(folded, lit(letter), lit(replacement))
    normalized = regexp_replace(folded, r"[\p{M}'’]", "")
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def half_keys(word: Column) -> Column:
    """Hash a word's prefix and suffix into blocking keys that tolerate a single edit.

    An edit is an insertion, deletion, substitution or adjacent transposition. It affects at most
    one half, so the other key still matches. Halves are sized for both the word's length and one
    character less, and exclude the middle, where a transposition could affect both.
    """
    half_lengths = [shiftright(F.length(word) - offset, 1) for offset in (1, 2)]
    prefix_keys = [
        xxhash64(lit("front"), left(word, length)) for length in half_lengths
    ]
    suffix_keys = [
        xxhash64(lit("back"), right(word, length)) for length in half_lengths
    ]
    return array_distinct(array(*prefix_keys, *suffix_keys))


def typo_keys(word: Column) -> Column:
    """Hash a word and each of its single-character deletions into blocking keys.

    Two words share a key if they are equal after deleting at most one character from each.
    """

    def hash_deletion(position: Column) -> Column:
        return xxhash64(overlay(word, lit(""), position, 1))

    # Deleting at position length + 1 is a no-op, which yields the hash of the original word.
    return array_distinct(
        transform(sequence(lit(1), F.length(word) + 1), hash_deletion)
    )
