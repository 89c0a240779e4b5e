"""Text normalisation for case- and accent-insensitive name matching."""

import re
import unicodedata
from collections import defaultdict
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, upper

# Unicode blocks of combining diacritical marks. Other marks, such as Hindi and Thai vowel signs
# or Japanese voicing marks, are preserved because they distinguish words.
_ACCENT = "[\u0300-\u036f\u1ab0-\u1aff\u1dc0-\u1dff\ufe20-\ufe2f]"


def fold_case_and_accents(text: Column) -> Column:
    """Return a match key that ignores case, accents and composed versus decomposed forms.

    Spark's accent-insensitive collations are looser: they also treat a no-break space as a space
    and ignore control characters.
    """
    base_letters, letters_by_marks = _build_decomposition_maps()
    for marks, letters in letters_by_marks.items():
        text = regexp_replace(text, f"[{letters}]", f"$0{marks}")
    decomposed = translate(text, "".join(base_letters), "".join(base_letters.values()))
    # Only lowercasing and then uppercasing maps ß, ẞ and SS to the same key. Spark would optimise
    # away the lower() call if the two were adjacent.
    return upper(regexp_replace(lower(decomposed), _ACCENT, ""))


@cache
def _build_decomposition_maps() -> tuple[dict[str, str], dict[str, str]]:
    """Map precomposed letters to their base letters, and group them by their non-accent marks."""
    base_letters = {}
    letters_by_marks = defaultdict(str)
    for letter in filter(str.isalpha, map(chr, range(0x80, 0x10000))):
        base, *marks = unicodedata.normalize("NFD", letter)
        if base != letter and all(unicodedata.category(mark) == "Mn" for mark in marks):
            base_letters[letter] = base
            if non_accent_marks := re.sub(_ACCENT, "", "".join(marks)):
                letters_by_marks[non_accent_marks] += letter
    return base_letters, letters_by_marks
