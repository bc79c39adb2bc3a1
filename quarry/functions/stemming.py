"""Porter's English stemmer of 1980 as a column expression.

The stemmer looks at a word as runs of consonants (c) and vowels (v), where y
is a vowel after a consonant.  The measure of a beginning is how often a run of
vowels is followed by a run of consonants in it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Endings and what replaces them, if what is before them has a measure above 0.
DOUBLE_ENDINGS = {
    "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize", "abli": "able", "alli": "al",
    "entli": "ent", "eli": "e", "ousli": "ous", "ization": "ize", "ation": "ate", "ator": "ate", "alism": "al",
    "iveness": "ive", "fulness": "ful", "ousness": "ous", "aliti": "al", "iviti": "ive", "biliti": "ble"}
SINGLE_ENDINGS = {"icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "", "ness": ""}
# Endings that are removed if what is before them has a measure above 1.
LAST_ENDINGS = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou", "ism",
                "ate", "iti", "ous", "ive", "ize"]

# A y after a consonant, or after that and an even number of further y (the
# pattern needs a bound; 200 are more than enough).
_VOWEL_Y = "(?<=(?:^y|[^aeiouy])(?:yy){0,100})y"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _shape(word: Column) -> Column:
    """The word with c for each consonant and v for each vowel."""
    vowels, consonants = "aeiouY", "bcdfghjklmnpqrstvwxyz"
    return F.translate(F.regexp_replace(word, _VOWEL_Y, "Y"), vowels + consonants,
                       "v" * len(vowels) + "c" * len(consonants))


def _measure(word: Column) -> Column:
    return F.regexp_count(_shape(word), F.lit("v+c+"))


def _has_vowel(word: Column) -> Column:
    return F.contains(_shape(word), F.lit("v"))


def _ends_short(word: Column) -> Column:
    """Ends in consonant, vowel, consonant, the last not w, x or y."""
    return _shape(word).endswith("cvc") & ~word.rlike("[wxy]$")


def _without(word: Column, letters: int | Column) -> Column:
    return F.substr(word, F.lit(1), F.length(word) - letters)


def _plural(word: Column) -> Column:
    return (F.when(word.rlike("(ss|i)es$"), _without(word, 2))
            .when(word.endswith("s") & ~word.endswith("ss"), _without(word, 1)).otherwise(word))


def _restored(word: Column) -> Column:
    """A beginning left by -ed or -ing, with its e back or its last letter undoubled."""
    return (F.when(word.rlike("(at|bl|iz)$"), F.concat(word, F.lit("e")))
            .when(word.rlike(r"([^aeioulsz])\1$") & _shape(word).endswith("cc"), _without(word, 1))
            .when((_measure(word) == 1) & _ends_short(word), F.concat(word, F.lit("e"))).otherwise(word))


def _past(word: Column) -> Column:
    def shortened(letters: int) -> Column:
        return _let(_without(word, letters), lambda rest: F.when(_has_vowel(rest), _restored(rest)).otherwise(word))

    return (F.when(word.endswith("eed"), F.when(_measure(_without(word, 3)) > 0, _without(word, 1)).otherwise(word))
            .when(word.endswith("ed"), shortened(2)).when(word.endswith("ing"), shortened(3)).otherwise(word))


def _final_y(word: Column) -> Column:
    rest = _without(word, 1)
    return F.when(word.endswith("y") & _has_vowel(rest), F.concat(rest, F.lit("i"))).otherwise(word)


def _replaced(endings: dict[str, str]) -> Callable[[Column], Column]:
    new = F.create_map(*[F.lit(part) for pair in endings.items() for part in pair])

    def step(word: Column) -> Column:
        # The leftmost match is the longest ending.
        return _let(F.regexp_extract(word, f"({'|'.join(endings)})$", 1), lambda ending: _let(
            _without(word, F.length(ending)), lambda rest: F.when(
                (ending != "") & (_measure(rest) > 0), F.concat(rest, new[ending])).otherwise(word)))
    return step


def _last_ending(word: Column) -> Column:
    return _let(F.regexp_extract(word, f"({'|'.join(LAST_ENDINGS)})$", 1), lambda ending: _let(
        _without(word, F.length(ending)), lambda rest: F.when(
            (_measure(rest) > 1) & ((ending != "ion") | rest.rlike("[st]$")), rest).otherwise(word)))


def _final_e(word: Column) -> Column:
    rest = _without(word, 1)
    removed = word.endswith("e") & ((_measure(rest) > 1) | ((_measure(rest) == 1) & ~_ends_short(rest)))
    return F.when(removed, rest).otherwise(word)


def _final_ll(word: Column) -> Column:
    return F.when(word.endswith("ll") & (_measure(word) > 1), _without(word, 1)).otherwise(word)


def porter_stem(word: Column) -> Column:
    """The stem of a lower-case word.  Words of one or two characters and words
    with other characters than a to z stay as they are; null stays null."""
    steps = [_plural, _past, _final_y, _replaced(DOUBLE_ENDINGS), _replaced(SINGLE_ENDINGS), _last_ending, _final_e,
             _final_ll]
    return F.when(word.rlike("^[a-z]{3,}$"), reduce(_let, steps, word)).otherwise(word)
