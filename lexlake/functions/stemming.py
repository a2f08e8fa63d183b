"""Light, language-aware stemming: accent folding, stop word removal and stripping of inflectional suffixes."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    coalesce,
    concat,
    get,
    left,
    length,
    regexp_replace,
    transform,
    translate,
    when,
)

from lexlake.functions.text import tokens


@dataclass(frozen=True)
class Language:
    """Stop words and ordered stemming steps, both accent-folded. Each step rewrites a word's suffix."""

    stop_words: str
    steps: tuple[tuple[str, str], ...]

    def is_stop_word(self, token: Column) -> Column:
        return token.isin(self.stop_words.split())

    def stem(self, token: Column) -> Column:
        """Return the token's stem, or null for a stop word."""
        stem = token
        for suffix_pattern, replacement in self.steps:
            stem = regexp_replace(stem, rf"(?:{suffix_pattern})\z", replacement)
        return when(~self.is_stop_word(token), stem)


def _suffix_removal_steps(*suffix_patterns: str) -> tuple[tuple[str, str], ...]:
    """Build one step per pattern that strips the suffix if at least three characters remain."""
    return tuple((f"(?<=...)(?:{pattern})", "") for pattern in suffix_patterns)


_UNDOUBLE_CONSONANT = ((r"(?<=..)([^aeiou\d])\1", "$1"),)
# One syllable ending in a single vowel and consonant. A final e distinguishes such words, e.g. "car" and "care".
_SHORT_STEM = r"\A[^aeiou]{0,3}[aeiouy][^aeiouwxy]"

# The language of a Latin-script token cannot be inferred from the token and must come from context. Where a stem can
# itself appear to end in a suffix, the steps are repeated so that all inflected forms reduce to the same stem.
LATIN_LANGUAGES = {
    "en": Language(
        "a an and are as at be by for from in is it of on or that the this to was with",
        (
            *_suffix_removal_steps("(?<![su])s"),
            # Replace a verb suffix with a "+" marker, which the next three steps consume.
            (r"\A([^aeiouy]*+[aeiouy].*)(?:(?<!e)ed|ing)", "$1+"),
            (rf"({_SHORT_STEM})\+", "$1e"),
            (r"(?<=..)([^aeiouflsz])\1\+", "$1"),
            (r"\+", ""),
            (r"(?<=[aeiou][^aeiou]{1,3})eed", "ee"),
            (rf"(?<=..)(?<!{_SHORT_STEM})e+", ""),
            # Handle plurals that resemble "bases", and plurals that resemble the singular "virus".
            (r"\A(bus|gas|plus)e", "$1"),
            (r"(?<=..[^aeiou]u)s", ""),
            (r"(?<=[aeiou][^aeiou]{1,3}[aeiou])ll", "l"),
            (r"(?<=.[^aeiou])y", "i"),
        ),
    ),
    "de": Language(
        "auf das dem den der des die ein eine fur im in ist mit nicht und von zu",
        (
            (r"ß(\p{L}*)", "ss$1"),
            *_suffix_removal_steps(
                "e[mnrs]?|(?<=e[lr])n|(?<=[abdfghklmnorty])s", "(?<![isu])st|t"
            )
            * 3,
            *_UNDOUBLE_CONSONANT,
        ),
    ),
    "fr": Language(
        "au aux dans de des du en est et la le les pour que qui un une",
        (
            ("(?<=.[^e])aux", "al"),
            *(
                *_suffix_removal_steps(
                    "[sx]", "ai|ait|aient|[aeo]nt|i?(?<!is)on|i?ez|[ei]ra?", "e{1,2}|i"
                ),
                *_UNDOUBLE_CONSONANT,
            )
            * 3,
            ("(?<=..)ail", "al"),
            ("(?<=..)v", "f"),
        ),
    ),
    "es": Language(
        "a con de del el en es la las los para por que un una y",
        (
            *_suffix_removal_steps("s", "[aeio]", "[aei][mr]|[ai]d|and|iend|ab|[aeo]n")
            * 3,
            ("(?<=..)z", "c"),
        ),
    ),
}
DEFAULT_LANGUAGE = "en"

SCRIPT_LANGUAGES = {
    "Cyrillic": Language(
        "а в во и из к как на не о от по с у что это",
        _suffix_removal_steps("[аеиоуыэюяь]{1,2}|[аеиоыя](?:ми?|х)|[ео](?:в|го|му)"),
    ),
    "Greek": Language(
        "για η και με να ο οι σε τα την της το του των",
        _suffix_removal_steps("[αεηιουω]{1,2}[νς]?"),
    ),
    "Katakana": Language("", _suffix_removal_steps("ー")),
}

_FIRST_NON_LATIN_CHAR = chr(0x370)


def _build_accent_table() -> tuple[str, str]:
    """Return the accented Latin, Greek and Cyrillic letters and their base letters, using Unicode NFD decomposition."""
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xC0, 0x460))
    }
    accented = [
        letter
        for letter, base in base_letters.items()
        if base != letter and letter.isalpha()
    ]
    return "".join(accented), "".join(base_letters[letter] for letter in accented)


def accent_folded_tokens(text: Column | str) -> Column:
    """Tokenize a text after stripping accents, whether precomposed or written as combining marks."""
    return tokens(
        translate(regexp_replace(text, r"[\u0300-\u036f]+", ""), *_build_accent_table())
    )


def stem_text(text: Column | str, language: Column) -> Column:
    """Stem a text and join the stems with spaces. ``language`` is a key of ``LATIN_LANGUAGES``."""

    def stem_token(token: Column) -> Column:
        latin_stem = non_latin_stem = token
        for code, stemmer in LATIN_LANGUAGES.items():
            latin_stem = when(language == code, stemmer.stem(token)).otherwise(
                latin_stem
            )
        for script, stemmer in SCRIPT_LANGUAGES.items():
            non_latin_stem = when(
                token.rlike(rf"\A\p{{Is{script}}}"), stemmer.stem(token)
            ).otherwise(non_latin_stem)
        return when(token < _FIRST_NON_LATIN_CHAR, latin_stem).otherwise(non_latin_stem)

    return array_join(transform(accent_folded_tokens(text), stem_token), " ")


def stem_text_with_rules(
    text: Column | str, stop_words: Column, steps: Column
) -> Column:
    """Tokenize a text, drop ``stop_words``, apply data-driven stemming rules and join the stems with spaces.

    ``steps`` is an array of arrays of ``struct<suffix, replacement, min_stem>``, longest suffix first. Each step
    applies the first rule whose suffix matches and leaves a stem of at least ``min_stem`` characters.
    """

    def apply_step(word: Column, rules: Column) -> Column:
        def stem_length(rule: Column) -> Column:
            return length(word) - length(rule["suffix"])

        matches = F.filter(
            rules,
            lambda rule: word.endswith(rule["suffix"])
            & (stem_length(rule) >= rule["min_stem"]),
        )
        stems = transform(
            matches,
            lambda rule: concat(left(word, stem_length(rule)), rule["replacement"]),
        )
        return coalesce(get(stems, 0), word)

    terms = F.filter(
        tokens(text), lambda token: ~array_contains(stop_words, token).eqNullSafe(True)
    )
    return array_join(
        transform(
            terms, lambda token: coalesce(aggregate(steps, token, apply_step), token)
        ),
        " ",
    )
