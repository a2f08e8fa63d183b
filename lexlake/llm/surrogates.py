"""Keyed pseudonymization: unique surrogates that preserve kind, script, gender and format and match no real value."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    find_in_set,
    floor,
    get,
    left,
    length,
    lit,
    lpad,
    min_by,
    pmod,
    regexp_extract,
    reverse,
    right,
    sequence,
    sha2,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from lexlake.llm.person_names import GIVEN_NAMES, NAME_STYLES, NameStyle
from lexlake.plans.joins import union_all
from lexlake.plans.scratch import materialize

# Maps each regex character class to its replacement alphabet. The first matching class is used.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    r"\P{L}": "",
    "[aeiou]": "aeiou",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρτυφχω",
    r"\p{IsArabic}": "ابتجحدرزسشصطعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsDevanagari}": "कखगचजटडतदनपबमयरलवशसह",
    r"\p{IsHan}": "安白春东方高海华江金林明宁平青山天文西云",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてと",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテト",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하민서수영준현",
    r"\p{L}": "bcdfghjklmnpqrstvwxyz",
}
_ATTEMPTS_PER_PASS = 4
_STRICT_ATTEMPTS = 12
_MAX_ATTEMPTS = 256


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Return ``kind, value, surrogate`` for materialized ``kind, value, gender`` rows with distinct, lower-case values.

    Each pass derives a few candidates per entity from the key and the entity's value. A candidate is rejected if it is
    a real value of the same kind, or if it was already assigned to or generated earlier by another entity. Unassigned
    entities are retried, and later attempts relax the format so that a small value space cannot be exhausted.
    """
    assigned: list[DataFrame] = []
    pending = entities
    real_values = entities.selectExpr("kind", "value AS surrogate")
    for first_attempt in range(0, _MAX_ATTEMPTS, _ATTEMPTS_PER_PASS):
        attempts = explode(
            sequence(lit(first_attempt), lit(first_attempt + _ATTEMPTS_PER_PASS - 1))
        )
        candidates = _generate_candidates(pending.withColumn("attempt", attempts), key)
        reserved = union_all([real_values, *assigned]).withColumn("attempt", lit(-1))
        by_surrogate = union_all([candidates, reserved]).groupBy("kind", "surrogate")
        accepted = by_surrogate.agg(
            F.min(struct("attempt", "value")).alias("claim")
        ).filter("claim.attempt >= 0")
        selected = accepted.groupBy("kind", "claim.value").agg(
            min_by("surrogate", "claim.attempt").alias("surrogate")
        )
        assigned.append(materialize(selected))
        pending = materialize(
            pending.join(assigned[-1], ["kind", "value"], "left_anti")
        )
        if pending.isEmpty():
            return union_all(assigned)
    raise ValueError(
        f"the corpus leaves too few unused values of the kind {pending.first().kind}"
    )


def _generate_candidates(entities: DataFrame, key: str) -> DataFrame:
    # Pass the key as a scalar subquery: query plans and event logs expose literals, but not table rows.
    secret = entities.sparkSession.sql("VALUES (:key)", args={"key": key}).scalar()
    inner_hash = sha2(
        concat_ws("\0", secret, "kind", "value", col("attempt").cast("string")), 256
    )
    seeded = entities.withColumns(
        {
            "seed": sha2(concat(secret, inner_hash), 256),
            "is_hex": col("value").rlike("^[0-9a-f:]+$"),
        }
    )
    rng = _SeededRandom(col("seed"), col("attempt"))
    kind = col("kind")
    value = col("value")
    scrambled = col("scrambled")
    surrogate = (
        when(kind == "name", rng.name(value, col("gender")))
        .when(kind == "ipv4", rng.address(value))
        .when(kind == "email", rng.email(value, scrambled))
        .when(kind == "card", _build_card_number(value, scrambled))
        .when(kind == "iban", _build_iban(value, scrambled))
        .otherwise(concat(scrambled, rng.extra_digits()))
    )
    seeded = seeded.withColumn("scrambled", rng.same_shape(value, col("is_hex")))
    return seeded.select("kind", "value", "attempt", surrogate.alias("surrogate"))


@dataclass(frozen=True)
class _SeededRandom:
    """Builds deterministic pseudo-random column expressions from a candidate's seed."""

    seed: Column
    attempt: Column

    def below(self, limit: Column | int, position: Column | int = 0) -> Column:
        return pmod(xxhash64(self.seed, lit(position)), lit(limit)).cast("int")

    def one_of(self, words: str, position: Column | int = 0) -> Column:
        return get(split(lit(words), " "), self.below(len(words.split()), position))

    def same_shape(self, value: Column, is_hex: Column) -> Column:
        def replace_char(char: Column, position: Column) -> Column:
            def sample_char(alphabet: str) -> Column:
                return (
                    substring(lit(alphabet), self.below(len(alphabet), position) + 1, 1)
                    if alphabet
                    else char
                )

            replacement = when(is_hex & char.between("a", "f"), sample_char("abcdef"))
            for char_class, alphabet in _ALPHABETS.items():
                replacement = replacement.when(
                    char.rlike(char_class), sample_char(alphabet)
                )
            return replacement

        return array_join(transform(split(value, ""), replace_char), "")

    def extra_digits(self) -> Column:
        n_digit_pairs = floor(self.attempt / _STRICT_ATTEMPTS).cast("int")
        return right(
            xxhash64(self.seed).bitwiseAND((1 << 63) - 1).cast("string"),
            2 * n_digit_pairs,
        )

    def email(self, value: Column, scrambled: Column) -> Column:
        """Generate an email address that preserves the top-level domain."""
        user = substring_index(scrambled, "@", 1)
        domain = regexp_extract(scrambled, r"@.*\.", 0)
        return concat(
            user, self.extra_digits(), domain, substring_index(value, ".", -1)
        )

    def address(self, value: Column) -> Column:
        """Generate an IPv4 address. The first ``_STRICT_ATTEMPTS`` attempts preserve each octet's digit count."""

        def replace_octet(octet: Column, position: Column) -> Column:
            return (
                when(self.attempt >= _STRICT_ATTEMPTS, self.below(256, position))
                .when(length(octet) == 1, 1 + self.below(9, position))
                .when(length(octet) == 2, 10 + self.below(90, position))
                .otherwise(100 + self.below(155, position))
            )

        return array_join(
            transform(split(value, r"\."), replace_octet).cast("array<string>"), "."
        )

    def name(self, value: Column, gender: Column) -> Column:
        positions = sequence(lit(0), floor(self.attempt / _ATTEMPTS_PER_PASS))

        def is_in(names: list[str]) -> Column:
            return find_in_set(value, lit(",".join(names).lower())) > 0

        def matches_style(style: NameStyle) -> Column:
            matches_pattern = value.rlike(style.pattern)
            if style.gender is None:
                return matches_pattern
            return is_in(style.names.split()) | (
                (gender == style.gender) & matches_pattern & ~is_in(GIVEN_NAMES)
            )

        def generate_name(style: NameStyle) -> Column:
            syllables = transform(
                positions, lambda position: self.one_of(style.syllables, position)
            )
            synthetic = concat(array_join(syllables, ""), lit(style.ending))
            return when(
                self.attempt < _ATTEMPTS_PER_PASS, self.one_of(style.names.lower())
            ).otherwise(synthetic)

        return coalesce(
            *(when(matches_style(style), generate_name(style)) for style in NAME_STYLES)
        )


def _build_card_number(value: Column, scrambled: Column) -> Column:
    """Build a card number with the original first digit, which identifies the network, and a valid Luhn check digit."""
    body = concat(left(value, lit(1)), substring(scrambled, 2, length(value) - 2))
    digits = reverse(split(body, "")).cast("array<int>")
    weighted = transform(digits, lambda digit, position: digit * (2 - position % 2))
    total = aggregate(
        weighted,
        lit(0),
        lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
    )
    return concat(body, pmod(-total, lit(10)).cast("string"))


def _build_iban(value: Column, scrambled: Column) -> Column:
    """Build an IBAN with the original country code and valid check digits (ISO 7064, modulo 97)."""
    country = left(value, lit(2))
    account = substr(scrambled, lit(5))
    chars = split(concat(account, country, lit("00")), "")
    numbers = transform(chars, lambda char: conv(char, 36, 10).cast("int"))

    def update_remainder(acc: Column, number: Column) -> Column:
        return (acc * when(number > 9, 100).otherwise(10) + number) % 97

    remainder = aggregate(numbers, lit(0), update_remainder)
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
