"""Java regular expressions and column expressions for detecting PII in text."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    when,
)

from lexlake.llm.person_names import GENDERED_TITLES, PARTICLES, TITLES


class Kind(NamedTuple):
    """A PII entity type. ``prefix`` matches its non-identifying start, and ``separators`` are formatting characters."""

    name: str
    pattern: str
    prefix: str = ""
    separators: str = ""


_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_COUNTRY_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
_VENDOR_TOKEN_PREFIX = "AKIA|gh[pousr]_|sk-|xox[abp]-"
# Match any card number of 15 or 16 digits. Other lengths need a card network prefix, to avoid matching timestamps.
_CARD_PATTERNS = (
    r"[3-6]\d{16,18}|[3-6]\d{3}(?:[ -]\d{4}){3}[ -]\d{3}",
    r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    r"3[0689]\d\d(?:\d{10}|[ -]\d{6}[ -]\d{4}|(?:[ -]\d{4}){2}[ -]\d\d)",
    r"4\d{3}(?:\d{9}|(?:[ -]\d{3}){3}|[ -]\d{4}[ -]\d{4}[ -]?\d)",
)
# Letters are allowed anywhere in an IBAN, unless the whole match could then be a hexadecimal number.
_ACCOUNT_PATTERNS = (
    r"(?![A-F]{2})[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?(?![A-Z]{4})[A-Z\d]{4}){2,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z\d]{1,3})?",
    r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
)

# If two kinds match the same text, the earlier one takes precedence. Card check digits are not validated, since a
# mistyped number still leaks most of the real one.
IDENTIFIER_KINDS = (
    Kind(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    Kind(
        "card", rf"(?=\d{{4}})(?<!\d\.)(?:{'|'.join(_CARD_PATTERNS)})", separators=" -"
    ),
    Kind("ssn", r"\d{3}-\d{2}-\d{4}", separators="-"),
    Kind("ipv4", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    Kind(
        "phone",
        r"(?=[\d(+])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ ()-]{0,2}\d){7,14}(?!\.\d))",
        prefix=rf"{_COUNTRY_CODE}|1(?=(?:\D*\d){{10}}$)",
        separators=" ().-+",
    ),
    Kind(
        "ipv6",
        rf"{_HEXTET}:{_HEXTET}(?:(?::{_HEXTET}){{6}}|(?::{_HEXTET}){{0,4}}:(?::{_HEXTET}){{1,5}})",
    ),
    Kind("iban", rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(_ACCOUNT_PATTERNS)})", separators=" "),
)
NAME_KIND = Kind("name", r"[\p{L}\p{M}]{1,128}", prefix=r"(?:Ma?c|MC)(?=\p{Lu})")
# Secrets are detected by a vendor prefix or by the keyword they are assigned to. They must contain a digit unless
# they are very long, and may have several dot-separated parts, like a JSON Web Token.
SECRET_KIND = Kind(
    "secret",
    rf"(?=[\w+/=-]{{16}})(?:(?={_VENDOR_TOKEN_PREFIX})|(?<=(?i:token|secret|password|key)[\"']? ?[=:] ?[\"']?))"
    r"(?=AKIA|[A-Za-z_+/=.-]{0,255}+[\w+/=.-])[\w+/=-]{16,}+(?:\.[\w+/=-]{6,}+)*+",
    prefix=_VENDOR_TOKEN_PREFIX,
)
PII_KINDS = (*IDENTIFIER_KINDS, NAME_KIND, SECRET_KIND)

_TITLE_PATTERN = (
    rf"(?:{'|'.join(TITLES)}|(?=\p{{Lu}}{{2,4}}\.)(?iu:{'|'.join(TITLES)})) "
)
# Optional non-identifying text before a name: initials, then a surname particle.
_NAME_PREFIX_PATTERN = (
    rf"(?:\p{{Lu}}\. ?){{0,3}}(?:(?:{'|'.join(PARTICLES)}) |[ODd]['’])?"
)

# A capitalized word of two or more letters that is not a title.
CAPITALIZED_WORD_PATTERN = rf"(?=\p{{Lu}}){_WORD_START}(?!{_TITLE_PATTERN})\p{{Lu}}\p{{M}}{{0,3}}+\p{{L}}[\p{{L}}\p{{M}}]{{0,120}}+{_WORD_END}"
# Capitalized words that are consecutive or follow titles. Only these contexts provide evidence that a word is a name.
CAPITALIZED_RUN_PATTERN = (
    rf"(?=\p{{Lu}}){_WORD_START}(?:(?:{_TITLE_PATTERN}){{1,4}}{_NAME_PREFIX_PATTERN}|{CAPITALIZED_WORD_PATTERN}(?: {_NAME_PREFIX_PATTERN}|-))"
    rf"{CAPITALIZED_WORD_PATTERN}(?:(?: {_NAME_PREFIX_PATTERN}|-){CAPITALIZED_WORD_PATTERN}){{0,6}}"
)


def build_mention_pattern(with_names: bool) -> str:
    """Build a regex that matches all identifiers and secrets and, optionally, every candidate name."""
    patterns = [kind.pattern for kind in (*IDENTIFIER_KINDS, SECRET_KIND)] + (
        [CAPITALIZED_WORD_PATTERN] if with_names else []
    )
    return f"{_WORD_START}(?:{'|'.join(patterns)}){_WORD_END}"


def extract_mentions_with_context(
    docs: DataFrame, pattern: str, *keep_columns: str
) -> DataFrame:
    """Return ``place, mention, previous, before, after`` for each match in ``text``.

    ``before`` and ``after`` hold the unmatched text on either side of the mention.
    """
    # Wrap the regex in a generator so the optimizer does not duplicate it in the filter below.
    matches = docs.select(
        *keep_columns,
        "text",
        explode(array(regexp_extract_all("text", lit(pattern), 0))).alias("all"),
    )
    mentions_with_context = arrays_zip(
        col("all").alias("mention"),
        array_prepend("all", "").alias("previous"),
        col("gaps").alias("before"),
        F.slice("gaps", 2, size("gaps")).alias("after"),
    )
    return (
        matches.filter("size(all) > 0")
        .withColumn("gaps", split("text", pattern))
        .select(
            *keep_columns, posexplode(mentions_with_context).alias("place", "found")
        )
        .select(*keep_columns, "place", "found.*")
        .filter("mention IS NOT NULL")
    )


def normalize_name(word: Column | str) -> Column:
    """Return the canonical form of a name: lowercase, without a Mc or Mac prefix."""
    return lower(regexp_replace(word, f"^{NAME_KIND.prefix}", ""))


def is_name_candidate(mention: Column) -> Column:
    return mention.rlike(f"^(?!(?:{_VENDOR_TOKEN_PREFIX}).{{12}}){NAME_KIND.pattern}$")


def ends_in_title(gap: Column) -> Column:
    return right(gap, lit(40)).rlike(
        rf"{_WORD_START}{_TITLE_PATTERN}{_NAME_PREFIX_PATTERN}\z"
    )


def is_name_connector(gap: Column) -> Column:
    return gap.rlike(rf"\A(?: {_NAME_PREFIX_PATTERN}|-)\z")


def gender_from_title(run: Column) -> Column:
    """Return the gender implied by a run's leading titles: an empty string if they are neutral, null if it has none."""
    gender_cases = (
        when(run.rlike(f"^(?:{_TITLE_PATTERN})*(?iu:{titles}) "), gender)
        for gender, titles in GENDERED_TITLES.items()
    )
    return when(run.rlike(f"^{_TITLE_PATTERN}"), coalesce(*gender_cases, lit("")))


def classify_mention(mention: Column) -> Column:
    """Return the name of a mention's kind, using only the mention text and not its context."""
    kinds = [
        *IDENTIFIER_KINDS,
        SECRET_KIND._replace(pattern=f"(?:{_VENDOR_TOKEN_PREFIX}).{{12,}}"),
        NAME_KIND,
    ]
    kind_cases = (
        when(mention.rlike(f"^(?:{kind.pattern})$"), kind.name) for kind in kinds
    )
    return coalesce(*kind_cases, lit(SECRET_KIND.name))


def lookup_by_kind(
    kind_name: Column, get_value: Callable[[Kind], Column | str]
) -> Column:
    """Return ``get_value(kind)`` for the kind named in the ``kind_name`` column."""
    return coalesce(
        *(when(kind_name == kind.name, get_value(kind)) for kind in PII_KINDS)
    )
