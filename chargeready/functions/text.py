"""Column expressions that parse the free text of a charging-station register.

Every function here takes and returns a ``pyspark.sql.Column`` and compiles to
built-in JVM expressions, so parsing runs inside whole-stage code generation on
the executors; no Python runs per row.

The parsing rules follow Python's ``re`` and ``str`` semantics on Unicode text
(the register was first cleaned with them), so the character classes below
spell out Python's ``\\s`` and ``\\w`` for Java's regex engine instead of relying
on Java's own, slightly different, definitions.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts a spreadsheet reader treats as a missing value, compared exactly and
# case-sensitively without trimming (the default NA tokens of the pandas readers).
MISSING_CELL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# City keywords in priority order, each with the city name it yields. A keyword
# anywhere in the lower-cased address wins, earlier keywords first.
CITY_KEYWORDS: tuple[tuple[str, str], ...] = (
    ("jakarta", "Jakarta"),
    ("batam", "Batam"),
    ("mamuju", "Mamuju"),
    ("majene", "Majene"),
    ("pasangkayu", "Pasangkayu"),
    ("polewali", "Polewali Mandar"),
    ("bandung", "Bandung"),
)

# Administrative prefixes that introduce a city or regency name, as regex text.
ADMIN_PREFIXES: tuple[str, ...] = ("kota", "kabupaten", r"kab\.")

# The city given when no rule resolves an address ("other").
OTHER_CITY = "Lainnya"

# Python's str.isspace() characters, which is also what ``\s`` and ``str.strip()``
# use on text: tab, LF, VT, FF, CR, the four information separators, space, NEL,
# no-break space, Ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
_SPACE_CHARS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
PY_SPACE = f"[{_SPACE_CHARS}]"
# Python's ``\w`` on text: letters, numbers of any kind, and underscore.
PY_WORD_OR_SPACE = rf"[\p{{L}}\p{{N}}_{_SPACE_CHARS}]"
# Letters that have case (Python's "cased": upper, lower and title case letters).
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

ADMIN_PREFIX_PATTERN = "(?:" + "|".join(ADMIN_PREFIXES) + ")" + PY_SPACE + "+" + PY_WORD_OR_SPACE + "+"
_STRIP_PATTERN = rf"^{PY_SPACE}+|{PY_SPACE}+\z"
_TITLE_PIECES = rf"([{_CASED}]+|[^{_CASED}]+)"
_STARTS_CASED = rf"^[{_CASED}]"


def _decimal_digit_tables() -> tuple[str, str]:
    """All Unicode decimal digits and their ASCII values, built from the Unicode
    database so that a digit of any script parses as a number."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_tables()


def missing_cell(c: Column) -> Column:
    """Null when the cell is null or holds a missing-value token, else the cell unchanged."""
    return F.when(~c.isin(*MISSING_CELL_TOKENS), c)


def power_kw(charger_type: Column) -> Column:
    """First maximal run of decimal digits (any script) in the text, as a double.

    Only the first run counts, so ``7.4 kW`` gives 7 and ``CCS2 150 kW`` gives 2.
    """
    digits = F.regexp_substr(charger_type, F.lit(r"\p{Nd}+"))
    return F.translate(digits, _DIGITS_FROM, _DIGITS_TO).cast("double")


def charger_category(charger_type: Column) -> Column:
    """First maximal run of ASCII letters in the text, lower-cased; null if none."""
    return F.lower(F.regexp_substr(charger_type, F.lit("[A-Za-z]+")))


def title_case(text: Column) -> Column:
    """Python ``str.title``: a cased letter is upper-cased when the character
    before it is not a cased letter, and lower-cased otherwise.

    So ``bau-bau`` gives ``Bau-Bau`` and ``jl.merdeka 2a`` gives ``Jl.Merdeka 2A``,
    unlike Spark's ``initcap``, which only starts words after spaces.
    """
    pieces = F.regexp_extract_all(text, F.lit(_TITLE_PIECES), 1)
    titled = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(_STARTS_CASED),
            F.initcap(p),
        ).otherwise(p),
    )
    # On text of lower-case ASCII letters and spaces only, Spark's initcap gives the
    # same result natively, so the general path runs only for the other texts.
    return F.when(text.rlike("^[a-z ]*$"), F.initcap(text)).otherwise(F.array_join(titled, ""))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(text, _STRIP_PATTERN, "")


def _lowered_address(address: Column) -> Column:
    # A missing address is read as the text "nan", which no rule but the last matches.
    return F.coalesce(F.lower(address), F.lit("nan"))


def _keyword_city(a: Column, keywords: Sequence[tuple[str, str]]) -> Column:
    expr = None
    for keyword, city in keywords:
        cond = a.contains(keyword)
        expr = F.when(cond, F.lit(city)) if expr is None else expr.when(cond, F.lit(city))
    return expr


def _prefix(a: Column, pattern: str) -> Column:
    found = F.regexp_substr(a, F.lit(pattern))
    if pattern != ADMIN_PREFIX_PATTERN:
        return found
    # Every default prefix contains "kota" or "kab"; the regex only runs where one occurs.
    return F.when(a.contains("kota") | a.contains("kab"), found)


def _segment(a: Column) -> Column:
    return F.when(a.contains(","), strip_space(F.element_at(F.split(a, ",", -1), -2)))


def city_by_keyword(address: Column, keywords: Sequence[tuple[str, str]] = CITY_KEYWORDS) -> Column:
    """City of the first keyword, in list order, found anywhere in the lower-cased address."""
    return _keyword_city(F.lower(address), keywords)


def admin_prefix_match(address: Column, pattern: str = ADMIN_PREFIX_PATTERN) -> Column:
    """Leftmost administrative-prefix phrase of the lower-cased address, untitled; null if none."""
    return _prefix(F.lower(address), pattern)


def city_by_admin_prefix(address: Column, pattern: str = ADMIN_PREFIX_PATTERN) -> Column:
    """Leftmost ``kota``/``kabupaten``/``kab.`` phrase, prefix included, title-cased, untrimmed."""
    return title_case(admin_prefix_match(address, pattern))


def segment_match(address: Column) -> Column:
    """Second-to-last comma-separated part of the lower-cased address, stripped; null without a comma."""
    return _segment(F.lower(address))


def city_by_segment(address: Column) -> Column:
    """Second-to-last comma-separated part, stripped and title-cased; may be empty."""
    return title_case(segment_match(address))


def resolve_city(
    address: Column,
    keywords: Sequence[tuple[str, str]] = CITY_KEYWORDS,
    prefix_pattern: str = ADMIN_PREFIX_PATTERN,
    other: str = OTHER_CITY,
) -> Column:
    """City of an address by the cascade keyword, administrative prefix, comma segment, other.

    ``coalesce`` evaluates its arguments in order and stops at the first non-null,
    so the costlier rules only run for addresses the earlier ones leave open.
    """
    a = _lowered_address(address)
    return F.coalesce(
        _keyword_city(a, keywords),
        title_case(_prefix(a, prefix_pattern)),
        title_case(_segment(a)),
        F.lit(other),
    )


def city_rule(
    address: Column,
    keywords: Sequence[tuple[str, str]] = CITY_KEYWORDS,
    prefix_pattern: str = ADMIN_PREFIX_PATTERN,
) -> Column:
    """Which step of :func:`resolve_city` decided the city: keyword, prefix, segment or none."""
    a = _lowered_address(address)
    return (
        F.when(_keyword_city(a, keywords).isNotNull(), F.lit("keyword"))
        .when(_prefix(a, prefix_pattern).isNotNull(), F.lit("prefix"))
        .when(a.contains(","), F.lit("segment"))
        .otherwise(F.lit("none"))
    )

