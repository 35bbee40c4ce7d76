"""Column expressions that parse the text fields of listing cards.

Each function takes and returns a ``Column`` and uses only built-in Spark
expressions, so parsing stays inside whole-stage code generation.  Anything
that cannot be read becomes NULL; parsing never drops a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
DIGITS = r"^[0-9]+$"


def _to_money(text: Column) -> Column:
    """A plain decimal text rounded half up to 2 places, else NULL."""
    wide = F.when(text.rlike(PLAIN_DECIMAL), text).try_cast("decimal(38,10)")
    return F.round(wide, 2).try_cast("decimal(12,2)")


def price_amount(text: Column) -> Column:
    """Price text to an amount, the way history reports read prices.

    Lower-case; keep what follows the last ``from``; drop ``€ $ £``; cut at the
    first ``per person`` / ``per group``; drop commas and white space; the rest
    must be a plain decimal number.
    """
    s = F.lower(text)
    s = F.substring_index(s, "from", -1)
    s = F.regexp_replace(s, "[€$£]", "")
    s = F.regexp_replace(s, "(?s)(per person|per group).*$", "")
    s = F.regexp_replace(s, r"[,\s]", "")
    return _to_money(s)


def review_count(text: Column, fill_zero: bool = False) -> Column:
    """Review counter text such as ``(1,234)``, ``87 reviews`` or ``(1.2K)`` to a whole number."""
    s = F.regexp_replace(text, r"[()\[\]{},]", "")
    s = F.trim(F.regexp_replace(s, r"(?i)reviews?", ""))
    thousands = F.regexp_extract(s, r"^([0-9]+([.][0-9]+)?)[kK]$", 1)
    plain = F.when(s.rlike(r"^[0-9]+([.][0-9]+)?$"), s)
    number = F.when(thousands != "", thousands.try_cast("decimal(30,6)") * 1000) \
        .otherwise(plain.try_cast("decimal(30,6)"))
    out = F.floor(number).try_cast("bigint")
    return F.coalesce(out, F.lit(0).cast("bigint")) if fill_zero else out


def rating(text: Column, site: Column) -> Column:
    """Rating text to a number on the site's own scale (no rescaling)."""
    star = F.regexp_extract(text, r"star-([0-9]+([.][0-9]+)?)", 1)
    bubbles = F.regexp_extract(text, r"([0-9][.][0-9])", 1)
    generic = F.trim(F.substring_index(F.regexp_replace(text, "NEW", ""), "/", 1))
    return (F.when(star != "", star.try_cast("double"))
            .when(site == "Tripadvisor", F.when(bubbles != "", bubbles.try_cast("double")))
            .otherwise(F.when(generic.rlike(PLAIN_DECIMAL), generic.try_cast("double"))))


def booked_count(text: Column) -> Column:
    """The number after ``Booked`` (any case), else a bare integer, else NULL."""
    after_word = F.regexp_extract(text, r"(?i)booked\s*([0-9]+)", 1)
    bare = F.trim(text)
    return (F.when(after_word != "", after_word.try_cast("int"))
            .when(bare.rlike(DIGITS), bare.try_cast("int")))


def clean_title(title: Column, site: Column) -> Column:
    """Drop the ``12. `` rank prefix that one site puts in front of titles."""
    return F.when(site == "Tripadvisor", F.regexp_replace(title, r"^[0-9]+[.]\s*", "")) \
        .otherwise(title)


def clean_url(url: Column) -> Column:
    """Cut tracking parameters, strip quotes and backslashes, collapse ``//`` after the host."""
    s = F.substring_index(url, "?ranking_uuid", 1)
    s = F.regexp_replace(s, r'["\\]', "")
    return F.regexp_replace(s, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)//", "$1/")


def position_number(text: Column) -> Column:
    """Rank text to an integer, else NULL."""
    return text.try_cast("int")


# Symbols that identify a price's currency, with their ISO code.  'CA$' is
# tested before '$'; the rest are tested in this order.
CURRENCY_SYMBOLS = (
    ("CA$", "CAD"), ("$", "USD"), ("€", "EUR"), ("â‚¬", "EUR"), ("£", "GBP"),
    ("zł", "PLN"), ("Kč", "CZK"), ("Ft", "HUF"), ("₺", "TRY"), ("AED", "AED"),
    ("CHF", "CHF"),
)


def currency_code(text: Column, symbols=CURRENCY_SYMBOLS) -> Column:
    """ISO currency named by a symbol anywhere in the price text, else NULL."""
    out = None
    for symbol, code in symbols:
        cond = F.instr(text, symbol) > 0
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


def bare_number(text: Column) -> Column:
    """The text without currency symbols, commas and white space."""
    symbols = "|".join(symbol.replace("$", "[$]") for symbol, _ in CURRENCY_SYMBOLS)
    return F.regexp_replace(text, rf"{symbols}|[\s\u00A0,]", "")


def first_amount(text: Column) -> Column:
    """The first run of ASCII digits and commas with an optional fraction, as decimal."""
    raw = F.regexp_extract(text, r"([0-9][0-9,]*([.][0-9]+)?)", 1)
    return _to_money(F.regexp_replace(raw, ",", ""))


def strip_non_ascii(text: Column) -> Column:
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")
