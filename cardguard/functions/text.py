"""Text expressions for codes, mail domains, operating systems, browsers and devices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: sign, digits with an optional point, optional exponent,
# surrounded by optional white space.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Value that is empty in a request: only white space, an empty JSON array or object.
BLANK_PATTERN = r"^\s*$"

# Domain suffixes that mark a US-style mail domain.
US_SUFFIX_TOKENS = ["gmail", "net", "edu"]

# Operating-system families kept from the first word of the OS text.
OS_FAMILIES = ["Windows", "iOS", "Mac", "Android", "Linux"]

# The nineteen browser versions counted as latest.
LATEST_BROWSERS = [
    "samsung browser 7.0", "opera 53.0", "mobile safari 10.0", "google search application 49.0",
    "firefox 60.0", "edge 17.0", "chrome 69.0", "chrome 67.0 for android", "chrome 63.0 for android",
    "chrome 63.0 for ios", "chrome 64.0", "chrome 64.0 for android", "chrome 64.0 for ios",
    "chrome 65.0", "chrome 65.0 for android", "chrome 65.0 for ios", "chrome 66.0",
    "chrome 66.0 for android", "chrome 66.0 for ios",
]

# Device-brand rules over the text before the first '/': substring, brand.
# Case-sensitive; the first rule that matches decides.
DEVICE_BRAND_RULES = [
    ("SM", "Samsung"), ("SAMSUNG", "Samsung"), ("GT-", "Samsung"),
    ("Moto G", "Motorola"), ("Moto", "Motorola"), ("moto", "Motorola"),
    ("LG-", "LG"), ("rv:", "RV"),
    ("HUAWEI", "Huawei"), ("ALE-", "Huawei"), ("-L", "Huawei"),
    ("Linux", "Linux"), ("ASUS", "Asus"),
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: str | Column) -> Column:
    """Text read as a finite decimal number; anything else (NaN, infinity, '7,5') is null."""
    t = _col(text)
    value = F.when(t.rlike(DECIMAL_PATTERN), F.trim(t).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def is_empty_value(text: str | Column) -> Column:
    """Null, only white space, '[]' or '{}' (a JSON array or object with nothing in it)."""
    t = _col(text)
    return (t.isNull() | t.rlike(BLANK_PATTERN)
            | F.regexp_replace(t, r"\s", "").isin("[]", "{}"))


def email_suffix(domain: str | Column) -> Column:
    """Text after the last '.', with 'gmail', 'net' and 'edu' made 'us'."""
    last = F.substring_index(_col(domain), ".", -1)
    return F.when(last.isin(*US_SUFFIX_TOKENS), F.lit("us")).otherwise(last)


def email_us_flag(domain: str | Column) -> Column:
    """1 when the lower-cased domain ends with 'gmail', 'net' or 'edu', else 0 (null too)."""
    low = F.lower(_col(domain))
    hit = F.lit(False)
    for tok in US_SUFFIX_TOKENS:
        hit = hit | low.endswith(tok)
    return F.when(hit, 1).otherwise(0).cast("int")


def os_family(os_text: str | Column) -> Column:
    """First word of the OS text ('_' read as '.') when it is a known family, else null."""
    word = F.substring_index(F.translate(_col(os_text), "_", "."), " ", 1)
    return F.when(word.isin(*OS_FAMILIES), word)


def latest_browser_flag(browser: str | Column, versions: Sequence[str] = LATEST_BROWSERS) -> Column:
    return F.when(_col(browser).isin(*versions), 1).otherwise(0).cast("int")


def browser_family(browser: str | Column) -> Column:
    """Browser family by ten ordered case-insensitive rules; the last rule that matches wins."""
    b = F.lower(_col(browser))
    chrome, android, ios = b.contains("chrome"), b.contains("android"), b.contains("ios")
    safari, mobile = b.contains("safari"), b.contains("mobile")
    ie, tablet = b.startswith("ie"), b.contains("tablet")
    rules = [
        (chrome & ~android & ~ios, "Chrome"),
        (chrome & android, "Chrome Android"),
        (chrome & ios, "Chrome iOS"),
        (safari & ~mobile, "Safari"),
        (safari & mobile, "Mobile Safari"),
        (b.contains("firefox"), "Firefox"),
        (ie & ~tablet, "Internet Explorer"),
        (b.contains("edge"), "Internet Explorer"),
        (ie & tablet, "Internet Explorer Mobile"),
        (b.startswith("samsu"), "Samsung Browser"),
    ]
    expr = None
    for cond, family in reversed(rules):
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr


def device_brand(device_info: str | Column) -> Column:
    """Brand from the device text before the first '/', by the first matching rule; else the text."""
    head = F.substring_index(_col(device_info), "/", 1)
    expr = None
    for needle, brand in DEVICE_BRAND_RULES:
        cond = head.contains(needle)
        expr = F.when(cond, F.lit(brand)) if expr is None else expr.when(cond, F.lit(brand))
    return expr.otherwise(head)


def composite_key(first: str | Column, second: str | Column, sep: str = "_",
                  missing: str = "nan") -> Column:
    """``first + sep + second`` with a null part spelled 'nan'; both null gives null."""
    a, b = _col(first), _col(second)
    return F.when(a.isNotNull() | b.isNotNull(),
                  F.concat(F.coalesce(a, F.lit(missing)), F.lit(sep), F.coalesce(b, F.lit(missing))))


def remap_values(c: str | Column, mapping: dict[str, str]) -> Column:
    """Replace listed exact values and keep every other value."""
    col = _col(c)
    expr = None
    for src, dst in mapping.items():
        expr = F.when(col == F.lit(src), F.lit(dst)) if expr is None else expr.when(col == F.lit(src), F.lit(dst))
    return col if expr is None else expr.otherwise(col)
