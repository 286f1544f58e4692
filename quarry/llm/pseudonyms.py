"""Format-preserving pseudonyms for personal data in texts.

Phone, card and identity numbers, network addresses, dates and e-mail names are validated
by their format and replaced by another valid value of that format. A keyed Feistel
permutation picks it, so equal values keep one pseudonym in all documents, different
values never share one, and the key's owner can reverse it. Card numbers with a wrong
check digit are no cards and stay, as do days that the calendar lacks.
"""

from __future__ import annotations

import calendar
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import let
from quarry.session import shared_root

ROUNDS = 8
KEY_SETTING = "quarry.pseudonym.key"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR, _MONTH, _DAY = r"(?:19|20)\d\d", r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|[12]\d|3[01])"
_MONTH_FIRST = r"(?:0?[1-9]|1[0-2])/(?:1[3-9]|2\d|3[01])/"  # told from day-first dates by a day above 12
# Formats in order of precedence; a value ends where its format does.
FORMATS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "address": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "date": rf"(?<![\d./-])(?:{_YEAR}-{_MONTH}-{_DAY}|"
            rf"(?:(?:{_DAY}|[1-9])[./](?:{_MONTH}|[1-9])[./]|{_MONTH_FIRST}){_YEAR})(?![./-]?\d)",
    "phone": r"(?<![\d+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|"
             r"\+[1-9](?:[ .-]?\(?\d\)?){7,14})(?!\d)|(?<![\w.,+-])[2-9]\d{9}(?![\w-]|[.,]\d)",
    "identity": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\d)",
}
ANY_FORMAT = "|".join(FORMATS.values())

# Telephone country codes of one and two digits; all others have three.
_COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# 1901 to 2096 are whole leap-year cycles: their dates are permuted among themselves, and so are
# those of the four common years around them.
_CYCLE_YEARS, _CYCLES, _EDGE_YEARS = (1901, 1902, 1903, 1904), 49, (1900, 2097, 2098, 2099)


def permuted(value: Column, left, right, key: str, kind: Column) -> Column:
    """A keyed permutation of the whole numbers from 0 to ``left * right - 1``, one for each ``kind``.

    Each round adds a keyed digest of one half to the other half and swaps them.
    """
    left, right = (x if isinstance(x, Column) else F.lit(x).cast("long") for x in (left, right))

    def one_round(x: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), kind, i, x % right, F.lit(key)), 256)
        add = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return left * (x % right) + (F.call_function("div", x, right) + add % left) % left
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), value.cast("long"), one_round)


def _permuted_text(text: Column, base: int, key: str, kind: Column) -> Column:
    """A text of digits in ``base`` as another one of the same length (up to 18 decimal digits)."""
    def permute(t: Column) -> Column:
        half = F.call_function("div", F.length(t), F.lit(2))
        left = F.when(F.length(t) == 1, F.lit(2 if base == 10 else 6)).otherwise(F.pow(F.lit(base), half)).cast("long")
        right = F.when(F.length(t) == 1, F.lit(5 if base == 10 else 6)).otherwise(
            F.pow(F.lit(base), F.length(t) - half)).cast("long")
        number = permuted(F.conv(t, base, 10), left, right, key, F.concat_ws("|", kind, F.length(t)))
        return F.lpad(F.lower(F.conv(number.cast("string"), 10, base)), F.length(t), F.lit("0"))
    return let(text, permute)


def _refilled(value: Column, characters: Column, other: str) -> Column:
    """``value`` with ``characters`` in its places, leaving those that match ``other`` as they are."""
    def place(c: Column, i: Column) -> Column:
        at = F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), other, ""))
        return F.when(c.rlike(other), c).otherwise(F.substring(characters, at, F.lit(1)))
    return F.array_join(F.transform(F.split(value, ""), place), "")


def _check_digit(digits: Column) -> Column:
    """The digit that makes ``digits`` a valid card number."""
    def doubled(c: Column, i: Column) -> Column:
        d = c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)
    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), doubled), F.lit(0), lambda a, d: a + d)
    return (10 - total % 10) % 10


def _digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid(value: Column) -> Column:
    """Whether a value of any format is more than a number as long as a card's: its check digit is right."""
    def right(digits: Column) -> Column:
        return _check_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1)).cast("int")
    return ~value.rlike(f"^(?:{FORMATS['card']})$") | let(_digits_of(value), right)


def _card(value: Column, key: str) -> Column:
    """Permutes all digits but the last, which becomes the new check digit."""
    def fill(digits: Column) -> Column:
        body = F.substring(digits, F.lit(1), F.length(digits) - 1)
        return let(_permuted_text(body, 10, key, F.lit("card")), lambda new: _refilled(
            value, F.concat(new, _check_digit(new).cast("string")), "[^0-9]"))
    return F.when(_is_valid(value), let(_digits_of(value), fill)).otherwise(value)


def _digits(value: Column, before: Column, key: str, kind: str) -> Column:
    """Permutes all digits but the first ``before``, such as a country code."""
    def fill(digits: Column) -> Column:
        new = _permuted_text(F.substring(digits, before + 1, F.length(digits)), 10, key, F.lit(kind))
        return let(F.concat(F.substring(digits, F.lit(1), before), new), lambda d: _refilled(value, d, "[^0-9]"))
    return let(_digits_of(value), fill)


def _phone(value: Column, key: str) -> Column:
    """A number of the same country; numbers without any mark never begin with 0 or 1."""
    def unmarked(number: Column) -> Column:
        return (permuted(number.cast("long") - 2_000_000_000, 80_000, 100_000, key, F.lit("unmarked phone"))
                + 2_000_000_000).cast("string")
    country = F.length(F.regexp_extract(_digits_of(value), _COUNTRY, 0))
    return (F.when(value.rlike("^[0-9]+$"), unmarked(value))
            .when(value.startswith("+"), _digits(value, country, key, "phone"))
            .otherwise(_digits(value, F.lit(0), key, "phone")))


def _address(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda a, part: a * 256 + part.cast("long"))
    return let(permuted(number, 1 << 16, 1 << 16, key, F.lit("address")), lambda n: F.concat_ws(
        ".", *[F.shiftright(n, bits) % 256 for bits in (24, 16, 8, 0)]))


def _days(years: tuple[int, ...], day_width: int, month_width: int, month_first: bool) -> Column:
    """The days of four years, counted from 0, that can be written with parts of these widths."""
    dates = [(month, day) for year in years for month in range(1, 13)
             for day in range(1, calendar.monthrange(year, month)[1] + 1)]
    return F.lit([i for i, (month, day) in enumerate(dates) if day < 10 ** day_width and month < 10 ** month_width
                  and (day > 12 or not month_first)])


def _date(value: Column, key: str) -> Column:
    """Another day that fills the same layout; a day that the calendar lacks stays."""
    iso = F.substring(value, 5, 1) == "-"
    parts = F.split(value, "[./-]")
    month_first = ~iso & (F.get(parts, 1).cast("int") > 12)
    year = F.when(iso, F.get(parts, 0)).otherwise(F.get(parts, 2))
    month = F.when(iso | ~month_first, F.get(parts, 1)).otherwise(F.get(parts, 0))
    day = F.when(iso, F.get(parts, 2)).when(month_first, F.get(parts, 1)).otherwise(F.get(parts, 0))
    edge = year.cast("int").isin(*_EDGE_YEARS)
    layout = F.concat_ws("|", F.length(day), F.length(month), month_first, edge)
    choices = F.lit(None)
    for at_edge, years in ((False, _CYCLE_YEARS), (True, _EDGE_YEARS)):
        for widths in ((2, 2, False), (1, 2, False), (2, 1, False), (1, 1, False), (2, 2, True), (2, 1, True)):
            name = "|".join(str(x).lower() for x in (*widths, at_edge))
            choices = F.when(layout == name, _days(years, *widths)).otherwise(choices)

    def start(is_1900: Column) -> Column:
        """Day 0 of the count: 1900 has its days 0 to 364, and those of 2097 follow."""
        return F.when(~edge, F.lit("1901-01-01")).when(is_1900, F.lit("1900-01-01")).otherwise(F.lit("2096-01-02")).cast("date")

    def move(days: Column) -> Column:
        number = F.datediff(F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")).try_cast("date"),
                            start(year == "1900"))
        place = F.call_function("div", number, F.lit(1461)) * F.size(days) + F.array_position(days, number % 1461) - 1
        left, right = F.when(edge, 4).otherwise(_CYCLES), F.when(edge, F.size(days) / 4).otherwise(F.size(days))
        new = permuted(place, left.cast("long"), right.cast("long"), key, F.concat_ws("|", F.lit("date"), layout))
        moved = let(new, lambda n: F.call_function("div", n, F.size(days)) * 1461
                    + F.get(days, (n % F.size(days)).cast("int")))
        return let(moved, lambda n: F.date_add(start(n < 365), n.cast("int")))

    def write(d: Column) -> Column:
        new_day = F.lpad(F.dayofmonth(d).cast("string"), F.length(day), F.lit("0"))
        new_month = F.lpad(F.month(d).cast("string"), F.length(month), F.lit("0"))
        digits = (F.when(iso, F.date_format(d, "yyyyMMdd"))
                  .when(month_first, F.concat(new_month, new_day, F.date_format(d, "yyyy")))
                  .otherwise(F.concat(new_day, new_month, F.date_format(d, "yyyy"))))
        return F.when(d.isNotNull(), let(digits, lambda x: _refilled(value, x, "[^0-9]")))
    return F.coalesce(let(let(choices, move), write), value)


def _email(value: Column, key: str) -> Column:
    """Permutes the letters and digits of the name, 11 at a time; domains stay, case is dropped."""
    name, domain = F.substring_index(F.lower(value), "@", 1), F.substring_index(F.lower(value), "@", -1)

    def fill(letters: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(letters), F.lit(1)), F.lit(11))
        new = F.transform(starts, lambda i: _permuted_text(
            F.substring(letters, i, F.lit(11)), 36, key,
            F.concat_ws("|", F.lit("email"), domain, F.substring(letters, F.lit(1), i - 1))))
        return F.when(letters == "", value).otherwise(F.concat(
            let(F.array_join(new, ""), lambda n: _refilled(name, n, "[^a-z0-9]")), F.lit("@"), domain))
    return let(F.regexp_replace(name, "[^a-z0-9]", ""), fill)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that has one of the ``FORMATS``."""
    def is_a(kind: str) -> Column:
        return value.rlike(f"^(?:{FORMATS[kind]})$")
    return (F.when(value.contains("@"), _email(value, key))
            .when(is_a("address"), _address(value, key))
            .when(is_a("date"), _date(value, key))
            .when(is_a("phone"), _phone(value, key))
            .when(is_a("identity"), _digits(value, F.lit(0), key, "identity"))
            .otherwise(_card(value, key)))


def pseudonymised(text: Column, key: str) -> Column:
    """The text with each value of a known format replaced by its pseudonym; null stays null."""
    parts = F.split(text, ANY_FORMAT, -1)
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY_FORMAT), F.lit(0)), lambda v: pseudonym(v, key))
    woven = F.array_join(F.flatten(F.zip_with(parts, values, lambda part, value: F.array(part, value))), "")
    return F.when(text.rlike("[0-9@]"), woven).otherwise(text)


def with_pseudonyms(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The input with pseudonyms in ``text_col``; all other columns, rows and their order of columns stay.

    Empty texts and texts without such values stay as they are. Rows are treated one by
    one, so nulls, repeated rows and any further columns pass through.
    """
    return docs.withColumn(text_col, pseudonymised(F.col(text_col), key))


def secret_key(spark: SparkSession) -> str:
    """The key in the setting ``quarry.pseudonym.key``; without one, a random key kept in the shared folder.

    Who can read that folder can reverse the pseudonyms, so set a key where others read it.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if key:
        return key
    path = f"{shared_root(spark)}/pseudonym-key"
    spark.range(1).select(F.lit(secrets.token_hex(32)).alias("value")).write.mode("ignore").text(path)
    return spark.read.text(path).where("value <> ''").first()["value"]


def documents_with_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms for the personal data in its text, and how many values it held."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = F.when(F.col("text").rlike("[0-9@]"), F.size(F.filter(F.regexp_extract_all(
        "text", F.lit(ANY_FORMAT), F.lit(0)), _is_valid))).otherwise(0)
    return with_pseudonyms(docs.withColumn("n_values", found), secret_key(spark)).select(
        "doc_id", "text", "n_values", "lang", "source")
