"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Values are found by their format, validated (check digits, ranges, calendar)
and replaced through a keyed Feistel permutation of that format's values.  The
same value gets the same pseudonym in every document, two values never share
one, and the result is again valid: a card number passes its check digit, a
date exists.  Text around the values stays byte for byte.

Everything is built from SQL functions.  Whoever can read the query plan can
read the key.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_risk.llm.tables import read_table

KEY_SETTING = "spark.wager_risk.pseudonymKey"
ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
#: Year first, or day and month in either order before the year.
_DATES = "|".join(
    [rf"(?:19|20)\d\d{s}(?:0[1-9]|1[0-2]){s}(?:0[1-9]|[12]\d|3[01])" for s in ("-", "/", r"\.")]
    + [rf"{_DAY}{s}{_DAY}{s}(?:19|20)\d\d" for s in ("-", "/", r"\.")]
)
#: Java patterns by kind of value, in the order in which they are tried.
FORMATS = {
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9][\w.+%-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,126}[A-Za-z]{2,}",
    "phone": r"(?<!\w)(?<!\d\.)(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]|\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?)\d{4}(?!\d)",
    "foreign_phone": r"(?<!\w)\+[2-9](?:(?:[ .-]|\) ?| ?\()?\d){7,14}(?!\d)",
    "ip": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "date": rf"(?<![\w-])(?<!\d[./])(?:{_DATES})(?![\d-])",
    "social_security": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
}
_NUMBERS = "|".join(pattern for kind, pattern in FORMATS.items() if kind != "email")
#: All but e-mail addresses start with a digit, a plus sign or a bracket, which is quick to look for.
ANY_FORMAT = rf"(?=[0-9+(])(?:{_NUMBERS})|{FORMATS['email']}"
FIRST_DAY = "1900-01-01"
#: 73,049 days from 1900 to 2099, as a product for the two halves.
DAY_HALVES = (17, 4297)


def _noise(key: str, kind: str, round_: Column, half: Column) -> Column:
    """128 hexadecimal digits that depend on the key and one half."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(kind), round_.cast("string"), half.cast("string"), F.lit(key)), 512)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` a single time however often it occurs there."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _number(hexadecimal: Column) -> Column:
    return F.conv(hexadecimal, 16, 10).cast("long")


def permute_number(value: Column, halves: tuple[int, int], key: str, kind: str) -> Column:
    """Permute the numbers 0 to ``halves[0] * halves[1] - 1``."""
    high, low = halves

    def step(state: Column, round_: Column) -> Column:
        moved = F.pmod(state["left"] + _number(F.substring(_noise(key, kind, round_, state["right"]), 1, 15)), F.lit(high))

        def finish(left: Column) -> Column:
            noise = _number(F.substring(_noise(key, kind + "'", round_, left), 1, 15))
            return F.struct(left.alias("left"), F.pmod(state["right"] + noise, F.lit(low)).alias("right"))

        return _once(moved, finish)

    start = F.struct(
        F.floor(value / low).cast("long").alias("left"), F.pmod(value.cast("long"), F.lit(low)).cast("long").alias("right")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, step, lambda s: s["left"] * low + s["right"]
    )


def _shift(half: Column, noise: Column) -> Column:
    """Move each letter and digit on within its own kind by the matching part of ``noise``."""

    def moved(place: Column) -> Column:
        character = F.substr(half, place, F.lit(1))
        by = _number(F.substr(noise, F.pmod(place - 1, F.lit(32)) * 4 + 1, F.lit(4)))
        code = F.ascii(character)

        def within(first: int, size: int) -> Column:
            return F.char(F.pmod(code - first + by, F.lit(size)) + first)

        return (
            F.when(code.between(48, 57), within(48, 10))
            .when(code.between(97, 122), within(97, 26))
            .when(code.between(65, 90), within(65, 26))
            .otherwise(character)
        )

    places = F.when(F.length(half) > 0, F.sequence(F.lit(1), F.length(half))).otherwise(F.array().cast("array<int>"))
    return F.array_join(F.transform(places, moved), "")


def permute_characters(value: Column, key: str, kind: str) -> Column:
    """Permute the strings with the same pattern of letters, digits and other signs."""

    def step(state: Column, round_: Column) -> Column:
        # The halves swap places, so an even number of rounds puts them back.
        moved = _once(_noise(key, kind, round_, state["right"]), lambda noise: _shift(state["left"], noise))
        return F.struct(state["right"].alias("left"), moved.alias("right"))

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(
        F.substr(value, F.lit(1), middle).alias("left"), F.substr(value, middle + 1, F.length(value)).alias("right")
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.concat(s["left"], s["right"]))


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose last digit is the check digit."""

    def weighted(place: Column) -> Column:
        digit = F.substr(digits, place, F.lit(1)).cast("int")
        doubled = F.pmod(F.length(digits) - place, F.lit(2)) == 1
        return F.when(doubled, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weighted), F.lit(0), lambda a, b: a + b)


def _refill(template: Column, digits: Column) -> Column:
    """Put ``digits`` in place of the digits of ``template``, in order."""

    def put(state: Column, character: Column) -> Column:
        is_digit = character.between("0", "9")
        return F.struct(
            F.concat(
                state["text"], F.when(is_digit, F.substr(digits, state["used"] + 1, F.lit(1))).otherwise(character)
            ).alias("text"),
            (state["used"] + is_digit.cast("int")).alias("used"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    return F.aggregate(F.split(template, ""), start, put, lambda s: s["text"])


def _card(value: Column, key: str) -> Column:
    """Keep the first digit (the kind of issuer), permute the rest, and set a new check digit."""

    def check_digit(body: Column) -> Column:
        return F.pmod(-_check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")

    def moved(digits: Column) -> Column:
        inner = permute_characters(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card")
        whole = _once(F.concat(F.substring(digits, 1, 1), inner), lambda body: F.concat(body, check_digit(body)))
        valid = F.pmod(_check_sum(digits), F.lit(10)) == 0
        return F.when(valid, _once(whole, lambda new: _refill(value, new))).otherwise(value)

    return _once(F.regexp_replace(value, r"\D", ""), moved)


def _phone(value: Column, key: str) -> Column:
    """Permute all digits but the country's and the leading digits of area and exchange."""

    def moved(digits: Column) -> Column:
        own = F.substr(digits, F.length(digits) - 9, F.lit(10))
        inner = permute_characters(F.concat(F.substring(own, 2, 2), F.substring(own, 5, 6)), key, "phone")
        whole = _once(
            inner,
            lambda new: F.concat(
                F.substr(digits, F.lit(1), F.length(digits) - 9), F.substring(new, 1, 2), F.substring(own, 4, 1), F.substring(new, 3, 6)
            ),
        )
        return _once(whole, lambda new: _refill(value, new))

    return _once(F.regexp_replace(value, r"\D", ""), moved)


def _foreign_phone(value: Column, key: str) -> Column:
    """Keep the first three digits, which hold the country's, and permute the rest."""

    def moved(digits: Column) -> Column:
        inner = permute_characters(F.substr(digits, F.lit(4), F.length(digits)), key, "foreign_phone")
        return _once(F.concat(F.substring(digits, 1, 3), inner), lambda new: _refill(value, new))

    return _once(F.regexp_replace(value, r"\D", ""), moved)


def _ip(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda a, x: a * 256 + x.cast("long"))

    def octets(moved: Column) -> Column:
        return F.concat_ws(".", *(F.shiftright(moved, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)))

    return _once(permute_number(number, (1 << 16, 1 << 16), key, "ip"), octets)


def _date(value: Column, key: str) -> Column:
    """Permute the days; the order of the parts, their leading zeros and the sign between them stay.

    Before a year, dots mean day first and other signs month first, if that
    gives a date.  Dates in the other order have a day over 12.  All days over 12
    are permuted among themselves, so a date has one pseudonym in every order.
    """
    first_day = F.lit(FIRST_DAY).cast("date")

    def moved(day: Column) -> Column:
        return F.date_add(first_day, permute_number(F.datediff(day, first_day), DAY_HALVES, key, "date").cast("int"))

    def moved_alike(day: Column) -> Column:
        # Two fifths of all days are up to the 12th, so a few steps are enough.
        late = F.dayofmonth(day) > 12
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(64)), moved(day), lambda d, _: F.when((F.dayofmonth(d) > 12) == late, d).otherwise(moved(d))
        )

    short = F.length(value) < 10

    def written(order: str) -> Column:
        two_digits = re.sub(r"\b([dM])\b", r"\1\1", order)

        def write(day: Column) -> Column:
            new = F.date_format(day, two_digits)
            return F.when(short, F.date_format(day, order)).otherwise(new) if order != two_digits else new

        return _once(F.try_to_date(value, order), lambda day: F.when(day.isNotNull(), _once(moved_alike(day), write)))

    result = value
    for sign in "-/.":
        day_first, month_first = f"d{sign}M{sign}yyyy", f"M{sign}d{sign}yyyy"
        orders = [day_first, month_first] if sign == "." else [month_first, day_first]
        result = F.when(value.rlike(rf"^\d{{4}}[{sign}]"), F.coalesce(written(f"yyyy{sign}MM{sign}dd"), value)).otherwise(result)
        result = F.when(value.rlike(rf"^\d\d?[{sign}]"), F.coalesce(*map(written, orders), value)).otherwise(result)
    return result


def _social_security(value: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups 01 to 99 and serials 0001 to 9999 are valid."""
    area, group, serial = (F.element_at(F.split(value, "-"), k).cast("long") for k in (1, 2, 3))
    number = ((area - 1 - (area > 666).cast("long")) * 99 + group - 1) * 9999 + serial - 1

    def written(moved: Column) -> Column:
        place = F.floor(moved / (99 * 9999)) + 1
        return F.format_string(
            "%03d-%02d-%04d",
            (place + (place > 665).cast("long")).cast("long"),
            F.pmod(F.floor(moved / 9999), F.lit(99)).cast("long") + 1,
            F.pmod(moved, F.lit(9999)).cast("long") + 1,
        )

    return _once(permute_number(number, (898 * 99, 9999), key, "social_security"), written)


def _email(value: Column, key: str) -> Column:
    """Permute the part before the @; the host stays."""
    return F.concat(
        permute_characters(F.substring_index(value, "@", 1), key, "email"), F.lit("@"), F.substring_index(value, "@", -1)
    )


RULES = {
    "email": _email, "phone": _phone, "foreign_phone": _foreign_phone, "ip": _ip, "date": _date,
    "social_security": _social_security, "card": _card,
}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value in one of ``FORMATS``; other strings stay as they are."""
    choices = [(value.rlike(f"^(?:{FORMATS[kind]})$"), rule(value, key)) for kind, rule in RULES.items()]
    first, *rest = choices
    return reduce(lambda chain, choice: chain.when(*choice), rest, F.when(*first)).otherwise(value)


def replace_personal_values(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with its columns, personal values in ``text`` replaced.

    NULL and empty texts stay, and so do values that fail validation.  Repeated
    rows come out alike.  Rows are handled one by one, without a shuffle.
    """
    found = F.regexp_extract_all("text", F.lit(ANY_FORMAT), F.lit(0))
    source = docs.select(F.struct("*").alias("row"), F.when(F.col("text").rlike("[0-9@]"), found).alias("found"))
    between = F.split(F.col("row.text"), ANY_FORMAT, -1)
    changed = F.array_join(
        F.zip_with(
            between, F.transform("found", lambda v: pseudonym(v, key)), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))
        ),
        "",
    )
    text = F.when(F.size("found") > 0, changed).otherwise(F.col("row.text"))
    return source.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def session_key(spark: SparkSession) -> str:
    """The key set for the session, or a new one: then values are linked within one run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``text`` of every document, without its personal values."""
    return replace_personal_values(read_table(spark, folder, "documents").select("doc_id", "text"), session_key(spark))
