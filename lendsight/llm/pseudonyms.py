"""Pseudonyms for personal data that keep its format.

Numbers and dates go through a keyed Feistel network: the value is split in
two parts, and each in turn is shifted by a keyed digest of the other. That
permutes all values of a format, so equal values get equal pseudonyms across
documents, different ones stay different, and only the key leads back.
Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsight.llm.frames import fresh, with_results

# What is looked for, in this order. Each starts and ends where a longer run of
# its characters would not go on. Repeated groups are possessive: Java's matcher
# would need stack for each repetition to go back to.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![\p{L}\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\p{L}\d]|\.\d)"
DATE = r"(?<![\p{L}\d.-])(?:\d{4}-\d{2}-\d{2}(?=T\d)|(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\p{L}\d]|[.-]\d))"
PHONE = r"(?<![\p{L}\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\p{L}\d])"
CARD = r"(?<![\p{L}\d])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\p{L}\d])"
PERSONAL = "|".join((EMAIL, ADDRESS, DATE, PHONE, CARD))

ROUNDS = 8
# Dates from 1900-01-01 to 2100-05-02 are 271 * 270 days.
FIRST_DAY, DAY_PARTS = "1900-01-01", (271, 270)
# Two in five dates have a day up to 12; so many in a row never come up.
DAY_FIRST_STEPS = 64


def _digest(key: str, *values: Column) -> Column:
    """A keyed number of 60 bits."""
    hashed = F.sha2(F.concat_ws(":", F.lit(key), *values, F.lit(key)).cast("binary"), 256)
    return F.conv(F.substring(hashed, 1, 15), 16, 10).cast("long")


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """A pair (left, right) below the given sizes as another such pair, one to one."""
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"),
                     left_size.cast("long").alias("m"), right_size.cast("long").alias("n"))

    def half_round(pair: Column, number: Column) -> Column:
        shift = _digest(key, number, pair["b"], pair["m"], pair["n"]) % pair["m"]
        return F.struct(pair["b"].alias("a"), ((pair["a"] + shift) % pair["m"]).alias("b"),
                        pair["n"].alias("m"), pair["m"].alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, half_round)


def permute_digits(digits: Column, key: str) -> Column:
    """A string of 2 to 36 digits as another one of the same length, one to one."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda count: F.rpad(F.lit("1"), count + 1, "0").cast("long")
    pair = permute(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), size(half), size(n - half), key)
    return F.concat(F.lpad(pair["a"].cast("string"), half, "0"), F.lpad(pair["b"].cast("string"), n - half, "0"))


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced one by one, and all else in place."""
    def character(i: Column) -> Column:
        own = F.substr(value, i, F.lit(1))
        place = F.length(_only_digits(F.substr(value, F.lit(1), i)))
        return F.when(own.between("0", "9"), F.substr(digits, place, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), character), "")


def _check_digit_fits(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def card_pseudonym(value: Column, key: str) -> Column:
    """A card number whose check digit is right becomes another such number; others stay."""
    digits = _only_digits(value)
    body = permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), f"{key}:card")
    checks = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(body, c.cast("string")))
    valid = F.element_at(F.filter(checks, _check_digit_fits), 1)
    return F.when(_check_digit_fits(digits), _with_digits(value, valid)).otherwise(value)


def phone_pseudonym(value: Column, key: str) -> Column:
    """The last ten digits are permuted; a country code before them stays."""
    digits = _only_digits(value)
    code = F.substr(digits, F.lit(1), F.length(digits) - 10)
    return _with_digits(value, F.concat(code, permute_digits(F.substring(digits, -10, 10), f"{key}:phone")))


def address_pseudonym(value: Column, key: str) -> Column:
    """An IPv4 address becomes another one; four numbers that are none stay."""
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("int"))
    pair = permute(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), f"{key}:address")
    octets = [F.floor(pair["a"] / 256), pair["a"] % 256, F.floor(pair["b"] / 256), pair["b"] % 256]
    return F.when(F.forall(parts, lambda part: part < 256), F.concat_ws(".", *[o.cast("string") for o in octets])).otherwise(value)


def date_pseudonym(value: Column, key: str) -> Column:
    """A date from 1900-01-01 to 2100-05-02 becomes another one in the same style; others stay.

    With slashes the month comes first, unless only the day can.
    """
    first, second = DAY_PARTS

    def permuted(day: Column) -> Column:
        pair = permute(F.floor(day / second), day % second, F.lit(first), F.lit(second), f"{key}:date")
        return pair["a"] * second + pair["b"]

    def date(day: Column) -> Column:
        return F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))

    def day_leads(day: Column) -> Column:
        return F.dayofmonth(date(day)) > 12

    out = value
    for pattern, style in (("____-__-__", "yyyy-MM-dd"), ("__.__.____", "dd.MM.yyyy"),
                           ("__/__/____", "dd/MM/yyyy"), ("__/__/____", "MM/dd/yyyy")):
        day = F.datediff(F.try_to_timestamp(value, F.lit(style)), F.lit(FIRST_DAY).cast("date"))
        known = value.like(pattern) & day.between(0, first * second - 1)
        other = permuted(day)
        if style == "dd/MM/yyyy":
            # Permuted on until the day can't be read as a month again, so that
            # no date with the month first has the same pseudonym.
            known &= day_leads(day)
            other = F.aggregate(F.sequence(F.lit(1), F.lit(DAY_FIRST_STEPS)), other,
                                lambda at, _: F.when(day_leads(at), at).otherwise(permuted(at)))
        out = F.when(known, F.date_format(date(other), style)).otherwise(out)
    return out


def email_pseudonym(value: Column, key: str) -> Column:
    """The name before the @ becomes ``user`` and a keyed number; the domain stays."""
    number = F.lpad(_digest(f"{key}:email", F.lower(value)).cast("string"), 19, "0")
    return F.concat(F.lit("user"), number, F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``."""
    return (F.when(value.contains("@"), email_pseudonym(value, key))
            .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), address_pseudonym(value, key))
            .when(value.rlike(f"^(?:{DATE})$"), date_pseudonym(value, key))
            .when(value.rlike(f"^(?:{PHONE})$"), phone_pseudonym(value, key))
            .otherwise(card_pseudonym(value, key)))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """All rows of ``docs`` with personal data in ``text`` replaced, and ``n_replaced``.

    Covers e-mail addresses, IPv4 addresses, dates, phone numbers and card
    numbers. What only looks like one, such as a number with a wrong check
    digit, stays. Null texts stay null. ``key`` is the secret that the
    pseudonyms depend on. An input column ``n_replaced`` is replaced.
    """
    found, other, count = fresh(docs, "found", "other", "n_replaced")
    marked = (docs.withColumn(found, F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)))
              .withColumn(other, F.transform(found, lambda value: pseudonym(value, key))))
    rest = F.split("text", PERSONAL, -1)
    # One more stretch of other text than there are matches.
    joined = F.array_join(F.zip_with(rest, F.col(other), lambda text, value: F.concat(text, F.coalesce(value, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip(F.col(found).alias("a"), F.col(other).alias("b")), lambda v: v["a"] != v["b"]))
    marked = (marked.withColumn("text", F.when(F.size(found) > 0, joined).otherwise(F.col("text")))
              .withColumn(count, F.when(F.size(found) > 0, changed).otherwise(0).cast("long")))
    return with_results(marked, docs, {count: "n_replaced"})
