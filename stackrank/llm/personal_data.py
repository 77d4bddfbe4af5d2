"""Pseudonyms for personal data in texts, in the format of the original.

Numbers and dates are checked (card and account check digits, octets, calendar) and then permuted by a keyed
Feistel network within their own format: a card number becomes another valid card number of that length, a date
another date of its century. The permutation depends on the key and the kind of value only, so equal values get
equal pseudonyms in all documents, and different values never share one. E-mail addresses and credentials have no
fixed number format; they get keyed digests. Everything runs as Spark column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Length in days of the centuries 1801-1900, 1901-2000, 2001-2100 and 2101-2200, as products of two factors.
CENTURIES = {18: (92, 397), 19: (75, 487), 20: (92, 397), 21: (92, 397)}


def _number(digits: Column) -> Column:
    return digits.cast("decimal(20,0)").cast("long")


def _feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, tag: Column) -> Column:
    """Permutes pairs (left, right) with 0 <= left < left_size and 0 <= right < right_size."""

    def mix(i: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), tag, i.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def step(state: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(((state.l + mix(i, state.r)) % left_size).alias("l"), state.r.alias("r"))).otherwise(
            F.struct(state.l.alias("l"), ((state.r + mix(i, state.l)) % right_size).alias("r"))
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def permute_digits(digits: Column, key: str, tag: str) -> Column:
    """Another string of as many digits (2 to 36), by a permutation of all strings of that length."""
    size = F.length(digits)
    half = (size / 2).cast("int")
    power = lambda n: F.pow(F.lit(10.0), n).cast("long")
    halves = F.struct(F.substr(digits, F.lit(1), half).alias("l"), F.substr(digits, half + 1, size - half).alias("r"))
    mixed = _feistel(_number(halves.l), _number(halves.r), power(half), power(size - half), key, F.concat(F.lit(tag), size.cast("string")))
    return F.transform(F.array(mixed), lambda m: F.concat(F.lpad(m.l.cast("string"), half, "0"), F.lpad(m.r.cast("string"), size - half, "0")))[0]


def _fill(pattern: Column, digits: Column) -> Column:
    """`pattern` with its digits replaced by `digits`, one after another."""
    place = F.struct(F.lit("").alias("out"), F.lit(1).alias("i"))

    def put(state: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        return F.struct(F.concat(state.out, F.when(digit, F.substr(digits, state.i, F.lit(1))).otherwise(c)).alias("out"), (state.i + digit.cast("int")).alias("i"))

    return F.aggregate(F.split(pattern, ""), place, put, lambda s: s.out)


def _luhn_sum(digits: Column) -> Column:
    """Luhn's sum modulo 10, where the last digit counts once and the one before it twice."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(c == "", 0).otherwise(c.cast("int")) * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10


def _is_card(found: Column) -> Column:
    return (_luhn_sum(_digits(found)) == 0) & ~_digits(found).rlike("^0+$")


def _card(found: Column, key: str) -> Column:
    digits = _digits(found)
    body = permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    return F.transform(F.array(body), lambda b: _fill(found, F.concat(b, ((10 - _luhn_sum(F.concat(b, F.lit("0")))) % 10).cast("string"))))[0]


def _remainder_97(account: Column) -> Column:
    """The account number, with its first four characters last and letters as 10 to 35, modulo 97."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), lambda r, c: (r * F.when(c.rlike("[0-9]"), 10).otherwise(100) + value(c)) % 97)


def _is_account(found: Column) -> Column:
    return _remainder_97(F.replace(found, F.lit(" "), F.lit(""))) == 1


def _account(found: Column, key: str) -> Column:
    plain = F.replace(found, F.lit(" "), F.lit(""))
    rest = F.substr(plain, F.lit(5))
    fresh = F.when(F.length(_digits(rest)) >= 2, _fill(rest, permute_digits(_digits(rest), key, "account"))).otherwise(rest)
    number = F.transform(F.array(fresh), lambda b: F.concat(F.lpad((98 - _remainder_97(F.concat(F.substr(plain, F.lit(1), F.lit(2)), F.lit("00"), b))).cast("string"), 2, "0"), b))[0]
    spaced = F.regexp_replace(found, "[A-Z0-9]", "0")
    return _letters_back(spaced, F.concat(F.substr(plain, F.lit(1), F.lit(2)), number))


def _letters_back(spaced: Column, characters: Column) -> Column:
    """`characters` with the spaces of the original between them."""
    return _fill(spaced, characters)


def _phone(found: Column, key: str) -> Column:
    """All digits but the first change, so that a country code keeps its region and no number starts with 0."""
    digits = _digits(found)
    return _fill(found, F.concat(F.substr(digits, F.lit(1), F.lit(1)), permute_digits(F.substr(digits, F.lit(2)), key, "phone")))


def _is_phone(found: Column) -> Column:
    return F.length(_digits(found)).between(10, 15)


def _is_security_number(found: Column) -> Column:
    return ~found.rlike(r"^(000|666|9)|-00-|-0000$")


def _security_number(found: Column, key: str) -> Column:
    """Area 001 to 899 but 666, group 01 to 99, serial 0001 to 9999."""
    part = F.split(found, "-")
    area = part[0].cast("int")
    left = (area - 1 - (area > 666).cast("int")) * 99 + part[1].cast("int") - 1
    mixed = _feistel(left, part[2].cast("int") - 1, F.lit(898 * 99), F.lit(9999), key, F.lit("security"))

    def written(m: Column) -> Column:
        index = (m.l / 99).cast("int") + 1
        return F.format_string("%03d-%02d-%04d", index + (index >= 666).cast("int"), m.l % 99 + 1, m.r + 1)

    return F.transform(F.array(mixed), written)[0]


def _is_address(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda o: o.cast("int") <= 255)


def _address(found: Column, key: str) -> Column:
    octet = F.transform(F.split(found, r"\."), lambda o: o.cast("int"))
    mixed = _feistel(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], F.lit(65536), F.lit(65536), key, F.lit("address"))
    high, low = (lambda x: (x / 256).cast("int").cast("string")), (lambda x: (x % 256).cast("string"))
    return F.transform(F.array(mixed), lambda m: F.concat_ws(".", high(m.l), low(m.l), high(m.r), low(m.r)))[0]


def _day(found: Column) -> Column:
    """The date of yyyy-mm-dd, dd.mm.yyyy, or dd/mm/yyyy if there is one, else mm/dd/yyyy; null if there is none."""
    orders = ("yyyy-M-d", "d.M.yyyy", "d/M/yyyy", "M/d/yyyy")
    return F.coalesce(*[F.try_to_timestamp(found, F.lit(order)).cast("date") for order in orders])


def _century(day: Column) -> Column:
    return ((F.year(day) - 1) / 100).cast("int")


def _is_date(found: Column) -> Column:
    return F.coalesce(_century(_day(found)).isin(list(CENTURIES)), F.lit(False))


def _date(found: Column, key: str) -> Column:
    def moved(day: Column) -> Column:
        century = _century(day)
        first = F.make_date(century * 100 + 1, F.lit(1), F.lit(1))
        days = F.datediff(day, first)
        long = century == 19
        a, b = (F.when(long, CENTURIES[19][i]).otherwise(CENTURIES[20][i]) for i in (0, 1))
        mixed = _feistel((days / b).cast("int"), days % b, a, b, key, F.concat(F.lit("date"), century.cast("string")))
        return F.transform(F.array(mixed), lambda m: F.date_add(first, (m.l * b + m.r).cast("int")))[0]

    def written(day: Column) -> Column:
        month_first = found.contains("/") & F.try_to_timestamp(found, F.lit("d/M/yyyy")).isNull()
        return (
            F.when(found.contains("-"), F.date_format(day, "yyyy-MM-dd"))
            .when(found.contains("."), F.date_format(day, "dd.MM.yyyy"))
            .when(month_first, F.date_format(day, "MM/dd/yyyy"))
            .otherwise(F.date_format(day, "dd/MM/yyyy"))
        )

    return F.transform(F.transform(F.array(_day(found)), moved), written)[0]


def _digest(found: Column, key: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lower(found)), 256)


def _email(found: Column, key: str) -> Column:
    return F.concat(F.lit("u"), F.substring(_digest(found, key), 1, 16), F.lit("@mail.example"))


def _credential(found: Column, key: str) -> Column:
    """The name and the sign before the value stay; the value becomes as many hexadecimal digits."""
    value = F.regexp_extract(found, r"[\w+/-]+$", 0)
    return F.concat(F.substr(found, F.lit(1), F.length(found) - F.length(value)), F.rpad(F.lit(""), F.greatest(F.length(value) - 64, F.lit(0)), "0"), F.substr(_digest(value, key), F.lit(1), F.length(value)))


class Kind(NamedTuple):
    """A kind of personal data: where it may stand, what makes it valid, and its pseudonym."""

    pattern: str
    valid: Callable[[Column], Column] | None
    pseudonym: Callable[[Column, str], Column]


KINDS = {
    "email": Kind(r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+", None, _email),
    "credential": Kind(r"(?i:\b(?:token|secret|password|api_?key|access_?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?)[\w+/-]{16,}", None, _credential),
    "address": Kind(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", _is_address, _address),
    "date": Kind(r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4})(?![\w]|[./-]\d)", _is_date, _date),
    "security": Kind(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w]|-\d)", _is_security_number, _security_number),
    "account": Kind(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", _is_account, _account),
    "phone": Kind(r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)", _is_phone, _phone),
    "card": Kind(r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w]|-\d)", _is_card, _card),
}
#: Kinds whose end shows only by their check digits, as another number or word may follow (an expiry date, a currency).
CHECKED = ("account", "card")
OTHERS = "|".join(kind.pattern for name, kind in KINDS.items() if name not in CHECKED)
_ACCOUNT_RUN = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
#: The longest run from each place where a number may begin, with the character after it, and the beginnings that may be the number.
RUNS = {
    "account": (rf"(?<!\w)(?=({_ACCOUNT_RUN}\w?))", [rf"^[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{{n}}}{tail}(?!\w)" for n in range(7, 1, -1) for tail in (" ?[A-Z0-9]{1,3}", "")]),
    # The usual lengths come first: a longer number that passes by chance would take a part of what follows.
    "card": (r"(?<![\w-])(?=(\d(?:[ -]?\d){12,18}\w?))", [rf"^\d(?:[ -]?\d){{{n - 1}}}(?!\w)" for n in (16, 15, 14, 13, 19, 18, 17)]),
}
#: Countries and the length of their account numbers.
ACCOUNT_LENGTHS = (
    "NO15 BE16 DK18 FI18 FK18 FO18 GL18 NL18 SD18 MK19 SI19 AT20 BA20 EE20 KZ20 LT20 LU20 MN20 XK20 CH21 HR21 LI21 LV21 "
    "BG22 BH22 CR22 DE22 GB22 GE22 IE22 ME22 RS22 VA22 AE23 GI23 IL23 IQ23 OM23 SO23 TL23 AD24 CZ24 ES24 MD24 PK24 RO24 SA24 "
    "SE24 SK24 TN24 VG24 LY25 PT25 ST25 IS26 TR26 BI27 DJ27 FR27 GR27 IT27 MC27 MR27 SM27 AL28 AZ28 BY28 CY28 DO28 GT28 HN28 "
    "HU28 LB28 NI28 PL28 SV28 BR29 EG29 PS29 QA29 UA29 JO30 KW30 MU30 YE30 MT31 SC31 LC32 RU33"
)


def _checked_numbers(whole: Column, name: str) -> Column:
    """All texts in `whole` that are valid numbers of a kind, the likelier of two with one beginning first."""
    run, beginnings = RUNS[name]
    starts = lambda found: F.array_compact(F.array(*[F.regexp_substr(found, F.lit(b)) for b in beginnings]))
    valid = F.filter(F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(whole, F.lit(run), 1), starts))), KINDS[name].valid)
    if name != "account":
        return valid
    usual = lambda found: F.lit(ACCOUNT_LENGTHS).contains(F.concat(F.substring(found, 1, 2), F.length(F.replace(found, F.lit(" "), F.lit(""))).cast("string")))
    return F.concat(F.filter(valid, usual), F.filter(valid, lambda found: ~usual(found)))


def _any(whole: Column) -> Column:
    """The pattern of all personal data in `whole`: its own valid numbers, and the kinds that a pattern alone can end."""
    numbers = F.concat(*[_checked_numbers(whole, name) for name in CHECKED])
    return F.concat_ws("|", F.lit(OTHERS), F.transform(numbers, lambda n: F.concat(F.lit(r"(?<!\w)"), n, F.lit(r"(?!\w)"))))


def _pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of the first kind that `found` is a valid example of, else `found` itself."""
    out = F.when(F.lit(False), found)
    for kind in KINDS.values():
        whole = found.rlike(f"^(?:{kind.pattern})$")
        out = out.when(whole & kind.valid(found) if kind.valid else whole, kind.pseudonym(found, key))
    return out.otherwise(found)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """`docs` with personal data in column `text` replaced; all other columns and all rows stay as they are.

    A null text stays null. Values that fail their checks, such as card numbers with a wrong check digit, stay.
    """
    whole = F.col(text)

    def replaced(pattern: Column) -> Column:
        gaps, found = F.split(whole, pattern, -1), F.regexp_extract_all(whole, pattern, 0)
        return F.array_join(F.zip_with(gaps, found, lambda gap, value: F.concat(gap, F.coalesce(_pseudonym(value, key), F.lit("")))), "")

    new = F.transform(F.array(_any(whole)), replaced)[0]
    return docs.withColumn(text, F.when(whole.rlike("[0-9@=:]"), new).otherwise(whole))
