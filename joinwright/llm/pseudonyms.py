"""Format-preserving pseudonyms for personal data in text.

Numbers and dates are found by pattern, validated (check digits, calendar,
number plans) and replaced by a keyed permutation of all values of their
format: a Feistel network on the value's rank, walked until it stays in range.
The same value has the same pseudonym in every document, two values never share
one, and a pseudonym is valid again.  Letters and digits of e-mail names, keys
and passwords are permuted within their kind, with separators in place.

Null texts stay null, empty ones empty; repeated rows get equal results.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwright.llm.batches import text_slices

ROUNDS = 8
_FIRST_DAY = dt.date(1900, 1, 1).toordinal()
_DAYS = dt.date(2100, 1, 1).toordinal() - _FIRST_DAY
_VALUES = re.compile(
    r"""
    (?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))
  | (?P<secret>(?:(?<=\bAKIA)[0-9A-Z]{16}|(?<=\bghp_)[0-9A-Za-z]{36})(?![A-Za-z0-9])
      | (?<=password=)[^\s"',;]+ | (?<=password:\ )[^\s"',;]+
      | (?<=token\ =\ ")[^"\s]+ | (?<=token=)[^\s"',;]+ | (?<=secret=)[^\s"',;]+ | (?<=api_key=)[^\s"',;]+)
  | (?<![\w.+-])(?:
        (?P<iso>\d{4}-\d\d-\d\d)
      | (?P<day>\d{1,2}(?P<mark>[/.])\d{1,2}(?P=mark)\d{4})
      | (?P<ssn>\d{3}-\d\d-\d{4})
      | (?P<ip>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})
      | (?P<iban>[A-Z]{2}\d\d(?:\ ?[0-9A-Z]{4}){2,7}(?:\ ?[0-9A-Z]{1,3})?)
      | (?P<card>\d(?:[\ -]?\d){12,18})
      | (?P<phone>\+\d{1,3}[\ .-]?(?:\(\d{1,4}\)[\ .-]?)?\d(?:[\ .-]?\d){5,11}|\(?[2-9]\d\d\)?[\ .-]?[2-9]\d\d[\ .-]\d{4})
    )(?![\w-]|\.\d)
    """,
    re.VERBOSE,
)


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of ``range(size)``."""
    if size < 2:
        return value
    if len(key) > 64:
        key = hashlib.sha512(key).digest()
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, length = (1 << half) - 1, half // 8 + 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            data = f"{kind}:{size}:{turn}:{right}".encode()
            digest = b"".join(hashlib.blake2b(data + bytes([i]), key=key).digest() for i in range(length // 64 + 1))
            left, right = right, left ^ (int.from_bytes(digest[:length], "little") & mask)
        value = left << half | right
        if value < size:
            return value


def _mixed(parts: list[int], bases: list[int], key: bytes, kind: str) -> list[int]:
    """Permute a number written with a base for each place."""
    value, size = 0, 1
    for part, base in zip(parts, bases):
        value, size = value * base + part, size * base
    value = permute(value, size, key, kind)
    out = []
    for base in reversed(bases):
        value, part = divmod(value, base)
        out.append(part)
    return out[::-1]


def _refill(shape: str, digits: str) -> str:
    """Put digits in the places of the digits of ``shape``."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _luhn(digits: str) -> int:
    """The check digit that follows ``digits``."""
    doubled = (sum(divmod(int(d) * 2, 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return -sum(doubled) % 10


def _card(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    if _luhn(digits[:-1]) != int(digits[-1]):
        return None
    rest = len(digits) - 2
    body = digits[0] + str(permute(int(digits[1:-1]), 10**rest, key, "card")).zfill(rest)
    return _refill(text, body + str(_luhn(body)))


def _in_plan(number: str) -> bool:
    """Whether ten digits are a number of the North American plan."""
    return number[0] >= "2" and number[3] >= "2"


#: Country codes of one and two digits; all others have three.
_SHORT_CODES = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")


def _country_code(digits: str) -> int:
    """How many digits the country code of an international number has."""
    short = _SHORT_CODES.match(digits)
    return len(short[0]) if short else 3


def _phone(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    if not 8 <= len(digits) <= 15:
        return None
    abroad = text[0] == "+" and digits[0] != "1"
    if not abroad and (len(digits) == 10 or (len(digits) == 11 and digits[0] == "1")):
        lead, number = digits[:-10], digits[-10:]
        if not _in_plan(number):
            # Pseudonyms of numbers outside the plan stay outside, so none equals that of a number inside.
            while True:
                number = str(permute(int(number), 10**10, key, "phone")).zfill(10)
                if not _in_plan(number):
                    return _refill(text, lead + number)
        parts = [int(number[0]) - 2, int(number[1:3]), int(number[3]) - 2, int(number[4:])]
        a, b, c, d = _mixed(parts, [8, 100, 8, 10**6], key, "phone")
        return _refill(text, f"{lead}{a + 2}{b:02}{c + 2}{d:06}")
    kept = _country_code(digits) if abroad else 0
    rest = len(digits) - kept
    return _refill(text, digits[:kept] + str(permute(int(digits[kept:]), 10**rest, key, "phone")).zfill(rest))


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    return ".".join(map(str, _mixed(parts, [256] * 4, key, "ip"))) if max(parts) < 256 else None


def _ssn(text: str, key: bytes) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    a, g, s = _mixed([area - 1 - (area > 666), group - 1, serial - 1], [898, 99, 9999], key, "ssn")
    return f"{a + 1 + (a >= 665):03}-{g + 1:02}-{s + 1:04}"


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = _kinds(plain[4:], key, "iban")
    rest = iter(f"{plain[:2]}{98 - number(body + plain[:2] + '00') % 97:02}{body}")
    return "".join(c if c == " " else next(rest) for c in text)


def _date(text: str, key: bytes) -> str | None:
    """Any real date of 1900 to 2099; where both orders are possible, day before month."""
    parts = re.split(r"[-/.]", text)
    order = (0, 1, 2) if len(parts[0]) == 4 else (2, 1, 0) if int(parts[1]) <= 12 else (2, 0, 1)
    try:
        rank = dt.date(*(int(parts[i]) for i in order)).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= rank < _DAYS:
        return None
    day = _day(dt.date.fromordinal(rank + _FIRST_DAY), key)
    if len(parts[0]) == 4:
        return day.isoformat()
    separator = text[len(parts[0])]
    first, second = (day.month, day.day) if order == (2, 0, 1) else (day.day, day.month)
    return f"{first:02}{separator}{second:02}{separator}{day.year}"


def _day(day: dt.date, key: bytes) -> dt.date:
    """The pseudonym of a date, the same in every format.

    Days up to 12 and days above are permuted among themselves, so a later reader
    takes day and month in the same order.
    """
    first, days, kind = (1, 12, "early day") if day.day <= 12 else (13, 19, "late day")
    rank = ((day.year - 1900) * 12 + day.month - 1) * days + day.day - first
    while True:
        rank = permute(rank, 200 * 12 * days, key, kind)
        month, number = divmod(rank, days)
        try:
            return dt.date(month // 12 + 1900, month % 12 + 1, number + first)
        except ValueError:
            continue  # no such day in this month


_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _kinds(text: str, key: bytes, kind: str) -> str:
    """Permute digits among digits and letters among letters of their case."""
    sets = [next((a for a in _ALPHABETS if c in a), c) for c in text]
    parts = _mixed([a.index(c) for a, c in zip(sets, text)], [len(a) for a in sets], key, kind)
    return "".join(a[p] for a, p in zip(sets, parts))


_MAKERS: dict[str, Callable[[str, bytes], str | None]] = {
    "email": lambda text, key: _kinds(text, key, "email"),
    "secret": lambda text, key: _kinds(text, key, "secret"),
    "iso": _date,
    "day": _date,
    "ssn": _ssn,
    "ip": _ip,
    "iban": _iban,
    "card": _card,
    "phone": _phone,
}


@lru_cache(maxsize=50_000)
def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The value's replacement, or None if it is not valid in its format."""
    return _MAKERS[kind](value, key)


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """The text with all personal values replaced, and their number."""
    count = 0

    def replace(match: re.Match) -> str:
        nonlocal count
        new = pseudonym(match.lastgroup, match[match.lastgroup], key)
        count += new is not None
        return match[0] if new is None else new

    return _VALUES.sub(replace, text), count


def with_pseudonyms(docs: DataFrame, key: bytes, text: str = "text", counted_as: str | None = None) -> DataFrame:
    """The same rows with personal values in ``text`` replaced; ``counted_as`` adds their number.

    A column of that name gives way to the new one.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text)

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, names[at]):
            done = [(None, 0) if t is None else pseudonymised(t, key) for t in part.column(names[at]).to_pylist()]
            columns = [pa.array([t for t, _ in done], pa.string()) if i == at else part.column(n) for i, n in enumerate(names)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in done], pa.int64())], [*names, "count"])

    rows = docs.toDF(*names)
    done = rows.mapInArrow(replace, rows.withColumn("count", F.lit(0).cast("long")).schema)
    if not counted_as:
        return done.drop("count").toDF(*docs.columns)
    kept = [(name, old) for name, old in zip(names, docs.columns) if old != counted_as]
    return done.select(*(name for name, _ in kept), "count").toDF(*(old for _, old in kept), counted_as)
