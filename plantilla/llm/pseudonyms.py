"""Personal data in texts replaced by pseudonyms of the same format.

A value is checked first: card numbers and IBANs by their check digits, addresses and dates by
their ranges.  Its characters are then read as one number and moved to another by a keyed
permutation (a Feistel network) of all values of that format, and check digits are worked out
anew.  Equal values get equal pseudonyms under one key, so they stay linked across documents, and
different values never share one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import secrets
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.tables import read

ROUNDS = 8
PIECE = 80
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
SHORT_YEAR = 30  # two-digit years from here on belong to the 20th century, smaller ones to the 21st
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(2099, 12, 31)


def marks() -> str:
    """Accents and vowel signs that follow a letter, which ``\\w`` leaves out, as ranges for a pattern."""
    found = [code for code in range(sys.maxunicode + 1) if unicodedata.category(chr(code))[0] == "M"]
    runs = [[code for _, code in run] for _, run in groupby(enumerate(found), lambda pair: pair[1] - pair[0])]
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


LETTER = rf"\w{marks()}"
EMAIL = re.compile(rf"(?<![{LETTER}.+-])([{LETTER}.+-]+)(@[{LETTER}-]+(?:\.[{LETTER}-]+)+)")
SECRET = re.compile(r"""(?i)(\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\s*[=:]\s*["']?)([^\s"']{6,})""")
# Characters of an IBAN by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
# Formats that start with a digit, a plus sign or, for IBANs, a country; the order decides where several fit.
NUMBER = re.compile(
    r"""(?<![\w.])(?:
      (?P<iban>[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)
    | (?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)
    | (?P<date>\d{4}-\d{2}-\d{2}|\d{1,2}([/.])\d{1,2}\4\d{4}|\d{1,2}/\d{1,2}/\d{2}|\d{2}\.\d{2}\.\d{2})(?![./]?\d)
    | (?P<phone>\+\d{1,3}[ .-]?(?:\(\d+\)|\d+)(?:[ .-]?\d+){1,5})
    | (?P<local>(?:\(\d{3}\)[ ]?|\d{3}[-.])\d{3}[-.]\d{4})(?!\d)
    | (?P<social>\d{3}-\d{2}-\d{4})(?!\d)
    | (?P<card>\d(?:[ -]?\d){12,18})(?!\d)
    )""",
    re.VERBOSE,
)


def permuted(value: int, size: int, key: bytes, format: str) -> int:
    """The place of ``value`` in the keyed permutation of the numbers below ``size``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:  # the network permutes a power of two; walk on until the result is in range
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            message = f"{format}|{size}|{turn}|{right}".encode()
            mixed = int.from_bytes(hashlib.blake2b(message, key=key, digest_size=64).digest()) & mask
            left, right = right, left ^ mixed
        value = left << half | right
        if value < size:
            return value


@lru_cache(maxsize=1)
def other_alphabets() -> dict[tuple[str, str], str]:
    """Letters and digits beyond ASCII by category and script."""
    found = defaultdict(list)
    for char in map(chr, range(128, sys.maxunicode + 1)):
        if char.isalnum():
            found[category_and_script(char)].append(char)
    return {kind: "".join(chars) for kind, chars in found.items()}


def category_and_script(char: str) -> tuple[str, str]:
    return unicodedata.category(char), unicodedata.name(char, "").split(" ")[0]


def alphabet(char: str) -> str | None:
    """The characters that ``char`` may be exchanged for, itself included; none if it is no letter or digit."""
    if char.isascii():
        return next((a for a in ALPHABETS if char in a), None)
    return other_alphabets()[category_and_script(char)] if char.isalnum() else None


def same_format(text: str, key: bytes, format: str) -> str:
    """Letters and digits exchanged for others of their kind and script; all other characters stay in place.

    Long values are taken in pieces of ``PIECE`` characters, or half as many where large alphabets occur.
    """
    longest = PIECE if text.isascii() else PIECE // 2
    if len(text) > longest:
        pieces = [text[i : i + longest] for i in range(0, len(text), longest)]
        return "".join(same_format(piece, key, f"{format}{i}") for i, piece in enumerate(pieces))
    kinds = [alphabet(char) for char in text]
    if format == "secret" and re.fullmatch("[0-9a-f]{16,}", text):
        kinds = ["0123456789abcdef"] * len(text)
    value, size = 0, 1
    for char, kind in zip(text, kinds, strict=True):
        if kind:
            value, size = value * len(kind) + kind.index(char), size * len(kind)
    if size == 1:
        return text
    layout = format + "".join(str(len(kind)) if kind else char for char, kind in zip(text, kinds, strict=True))
    value, out = permuted(value, size, key, layout), []
    for char, kind in zip(reversed(text), reversed(kinds), strict=True):
        if kind:
            value, place = divmod(value, len(kind))
            char = kind[place]
        out.append(char)
    return "".join(reversed(out))


def luhn(digits: str) -> int:
    """The check digit that makes a card number of ``digits`` valid."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def iban_check(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in f"{account}{country}00")) % 97


def relaid(text: str, chars: str) -> str:
    """``chars`` in the places of the letters and digits of ``text``."""
    left = iter(chars)
    return "".join(next(left) if c.isalnum() else c for c in text)


def card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    if luhn(digits[:-1]) != int(digits[-1]):
        return text  # a time stamp, an ISBN or any other long number
    body = same_format(digits[:-1], key, "card")
    return relaid(text, f"{body}{luhn(body)}")


def valid_iban(text: str) -> str:
    """The IBAN that ``text`` starts with, as long as its country's are, or else the whole of it; empty if neither is valid."""
    places = [i for i, char in enumerate(text, 1) if char != " "]
    for length in (IBAN_LENGTHS.get(text[:2], len(places)), len(places)):
        found = text[: places[min(length, len(places)) - 1]]
        plain = found.replace(" ", "")
        if iban_check(plain[:2], plain[4:]) == int(plain[2:4]):
            return found
    return ""


def iban(text: str, key: bytes) -> str:
    plain = text.replace(" ", "")
    country, account = plain[:2], plain[4:]
    account = same_format(account, key, f"iban{country}")
    return relaid(text, f"{country}{iban_check(country, account):02d}{account}")


def address(text: str, key: bytes) -> str:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return text
    return ".".join(map(str, permuted(int.from_bytes(bytes(parts)), 1 << 32, key, "address").to_bytes(4)))


def date(text: str, key: bytes) -> str:
    """Another date written alike.  The month comes first only where the day can't.

    A part of one digit becomes one of one digit, and a year of two digits stays in its century.
    """
    mark = "-" if text[4:5] == "-" else re.search(r"\D", text)[0]
    parts = text.split(mark)
    order = "ymd" if mark == "-" else "mdy" if int(parts[1]) > 12 else "dmy"
    values = dict(zip(order, map(int, parts), strict=True))
    short_year = len(parts[order.index("y")]) == 2
    if short_year:
        values["y"] += 1900 if values["y"] >= SHORT_YEAR else 2000
    try:
        day = dt.date(values["y"], values["m"], values["d"])
    except ValueError:
        return text
    if not FIRST_DAY <= day <= LAST_DAY:
        return text

    def written(day: dt.date) -> str | None:
        """The date in the format of ``text``, or None if it doesn't fit or would be read in another order."""
        if order == "mdy" and day.day <= 12 or short_year and not 1900 + SHORT_YEAR <= day.year < 2000 + SHORT_YEAR:
            return None
        found = {"y": f"{day.year % 100:02}" if short_year else f"{day.year:04}", "m": str(day.month), "d": str(day.day)}
        out = []
        for part, old in zip(order, parts, strict=True):
            new = found[part].zfill(2) if len(old) > 1 else found[part]
            if len(new) != len(old):
                return None
            out.append(new)
        return mark.join(out)

    while True:  # walk on to a date that fits, so that no two dates of one format meet
        moved = permuted((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, key, "date")
        day = FIRST_DAY + dt.timedelta(moved)
        if new := written(day):
            return new


def phone(text: str, key: bytes) -> str:
    country, rest = re.match(r"(\+\d{1,3}(?=\D)|\+\d{1,2}|)(.*)", text, re.DOTALL).groups()
    return country + relaid(rest, same_format(re.sub(r"\D", "", rest), key, f"phone{country}"))


KINDS: dict[str, Callable[[str, bytes], str]] = {
    "iban": iban,
    "address": address,
    "date": date,
    "phone": phone,
    "local": phone,
    "social": lambda text, key: same_format(text, key, "social"),
    "card": card,
}


def pseudonymised(text: str, key: bytes) -> str:
    """``text`` with every value of a known format exchanged; all else stays as it is.

    Letters of any script count as part of the e-mail address that they stand right before.
    """
    text = SECRET.sub(lambda m: m[1] + same_format(m[2], key, "secret"), text)
    if "@" in text:
        text = EMAIL.sub(lambda m: same_format(m[1], key, f"email{m[2].lower()}") + m[2], text)
    parts, done, at = [], 0, 0
    while match := NUMBER.search(text, at):
        start, value = match.start(), match[0]
        if match["iban"]:
            value = valid_iban(value)
        # An IBAN's pattern may reach into what follows, so the search goes on right behind the valid part.
        at = start + (len(value) or 4)
        if value:
            parts += text[done:start], KINDS[match.lastgroup](value, key)
            done = at
    return "".join(parts) + text[done:]


def without_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, the pseudonymised ``text`` and whether it ``changed``, for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and repeated rows repeated.  Null
    and empty texts stay as they are.  ``key`` has up to 64 bytes; keep it to link later documents,
    or forget it to make sure that nobody can reverse the pseudonyms.
    """

    @F.pandas_udf("string")
    def exchange(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: pseudonymised(text, key), na_action="ignore")

    found = docs.select("doc_id", F.col("text").alias("before"), exchange("text").alias("text"))
    return found.select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("before"))).alias("changed"))


def document_pseudonyms(spark: SparkSession, base_dir: str, key: bytes | None = None) -> DataFrame:
    """All documents without personal data; without a ``key``, one is drawn for this call alone."""
    return without_personal_data(read(spark, base_dir, "documents"), key or secrets.token_bytes(32))
