"""Pseudonyms for personal data that keep its format.

Payment cards, phone numbers, identity numbers like 123-45-6789, IP addresses, dates, e-mail addresses and quoted hexadecimal tokens are
found in whole texts and validated: a card's check digit, the ranges of an address, a day that exists.
Each is then moved to another value of the same format by a keyed permutation (a Feistel network), so
equal values stay equal in all documents, different ones stay different, and a card remains a valid
card. Who has the key can turn pseudonyms back.

Numbers that fail their validation stay as they are. Null texts stay null. Every row is treated alone.
"""

from __future__ import annotations

import datetime as dt
import re
from hashlib import blake2b
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenset.llm.words import sliced
from lumenset.session import ship_package

ROUNDS = 8
#: Only for trials: give your own key to keep pseudonyms secret.
TRIAL_KEY = b"trial key"

_NUMBERS = re.compile(
    r"(?<![\w.+-])(?:"
    r"(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)"
    r"|(?P<date>\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?!\d)"
    r"|(?P<identity>\d{3}-\d\d-\d{4})(?![\d-])"
    r"|(?P<phone>(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}|\+\d{1,3}(?:[ .-]?(?:\(\d{1,4}\)|\d{2,4})){2,5})(?!\d)"
    r"|(?P<card>\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\d)"
    r")"
)
_EMAIL = re.compile(r"(?<![\w.+-])(?P<email>[\w.+-]++@\w[\w-]*(?:\.\w[\w-]*)+)")
_TOKEN = re.compile(r'(?<=")(?P<token>[0-9a-f]{32,64}|[0-9A-F]{32,64})(?=")')

_FIRST_DAY, _DAYS = dt.date(1900, 1, 1).toordinal(), 73049  # to 2099-12-31
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_HEX = ("0123456789abcdef", "0123456789ABCDEF")


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """The place of ``value`` in a keyed permutation of 0 to ``size`` - 1, or what has that place."""
    side = isqrt(max(size - 1, 0)) + 1

    def scramble(turn: int, half: int) -> int:
        return int.from_bytes(blake2b(f"{kind}/{size}/{turn}/{half}".encode(), key=key, digest_size=48).digest(), "big")

    while True:
        left, right = divmod(value, side)
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = (right - scramble(turn, left)) % side, left
            else:
                left, right = right, (left + scramble(turn, right)) % side
        value = left * side + right
        if value < size:
            return value


def _spell(text: str, alphabets: tuple[str, ...], key: bytes, kind: str, back: bool) -> str:
    """``text`` with the characters that are in an alphabet permuted together; the others stay."""
    places = [(i, a) for i, c in enumerate(text) for a in alphabets if c in a]
    value = 0
    for i, a in places:
        value = value * len(a) + a.index(text[i])
    value = permute(value, prod(len(a) for _, a in places), key, kind, back)
    out = list(text)
    for i, a in reversed(places):
        value, digit = divmod(value, len(a))
        out[i] = a[digit]
    return "".join(out)


def check_digit(digits: str) -> str:
    """The digit that makes ``digits`` pass the card check when put at the end (Luhn)."""
    doubled = [int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits))]
    return str(-sum(n // 10 + n % 10 for n in doubled) % 10)


def _card(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    body = _spell(digits[:-1], _ALPHABETS[:1], key, "card", back)
    new = iter(body + check_digit(body))
    return re.sub(r"\d", lambda _: next(new), text)


def _date(text: str, key: bytes, back: bool) -> str | None:
    """Day first where that gives a day, else month first; these move among the dates that can only be read so."""
    iso, month_first = text[4] == "-", False
    parts = [int(p) for p in (text.split("-") if iso else re.split("[./]", text)[::-1])]
    if not iso and parts[1] > 12:
        month_first, parts = True, [parts[0], parts[2], parts[1]]
    try:
        day = dt.date(*parts).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < _DAYS:
        return None
    while True:
        day = permute(day, _DAYS, key, "date", back)
        new = dt.date.fromordinal(day + _FIRST_DAY)
        if not month_first or new.day > 12:
            break
    first, second = (new.month, new.day) if month_first else (new.day, new.month)
    return new.isoformat() if iso else f"{first:02}{text[2]}{second:02}{text[5]}{new.year:04}"


def _is_identity(number: int) -> bool:
    """Whether nine digits can be an identity number: no part is all zeros, and 666 and 900 on don't start one."""
    area, group, serial = number // 1_000_000, number // 10_000 % 100, number % 10_000
    return area not in (0, 666) and area < 900 and group > 0 and serial > 0


def _identity(text: str, key: bytes, back: bool) -> str | None:
    number = int(text.replace("-", ""))
    if not _is_identity(number):
        return None
    while not _is_identity(number := permute(number, 10**9, key, "identity", back)):
        pass
    return f"{number // 1_000_000:03}-{number // 10_000 % 100:02}-{number % 10_000:04}"


def _address(text: str, key: bytes, back: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    new = permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "ip", back)
    return ".".join(str(b) for b in new.to_bytes(4, "big"))


def _phone(text: str, key: bytes, back: bool) -> str | None:
    if not 8 <= sum(c.isdigit() for c in text) <= 15:
        return None
    # The rest of a number is the same in all layouts, with the country code 1 or without it.
    code = re.match(r"\+1(?=\D*(?:\d\D*){10}$)|\+\d{1,3}(?=\D)|", text)[0]
    return code + _spell(text[len(code) :], _ALPHABETS[:1], key, "phone", back)


def _email(text: str, key: bytes, back: bool) -> str:
    user, _, host = text.partition("@")
    return _spell(user, _ALPHABETS, key, "email", back) + "@" + host


def pseudonymize(text: str, key: bytes, back: bool = False) -> tuple[str, int]:
    """``text`` with pseudonyms for personal data, and how many there are; ``back`` restores it."""
    count = 0

    def put(match: re.Match) -> str:
        nonlocal count
        kind, old = next(k for k, v in match.groupdict().items() if v is not None), match[0]
        if kind == "token":
            new = _spell(old, (_HEX[old.upper() == old],), key, kind, back)
        else:
            new = {"ip": _address, "date": _date, "identity": _identity, "phone": _phone, "card": _card, "email": _email}[kind](old, key, back)
        count += new is not None
        return old if new is None else new

    if '"' in text:
        text = _TOKEN.sub(put, text)
    if "@" in text:
        text = _EMAIL.sub(put, text)
    return _NUMBERS.sub(put, text), count


def with_pseudonyms(text: Column, key: bytes, back: bool = False) -> Column:
    """Struct of the changed ``text`` and the number ``n_replaced`` for a text column."""

    def change(texts: pa.Array) -> pa.Array:
        done = [(None, 0) if t is None else pseudonymize(t, key, back) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], names=["text", "n_replaced"]
        )

    def of(texts: pa.Array) -> pa.Array:
        return sliced(change)(texts)

    return F.arrow_udf(of, "struct<text: string, n_replaced: bigint>")(text)


def pseudonymized_documents(docs: DataFrame, key: bytes = TRIAL_KEY) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms and ``n_replaced`` of every document."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", with_pseudonyms(F.col("text"), key).alias("new")).select("doc_id", "new.text", "new.n_replaced")
