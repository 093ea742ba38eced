"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass their validation (check digits, value ranges) are
permuted within their own format by a keyed Feistel network: a card number
becomes another valid card number, a date another date.  The permutation is one
to one, so equal values stay linked across documents and different ones apart.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from datetime import date
from functools import cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyhall.llm.shared import with_code

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

EMAIL = re.compile(r"(?<![\w.+-])(\w[\w.+-]*)@((?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})")
# Where a number can start.
PLACE = re.compile(r"(?<!\w)(?=[+(]?\d|[A-Z]{2}\d)", re.ASCII)
# Formats in the order in which they are tried at a place.
FORMATS = [
    (name, re.compile(pattern, re.ASCII))
    for name, pattern in (
        ("date", r"(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![\w/-])"),
        ("address", r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"),
        ("social", r"\d{3}-\d{2}-\d{4}(?!-?\d)"),
        ("account", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
        # Cards in one run of digits, or in the groups printed on them with one kind of separator.
        ("card", r"\d{13,19}(?!\d)"),
        ("card", r"\d{4}([ -])(?:\d{4}\1\d{4}\1(?:\d{4}|\d)|\d{6}\1\d{4,5})(?!\d)"),
        ("card", r"(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}\1\d{3}|\d{6}[ -]\d{13})(?!\d)"),
        ("phone", r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"),
        ("phone", r"\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)"),
    )
]
# A card number in any other groups, with nothing but the number in its row of digits.
LOOSE_CARD = re.compile(r"(?=\d(?:[ -]?\d){12,18}(?![ -]?\d))\d{1,12}(?:[ -]\d{1,12})+", re.ASCII)


class Permutation:
    """Keyed permutations of the numbers below any size."""

    def __init__(self, secret: bytes) -> None:
        self.secret = secret

    def __call__(self, value: int, size: int, purpose: str) -> int:
        """The number below ``size`` that stands for ``value``; ``purpose`` keeps formats apart.

        A balanced Feistel network permutes the next even power of two; numbers
        that land outside ``size`` are permuted again until one is inside.
        """
        half = ((size - 1).bit_length() + 1) // 2 or 1
        mask, width = (1 << half) - 1, (half + 7) // 8
        while True:
            left, right = value >> half, value & mask
            for step in range(ROUNDS):
                message = f"{purpose}:{size}:{step}:".encode() + right.to_bytes(width, "big")
                mixed = int.from_bytes(blake2b(message, key=self.secret, digest_size=min(64, width + 8)).digest(), "big")
                left, right = right, left ^ (mixed & mask)
            value = left << half | right
            if value < size:
                return value


@cache
def _alphabet(character: str) -> str:
    """Characters that can stand for one of a name: digits, a-z, or lower-case letters near it; others only for themselves."""
    for known in ("0123456789", "abcdefghijklmnopqrstuvwxyz"):
        if character in known:
            return known
    first = ord(character) & ~63
    near = "".join(c for c in map(chr, range(first, first + 64)) if c > "\x7f" and c.isalpha() and c == c.lower())
    return near if character in near else character


@cache
def _days(month_first: bool, day_width: int, month_width: int) -> list[int]:
    """Days that can be written with fields of these widths, as ordinals.

    Where the month comes first, only days that can't be read with the day first.
    """
    days = map(date.fromordinal, range(FIRST_DAY, LAST_DAY + 1))
    fits = lambda d: (day_width == 2 or d.day < 10) and (month_width == 2 or d.month < 10) and (not month_first or d.day > 12)
    return [d.toordinal() for d in days if fits(d)]


def luhn_digit(payload: str) -> str:
    """Check digit that completes a card number."""
    doubled = [int(c) * 2 if i % 2 == 0 else int(c) for i, c in enumerate(reversed(payload))]
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def _refill(template: str, digits: str) -> str:
    """``template`` with its digits replaced in order."""
    fresh = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(fresh), template)


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


class Pseudonymizer:
    """Replaces the personal data of a text; values that fail validation stay.

    The methods named after formats return None for a value that fails.
    """

    def __init__(self, secret: bytes) -> None:
        self.permute = Permutation(secret)

    def text(self, text: str) -> str:
        if "@" in text:
            text = EMAIL.sub(lambda m: self.email(m[1], m[2]), text)
        out, done, tried = [], 0, 0
        for place in PLACE.finditer(text):
            at = place.start()
            if at < done:
                continue
            found = self._found(text, at)
            if not found and at >= tried and (loose := LOOSE_CARD.match(text, at)):
                tried = loose.end()
                new = self.card(loose[0])
                # A number in a usual format further on goes first.
                if new and not any(self._found(text, p.start()) for p in PLACE.finditer(text, at + 1, tried)):
                    found = tried, new
            if found:
                out += text[done:at], found[1]
                done = found[0]
        return "".join(out) + text[done:]

    def _found(self, text: str, at: int) -> tuple[int, str] | None:
        """End and pseudonym of the valid number that starts at ``at``, in the first format that fits."""
        for name, pattern in FORMATS:
            match = pattern.match(text, at)
            while match:
                new = getattr(self, name)(match[0])
                if new is not None:
                    return match.end(), new
                # Shorter numbers end before a separator.
                cut = max(match[0].rfind(" "), match[0].rfind("-"))
                match = pattern.match(text, at, at + cut) if cut > 0 else None
        return None

    def _number(self, digits: str, purpose: str) -> str:
        return str(self.permute(int(digits), 10 ** len(digits), purpose)).zfill(len(digits))

    def email(self, name: str, host: str) -> str:
        """The name's letters and digits change, its signs and the mail host stay."""
        name, host = name.lower(), host.lower()
        alphabets = [_alphabet(c) for c in name]
        value, size = 0, 1
        for c, alphabet in zip(name, alphabets):
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
        value, out = self.permute(value, size, f"email {host}"), []
        for alphabet in reversed(alphabets):
            value, place = divmod(value, len(alphabet))
            out.append(alphabet[place])
        return f"{''.join(reversed(out))}@{host}"

    def date(self, text: str) -> str | None:
        """Valid days from 1900 to 2099, year first or last; the day comes first where both readings are valid.

        Fields keep their widths.  Days are permuted among those written in the same
        way, so different ones stay apart; with two digits for day and month, a day has
        the same pseudonym in all ways that name the day before the month or the year first.
        """
        sign = re.search(r"\D", text)[0]
        parts = text.split(sign)
        orders = [(0, 1, 2)] if sign == "-" else [(2, 1, 0), (2, 0, 1)]
        for order in orders:
            try:
                day = date(*(int(parts[i]) for i in order)).toordinal()
            except ValueError:
                continue
            if FIRST_DAY <= day <= LAST_DAY:
                days = _days(order == (2, 0, 1), len(parts[order[2]]), len(parts[order[1]]))
                new = date.fromordinal(days[self.permute(bisect_left(days, day), len(days), "date")])
                for i, value in zip(order, (new.year, new.month, new.day)):
                    parts[i] = str(value).zfill(len(parts[i]))
                return sign.join(parts)
        return None

    def address(self, text: str) -> str | None:
        """IPv4 addresses; octets above 255 fail."""
        octets = [int(x) for x in text.split(".")]
        if max(octets) > 255:
            return None
        new = self.permute(int.from_bytes(bytes(octets), "big"), 1 << 32, "address")
        return ".".join(map(str, new.to_bytes(4, "big")))

    def social(self, text: str) -> str | None:
        """Social security numbers; areas 000, 666 and 900 up, group 00 and serial 0000 are never issued."""
        area, group, serial = text.split("-")
        if area in ("000", "666") or area >= "900" or group == "00" or serial == "0000":
            return None
        return _refill(text, self._number(_digits(text), "social"))

    def account(self, text: str) -> str | None:
        """IBANs; the digits after the country change and the check digits are made anew."""
        plain = text.replace(" ", "")
        value = lambda s: int("".join(str(int(c, 36)) for c in s))
        if value(plain[4:] + plain[:4]) % 97 != 1:
            return None
        fixed, digits = plain[4:], _digits(plain[4:])
        fixed = _refill(fixed, self._number(digits, f"account {plain[:2]}")) if digits else fixed
        check = 98 - value(f"{fixed}{plain[:2]}00") % 97
        fresh = iter(f"{plain[:2]}{check:02d}{fixed}")
        return "".join(c if c == " " else next(fresh) for c in text)

    def card(self, text: str) -> str | None:
        """Card numbers of 13 to 19 digits with a right check digit."""
        digits = _digits(text)
        if luhn_digit(digits[:-1]) != digits[-1]:
            return None
        payload = self._number(digits[:-1], "card")
        return _refill(text, payload + luhn_digit(payload))

    def phone(self, text: str) -> str:
        """Phone numbers in groups; a country code stays."""
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d|", text)[0]
        rest = text[len(code) :]
        return code + _refill(rest, self._number(_digits(rest), "phone"))


def pseudonymized(text: Column, secret: bytes) -> Column:
    """``text`` with its personal data replaced.  Texts without a digit or ``@`` stay in the JVM."""

    def batch(texts: pd.Series) -> pd.Series:
        change = Pseudonymizer(secret).text
        return texts.map(change, na_action="ignore")

    changed = F.pandas_udf(batch, "string")(F.when(text.rlike("[0-9@]"), text))
    return F.coalesce(changed, text)


def pseudonymize(docs: DataFrame, secret: bytes, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text``; all rows and other columns stay as they are.

    The same ``secret`` (1 to 64 bytes) gives the same pseudonyms.  Null and
    empty texts stay null and empty.
    """
    return with_code(docs).withColumn(text, pseudonymized(F.col(text), secret))

