"""Replace personal data by pseudonyms of the same format.

Card, account, social security and phone numbers, IP and e-mail addresses,
dates and secret tokens are found by pattern and checked (check digits, number
ranges, calendar).  What passes is turned into a number within its format and
moved by a keyed permutation, so the result is again a valid value of that
format.  Equal values get equal pseudonyms in all documents, different values
different ones, and who has the key can restore them.

The permutation is a Feistel network: ``p``, then one step on, then ``p``
backwards.  The step in between makes sure that no value stays as it was.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.frames import without

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Small and capital letters of the Greek and Cyrillic alphabets, and Latin ones with accents.
OTHERS = tuple("".join(chr(c) for c in range(*span) if chr(c).isalpha()) for span in
               ((0x3b1, 0x3ca), (0x391, 0x3aa), (0x430, 0x450), (0x410, 0x430), (0xdf, 0x100), (0xc0, 0xdf)))
HEX = "0123456789abcdef"
suspicious = re.compile(r"[0-9@]").search


def feistel(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """Keyed permutation of the numbers below ``size``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    order = range(ROUNDS - 1, -1, -1) if back else range(ROUNDS)
    while True:  # values beyond size are walked on until one lies within
        left, right = value >> half, value & mask
        for step in order:
            known = left if back else right
            text = f"{tweak}|{size}|{step}|{known}".encode()
            mixed = int.from_bytes(blake2b(text, key=key, digest_size=64).digest()) & mask
            left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
        value = left << half | right
        if value < size:
            return value


def moved(value: int, size: int, key: bytes, tweak: str, step: int) -> int:
    """The pseudonym of a number below ``size`` (``step`` 1), or the number
    behind a pseudonym (``step`` -1)."""
    return feistel((feistel(value, size, key, tweak) + step) % size, size, key, tweak, back=True)


def move_letters(text: str, key: bytes, tweak: str, step: int, alphabets=(DIGITS, LOWER, UPPER)) -> str:
    """Move a text within its shape: each letter stays in its alphabet, and
    characters of no alphabet stay as they are."""
    sets = [next((a for a in alphabets if c in a), None) for c in text]
    value, size = 0, 1
    for c, letters in zip(text, sets):
        if letters:
            value, size = value * len(letters) + letters.index(c), size * len(letters)
    value, out = moved(value, size, key, tweak, step), []
    for c, letters in zip(reversed(text), reversed(sets)):
        if letters:
            value, place = divmod(value, len(letters))
            c = letters[place]
        out.append(c)
    return "".join(reversed(out))


def refill(form: str, digits: str) -> str:
    """``form`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in form)


def luhn(digits: str) -> int:
    """Check digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def card(text: str, key: bytes, step: int) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
        return None
    body = digits[0] + move_letters(digits[1:-1], key, "card", step)
    return refill(text, body + str(luhn(body)))


def iban_check(country: str, account: str) -> str:
    value = "".join(str(int(c, 36)) for c in account + country + "00")
    return f"{98 - int(value) % 97:02d}"


def is_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and iban_check(plain[:2], plain[4:]) == plain[2:4]


def iban(text: str, key: bytes, step: int) -> str | None:
    """Words in capitals that follow the number may look like a part of it.  A
    pseudonym with which they would pass the check is moved on, so that the
    number is told from what follows in the same way again."""
    number, after = text, ""
    while not is_iban(number):
        if " " not in number:
            return None
        number = number.rsplit(" ", 1)[0]
        after = text[len(number):]
    while True:
        plain = number.replace(" ", "")
        account = move_letters(plain[4:], key, "iban" + plain[:2], step)
        rest = iter(plain[:2] + iban_check(plain[:2], account) + account)
        number = "".join(c if c == " " else next(rest) for c in number)
        words = after.split(" ")
        if not any(is_iban(number + " ".join(words[:n])) for n in range(2, len(words) + 1)):
            return number + after


def social(text: str, key: bytes, step: int) -> str | None:
    """Numbers are counted without the areas, groups and serials never used."""
    area, group, serial = (int(p) for p in text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    area -= 1 + (area > 666)
    value = moved((area * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, key, "social", step)
    area, serial = divmod(value, 99 * 9999)
    group, serial = divmod(serial, 9999)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def phone(text: str, key: bytes, step: int) -> str | None:
    """The country code stays."""
    start = re.match(r"\+\d{1,3}", text)
    head = start.group() if start else ""
    digits = re.sub(r"\D", "", text[len(head):])
    return head + refill(text[len(head):], move_letters(digits, key, "phone", step))


def address(text: str, key: bytes, step: int) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
        return None
    return ".".join(map(str, moved(int.from_bytes(bytes(parts)), 1 << 32, key, "ip", step).to_bytes(4)))


def email(text: str, key: bytes, step: int) -> str | None:
    """The domain stays, and so do signs and letters of unlisted alphabets; a
    name of nothing else is not changed and not reported."""
    name, domain = text.rsplit("@", 1)
    new = move_letters(name, key, "email", step, (DIGITS, LOWER, UPPER, *OTHERS))
    return f"{new}@{domain}" if new != name else None


def day(text: str, key: bytes, step: int) -> str | None:
    """Formats 2001-12-31, 2001/12/31, 31.12.2001 and 12/31/2001."""
    fields = re.split(r"[-./]", text)
    order = (0, 1, 2) if text[4] in "-/" else (2, 1, 0) if "." in text else (2, 0, 1)
    try:
        value = date(*(int(fields[i]) for i in order)).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= value <= LAST_DAY:
        return None
    new = date.fromordinal(FIRST_DAY + moved(value - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date", step))
    return new.strftime(f"%Y{text[4]}%m{text[4]}%d" if text[4] in "-/" else {".": "%d.%m.%Y", "/": "%m/%d/%Y"}[text[2]])


def secret(text: str, key: bytes, step: int) -> str | None:
    """A hexadecimal token of one case, given as the value of a name."""
    if text != text.lower() and text != text.upper():
        return None
    return move_letters(text, key, "secret", step, (HEX if text == text.lower() else HEX.upper(),))


@dataclass(frozen=True)
class Kind:
    pattern: str
    replace: Callable[[str, bytes, int], str | None]


KINDS = {
    "email": Kind(r"[\w.+-]+@(?:[\w-]+\.)+[A-Za-z]{2,}", email),
    "secret": Kind(r"(?<=[=:]\s[\"'])[0-9A-Fa-f]{32,128}(?=[\"'])|(?<=[=:][\"'])[0-9A-Fa-f]{32,128}(?=[\"'])", secret),
    "iban": Kind(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", iban),
    "card": Kind(r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\d)", card),
    "phone": Kind(r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)"
                  r"|(?<!\d)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)"
                  r"|(?<!\d)(?<!\d )\d{3} \d{3} \d{4}(?! ?\d)", phone),
    "ip": Kind(r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)", address),
    "social": Kind(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", social),
    "date": Kind(r"(?<![\d./-])(?:\d{4}([-/])\d{2}\1\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d/-])", day),
}


def replacer(key: bytes, step: int = 1) -> Callable[[str], tuple[str, list[str]]]:
    """A function that replaces all personal data in a text and names the
    kinds it found; with ``step`` -1 it restores them."""
    patterns = [(name, re.compile(kind.pattern), lru_cache(100_000)(lambda v, f=kind.replace: f(v, key, step)))
                for name, kind in KINDS.items()]

    def replace(text: str) -> tuple[str, list[str]]:
        """Later kinds don't look into what earlier ones replaced."""
        found: list[str] = []
        if not suspicious(text):
            return text, found
        pieces = [(text, False)]
        for name, pattern, pseudonym in patterns:
            out = []
            for piece, done in pieces:
                at = 0
                for match in pattern.finditer(piece) if not done else ():
                    new = pseudonym(match.group())
                    if new is not None:
                        found.append(name)
                        out += [(piece[at:match.start()], False), (new, True)]
                        at = match.end()
                out.append((piece[at:], done))
            pieces = out
        return "".join(piece for piece, _ in pieces), found
    return replace


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``found``, the
    kind of each value that was.  A null text stays null."""
    if not 16 <= len(key) <= 64:
        raise ValueError("the key must have 16 to 64 bytes")

    @F.pandas_udf("text string, found array<string>")
    def change(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        replace = replacer(key)
        for texts in batches:
            yield pd.DataFrame([(None, []) if t is None else replace(t) for t in texts], columns=["text", "found"])

    rows = without(docs, "found", "_changed").withColumn("_changed", change("text"))
    return rows.select(*[F.col("_changed.text").alias(c) if c.lower() == "text" else F.col(f"`{c}`")
                         for c in rows.columns if c != "_changed"], "_changed.found")
