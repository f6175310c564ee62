"""Replace personal data with keyed surrogates of the same kind.

Every entity is mapped by a keyed permutation of all values of its form. The same entity
gets the same surrogate in every document, two entities never share one, and none keeps
its own value, without any exchange between tasks. What is kept:

* numbers: length, separators, country prefix of a phone number, and whether the check
  digit of a card number is right;
* e-mail addresses and secrets: punctuation, letter case, digits, top-level domain;
* persons: gender and script of the given name; vowels and consonants of the surname.

The walk that keeps a permutation inside its range is the collision check: a value
outside the form, or one that another entity holds, is permuted again until it is free.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Container, Iterable, Iterator, Mapping
from functools import lru_cache
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterion.llm.given_names import ALSO_WORDS, GIVEN_NAMES, with_names
from asterion.llm.html_text import STOP_WORDS

TITLES = frozenset("Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora Господин Госпожа".split())
#: Small words inside a surname, such as in "Klaus von Berg"; they stay.
PARTICLES = "von und zu|von der|von dem|von|vom|van der|van den|van de|van|ter|ten|de la|de las|de los|de|del|della|di|da|do|dos|das|du|la|le|af|av|al|el|bin|ibn|ben|y"
#: What follows a name in the names of places and bodies.
NAMED_AFTER = frozenset(
    "Academy Airport Avenue Award Bridge Center Centre Church College Company Corporation Foundation Hospital House Inc Institute Library Ltd Museum Park Prize Road School "
    "Square Stadium Street University GmbH Platz Preis Schule Stiftung Straße Universität".split()
)
#: Letters that may stand for each other.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ")
_CLASS = {c: a for a in ALPHABETS for c in a}

_NUMBER = re.compile(
    r"\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)|\d{13,19}(?!\d)|\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?!\d)|\d{3}-\d{2}-\d{4}(?!\d)|"
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|\d{3}([ .-])\d{3}\2\d{4}(?!\d)|"
    r"(?=(?:\D{0,2}\d){9,12}(?!\D?\d))(?:0\d{1,4}|\(0\d{1,4}\))[ -]\d{3,8}(?:[ -]\d{2,4})*(?!\d)"
)
#: Calling codes of one and two digits; all others have three.
_CALLING_CODE = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?=\D?\D?\d)")
_VERSION = re.compile(r"(?:\bv|\bversion|\bver\.|\brelease)\s*\Z", re.IGNORECASE)
_IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
_IPV6 = re.compile(r"(?<![\w:.])(?=[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]{0,4}:)[0-9A-Fa-f:]{6,39}(?![\w:])")
#: Beginnings that services give their keys; they stay, and what follows is secret.
_KEY = re.compile(r"(?<![A-Za-z0-9])(?:A[KS]IA(?=[0-9A-Z]{16}(?!\w))|[spr]k_(?:live|test)_|gh[opsur]_(?=\w{30})|xox[abprs]-|eyJ(?=[\w-]{8,}\.[\w-]{8,}\.))([\w.-]*[\w-])")
_DOMAIN = re.compile(r"[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
_DIGITS = re.compile(r"[+(0-9][0-9 .()+-]{6,}")
#: A value in quotes, or one without that holds a digit and a letter.
_ASSIGNED = re.compile(r"""[=:]\s*(?:(["'])(?P<quoted>[^"'\s]{4,})\1|(?P<plain>(?=[^\s\d]*\d)(?=[^\sA-Za-z]*[A-Za-z])[^\s"',;<>]{5,}[^\s"',;<>.)]))""")
_SECRET_NAME = re.compile(r"""(?:token|secret|password|passwd|pwd|(?:api|access|secret|private)[_-]?key)["']?\s*\Z""", re.IGNORECASE)
_UPPER = "".join(c for c in map(chr, range(0x530)) if c.isupper())
_NAME = re.compile(rf"(?<![^\W_])(?:[OD]['’])?[{_UPPER}][^\W\d_]+(?![^\W_])")
_NEXT_NAME = re.compile(rf"[ \u00a0-](?:(?i:{PARTICLES}) )?({_NAME.pattern}|[{_UPPER}](?=\. | [{_UPPER}]))")
_SMALL_WORD = re.compile(rf"(?<!\w)[^\W\d_{_UPPER}]+(?!\w)")


class Permutation:
    """Keyed one-to-one maps of ``range(size)`` onto itself that leave no value in place."""

    def __init__(self, key: bytes):
        self.key = key

    def _mix(self, kind: str, turn: int, value: int, bits: int) -> int:
        """``bits`` keyed bits: one hash of the input, drawn out by as many numbered hashes of it as they need."""
        seed = hashlib.blake2b(f"{kind} {turn} {value:x}".encode(), key=self.key)
        blocks = []
        for block in range(-(-bits // 512)):
            numbered = seed.copy()
            numbered.update(f" {block}".encode())
            blocks.append(numbered.digest())
        return int.from_bytes(b"".join(blocks)) & ((1 << bits) - 1)

    def _shuffled(self, kind: str, value: int, size: int, turns: range) -> int:
        """A Feistel network on the next even number of bits, walked until it is back in range."""
        half = max(1, -(-(size - 1).bit_length() // 2))
        kind, low = f"{kind} {size:x}", (1 << half) - 1
        while True:
            left, right = value >> half, value & low
            for turn in turns:
                if turns.step > 0:
                    left, right = right, left ^ self._mix(kind, turn, right, half)
                else:
                    left, right = right ^ self._mix(kind, turn, left, half), left
            value = left << half | right
            if value < size:
                return value

    def of(self, kind: str, value: int, size: int) -> int:
        """Shuffle, step on by a keyed distance, shuffle back: one-to-one and never ``value`` itself."""
        if size < 2:
            return value
        step = 1 + self._mix(f"{kind} step", 0, size, size.bit_length() + 128) % (size - 1)
        there = (self._shuffled(kind, value, size, range(6)) + step) % size
        return self._shuffled(kind, there, size, range(5, -1, -1))


def products(sizes: list[int]) -> list[list[int]]:
    """``sizes``, then the products of its neighbours two by two, up to the product of all."""
    levels = [sizes or [1]]
    while len(levels[-1]) > 1:
        levels.append([math.prod(levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def joined(digits: list[int], levels: list[list[int]]) -> int:
    """The number with these digits, each below its size; halves are joined first, which keeps long ones fast."""
    digits = digits or [0]
    for sizes in levels[:-1]:
        digits = [digits[i] * sizes[i + 1] + digits[i + 1] if i + 1 < len(sizes) else digits[i] for i in range(0, len(sizes), 2)]
    return digits[0]


def parted(value: int, levels: list[list[int]]) -> list[int]:
    """The digits that :func:`joined` makes ``value`` of."""
    digits = [value]
    for sizes in reversed(levels[:-1]):
        digits = [d for i, v in enumerate(digits) for d in (divmod(v, sizes[2 * i + 1]) if 2 * i + 1 < len(sizes) else (v,))]
    return digits


def checksum(digits: str) -> int:
    """The Luhn check digit that belongs after ``digits``."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def iban_check(country: str, body: str) -> str:
    """The check digits of an international account number."""
    digits = "".join(str(int(c, 36)) for c in re.sub(r"\s", "", body) + country)
    return f"{98 - int(digits + '00') % 97:02d}"


class Surrogates:
    """Surrogates under one key; ``given_names`` by script and gender tell persons."""

    def __init__(self, key: str, given_names: Mapping[tuple[str, str], list[str]] = GIVEN_NAMES):
        self.given_names = {n: (names, i) for names in given_names.values() for i, n in enumerate(names)}
        self.permutation = Permutation(hashlib.sha256(key.encode()).digest())
        self.letters = lru_cache(100_000)(self._letters)
        self.given = lru_cache(10_000)(self._given)

    def _letters(self, kind: str, text: str) -> str:
        """Permute digits, vowels and consonants among themselves; keep case and all other signs."""
        lower = text.lower()
        alphabets = [_CLASS.get(c) for c in lower] if len(lower) == len(text) else [None] * len(text)
        levels = products([len(a) for a in alphabets if a])
        value = joined([a.index(c) for c, a in zip(lower, alphabets, strict=False) if a], levels)
        form = "".join("." if a else c for a, c in zip(alphabets, lower, strict=False))
        value = self.permutation.of(f"{kind} {form} {[a and a[0] for a in alphabets]}", value, levels[-1][0])
        new = iter(parted(value, levels))
        out = []
        for c, alphabet in zip(text, alphabets, strict=True):
            if alphabet:
                letter = alphabet[next(new)]
                c = letter.upper() if c.isupper() else letter
            out.append(c)
        return "".join(out)

    def number(self, text: str) -> tuple[str, str] | None:
        """Kind and surrogate of a number, or nothing if it only looks like one."""
        digits = re.sub(r"\D", "", text)
        if text.count(".") == 3 and "+" not in text and len(re.findall(r"\d+", text)) == 4:
            parts = [int(p) for p in text.split(".")]
            if max(parts) > 255:
                return None
            return "ip", ".".join(map(str, self.permutation.of("ip", int.from_bytes(bytes(parts)), 1 << 32).to_bytes(4)))
        prefix = ""
        if len(digits) >= 13 and text[0] != "+":
            if len(digits) not in (15, 16) and int(digits[-1]) != checksum(digits[:-1]):
                return None  # an order number or the like
            kind, body = "card", self.letters("card", digits[:-1])
            new = body + str((int(digits[-1]) - checksum(digits[:-1]) + checksum(body)) % 10)
        else:
            kind = "id" if re.fullmatch(r"\d{3}-\d{2}-\d{4}", text) else "phone"
            country = re.match(r"\+\d{1,3}(?=[ .(-])", text) or _CALLING_CODE.match(text)
            prefix = country[0] if country else ""
            new = self.letters(kind, re.sub(r"\D", "", text[len(prefix) :]))
        left = iter(new)
        return kind, prefix + re.sub(r"\d", lambda _: next(left), text[len(prefix) :])

    def account(self, text: str) -> str | None:
        """Surrogate of an international account number with right check digits; nothing for other text."""
        country, check, body = text[:2], text[2:4], text[4:]
        if iban_check(country, body) != check:
            return None
        new = self.letters("account", body)
        return country + iban_check(country, new) + new

    def ipv6(self, text: str) -> str | None:
        """Surrogate of an IPv6 address; nothing for other text."""
        try:
            value = int(IPv6Address(text))
        except ValueError:
            return None
        return str(IPv6Address(self.permutation.of("ipv6", value, 1 << 128)))

    def email(self, text: str) -> str:
        name, _, domain = text.rpartition(".")
        return f"{self.letters('email', name)}.{domain}"

    def _given(self, name: str) -> str:
        names, at = self.given_names[name]
        return names[self.permutation.of(names[0], at, len(names))]

    def name(self, name: str) -> str:
        return self.given(name) if name in self.given_names else self.letters("surname", name)


def further_names(text: str, first: re.Match[str], small_words: set[str]) -> list[tuple[int, int]]:
    """Where the middle names, initials and surnames stand that follow a title or given name."""
    spans: list[tuple[int, int]] = []
    last, at, surnames = first[0], first.end(), 0
    while True:
        at += text.startswith(".", at) and (last in TITLES or len(last) == 1)
        part = _NEXT_NAME.match(text, at)
        if not part or part[1] in TITLES:
            break
        last, at = part[1], part.end()
        no_name = last.lower() in STOP_WORDS or last in NAMED_AFTER
        if surnames and (no_name or last.lower() in small_words):
            break
        spans.append(part.span(1))
        if no_name:
            break
        surnames += len(last) > 1
    return spans


def find_persons(text: str, given_names: Container[str]) -> list[tuple[int, int]]:
    """Where names of persons stand.

    Names are collected where they follow a title or given name, then found wherever the
    text repeats them, before or after.
    """
    starts = [m for m in _NAME.finditer(text) if m[0] in given_names or m[0] in TITLES]
    if not starts:
        return []
    small_words = set(_SMALL_WORD.findall(text))
    spans: set[tuple[int, int]] = set()
    known: set[str] = set()
    at = 0
    for m in starts:
        if m.start() < at:
            continue
        further = further_names(text, m, small_words)
        names = {text[start:end] for start, end in further if end - start > 1}
        names = {n for n in names if n.lower() not in STOP_WORDS and n not in NAMED_AFTER}
        if m[0] in ALSO_WORDS:
            if not names:
                continue
            spans.add(m.span())
            if text[max(0, m.start() - 4) : m.start()].rstrip(" \"'“„«(")[-1:] in ("", ".", "!", "?", ":", "\n"):
                names = set()  # a sentence may start with the word, as in "Will Parliament agree"
        elif m[0] in given_names:
            known.add(m[0])
        spans.update(further)
        known |= names
        at = max([m.end(), *(end for _, end in further)])
    for m in _NAME.finditer(text):
        if m[0] in known:
            spans.add(m.span())
        elif m[0][-1] == "s" and m[0][:-1] in known and m.span() not in spans:
            spans.add((m.start(), m.end() - 1))
    return sorted(spans)


def find_and_replace(text: str, surrogates: Surrogates) -> tuple[str, list[tuple[str, int, int, str]]]:
    """The text with surrogates, and what was found: kind, start, end (in the old text), surrogate."""
    found: list[tuple[str, int, int, str]] = []
    for m in re.finditer("@", text):
        start = m.start()
        while start and (text[start - 1].isalnum() or text[start - 1] in "._+%-"):
            start -= 1
        while start < m.start() and text[start] in ".-+%":
            start += 1
        domain = _DOMAIN.match(text, m.end())
        if domain and start < m.start():
            found.append(("email", start, domain.end(), surrogates.email(text[start : domain.end()])))
    for m in _ASSIGNED.finditer(text):
        if _SECRET_NAME.search(text[max(0, m.start() - 20) : m.start()]):
            found.append(("secret", *m.span(m.lastgroup), surrogates.letters("secret", m[m.lastgroup])))
    found += (("secret", *m.span(1), surrogates.letters("secret", m[1])) for m in _KEY.finditer(text))
    for kind, pattern, surrogate in (("account", _IBAN, surrogates.account), ("ip", _IPV6, surrogates.ipv6)):
        found += ((kind, *m.span(), new) for m in pattern.finditer(text) if (new := surrogate(m[0])))
    for m in (m for area in _DIGITS.finditer(text) for m in _NUMBER.finditer(text, *area.span())):
        if m.start() and (text[m.start() - 1].isdigit() or text[m.start() - 1 : m.start() + 1] in ("..", "--")):
            continue
        if "." in m[0] and _VERSION.search(text[max(0, m.start() - 10) : m.start()]):
            continue
        if new := surrogates.number(m[0]):
            found.append((new[0], *m.span(), new[1]))
    found += (("person", start, end, surrogates.name(text[start:end])) for start, end in find_persons(text, surrogates.given_names))
    found.sort(key=lambda f: (f[1], -f[2]))
    kept, parts, at = [], [], 0
    for kind, start, end, new in found:
        if start >= at:
            parts += text[at:start], new
            kept.append((kind, start, end, new))
            at = end
    return "".join([*parts, text[at:]]), kept


def replace_personal_data(
    docs: DataFrame,
    key: str,
    text_col: str = "text",
    entities_col: str | None = None,
    more_names: Mapping[tuple[str, str], Iterable[str]] | None = None,
) -> DataFrame:
    """``docs`` with surrogates in its texts; null texts stay null.

    Persons are told by given names. ``more_names`` adds to the known ones, by script and
    gender like ``{("latin", "f"): ["Ngozi"]}``; other lists give other surrogates.

    With ``entities_col`` a column of that name lists what was replaced: kind, start and end
    in the old text, and the surrogate; it takes the place of a column that has the name already.
    All other columns and repeated rows stay as they are.
    """
    docs_columns = docs.columns
    at = docs_columns.index(text_col)
    kind = "array<struct<kind:string,start:int,end:int,surrogate:string>>"
    entity = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("surrogate", pa.string())]))
    schema = docs.withColumn(entities_col, F.lit(None).cast(kind)).schema if entities_col else docs.schema

    given_names = with_names({group: list(names) for group, names in (more_names or {}).items()})

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key, given_names)
        names = ("kind", "start", "end", "surrogate")
        for batch in batches:
            done = [(None, []) if t is None else find_and_replace(t, surrogates) for t in batch[at].to_pylist()]
            columns = dict(zip(docs_columns, batch.columns, strict=True))
            columns[text_col] = pa.array([t for t, _ in done], pa.string())
            if entities_col:
                columns[entities_col] = pa.array([[dict(zip(names, e, strict=True)) for e in es] for _, es in done], entity)
            yield pa.record_batch(list(columns.values()), names=list(columns))

    return docs.mapInArrow(replace, schema)
