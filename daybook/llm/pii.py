"""Replacing personal data by pseudonyms of the same format.

Each kind of value has a pattern, a test of validity, and a keyed Feistel permutation of the valid
values of its format. So a card number stays a card number with a right check digit, a date stays a
real date, and equal values get equal pseudonyms in all documents without any table or shuffle.
Whoever holds the secret can reverse it. Names and streets have no format and are not found.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date, timedelta
from functools import cache
from hashlib import sha256
from ipaddress import IPv6Address
from string import ascii_lowercase, digits
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, when

from daybook.llm import corpus
from daybook.llm.feistel import Feistel
from daybook.llm.workers import prepare_workers

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
# The days of a month whose ordinal does not end in "th".
_ORDINAL_ENDINGS = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
# Countries by the number of characters in their IBANs, as ISO 13616 registers them.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
_HEX = digits + "abcdef"
_HAS_LETTER = re.compile("[a-z]").search
# The parts of an IPv4 address by their number of digits.
_OCTETS = {
    size: [str(n) for n in range(256) if len(str(n)) == size] for size in (1, 2, 3)
}
# Arithmetic on a longer value would take quadratic time, so it is permuted in pieces.
_PIECE_SYMBOLS = 256

_FINDING = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_RESULT = pa.struct({"text": pa.string(), "pii": pa.list_(_FINDING)})
_RESULT_TYPE = (
    "struct<text: string, pii: array<struct<kind: string, start: int, end: int>>>"
)


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Replace personal data in each `text`, and add `pii`: each pseudonym's kind, start and end.

    Found are e-mail addresses, access tokens, IBANs and card numbers with right check digits, US
    social security numbers, IP and MAC addresses, dates from 1900 to 2099, and phone numbers. Where
    two overlap, the earlier in this list wins. No value is its own pseudonym. Separators stay and
    do not affect the pseudonym. Places count characters of the new text from 0, the end excluded.

    A text without findings, also a null or empty one, is unchanged. No other column is read.
    """
    return _rewrite(docs, secret, backwards=False)


def reveal(docs: DataFrame, secret: str) -> DataFrame:
    """Undo `pseudonymise` with the same secret.

    Every value comes back. So does its spelling, but for what a pseudonym cannot show: whether a
    date had leading zeros or a shortened month, and mixed case in a network address. The exception
    is a card number in groups right after four other digits. These pass as the start of its
    pseudonym one time in ten, and then the wrong groups are turned back.
    """
    return _rewrite(docs, secret, backwards=True)


def _rewrite(docs: DataFrame, secret: str, backwards: bool) -> DataFrame:
    if not secret:
        raise ValueError("pseudonyms need a secret")
    cipher = Feistel(sha256(secret.encode()).digest(), backwards)
    prepare_workers(docs.sparkSession)

    @arrow_udf(_RESULT_TYPE)
    def rewritten(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_replace_all(text, cipher) for text in texts.to_pylist()], _RESULT
        )

    # Every pattern needs one of these characters, so other texts need not leave the JVM.
    suspect = when(corpus.valid_text().rlike("[0-9@=:_]|AKIA"), corpus.valid_text())
    result = corpus.unused_name(docs, "result")
    return (
        docs.withColumn(result, rewritten(suspect))
        .withColumns(
            {"text": coalesce(f"{result}.text", "text"), "pii": col(f"{result}.pii")}
        )
        .drop(result)
    )


def _replace_all(text: str | None, cipher: Feistel) -> tuple[str | None, list[tuple]]:
    """The new text, or None if nothing was found, and the findings."""
    if text is None:
        return None, []
    found, taken = [], bytearray(len(text))
    for kind, pattern, replace in _FORMATS:
        place = 0
        while match := pattern.search(text, place):
            start, end = match.span("value")
            if not any(taken[start:end]) and (pseudonym := replace(match, cipher)):
                taken[start:end] = b"\x01" * (end - start)
                found.append((start, end, kind, pseudonym))
                place = end
            else:
                # A valid value can begin inside a refused match.
                place = match.start() + 1
    pieces, findings, done, growth = [], [], 0, 0
    for start, end, kind, pseudonym in sorted(found):
        pieces += [text[done:start], pseudonym]
        findings.append((kind, start + growth, start + growth + len(pseudonym)))
        done = end
        growth = growth + len(pseudonym) - (end - start)
    return ("".join([*pieces, text[done:]]) if found else None), findings


@cache
def _same_class(symbol: str) -> str:
    """Digits, ASCII letters, or the characters of the same kind in the same block of 128."""
    if symbol.isascii():
        return digits if symbol.isdigit() else ascii_lowercase
    block = map(chr, range(ord(symbol) & ~127, (ord(symbol) | 127) + 1))
    return "".join(other for other in block if category(other) == category(symbol))


def _permute_characters(
    value: str,
    cipher: Feistel,
    tweak: str,
    keep: int = 0,
    is_valid: Callable[[str], object] = bool,
    alphabet: Callable[[str], str] = _same_class,
) -> str | None:
    """Permute the letters and digits after the first `keep`. Separators and case stay."""
    places = [place for place, symbol in enumerate(value) if symbol.isalnum()]
    symbols = "".join(value[place] for place in places).encode().lower().decode()
    if not is_valid(symbols):
        return None
    alphabets = [*symbols[:keep], *map(alphabet, symbols[keep:])]
    result = list(value)
    permuted = cipher.permute_symbols(
        symbols, alphabets, tweak + symbols[:keep], is_valid
    )
    for place, symbol in zip(places, permuted):
        is_capital = symbol.isascii() and (value[place].isupper() or value.isupper())
        result[place] = symbol.upper() if is_capital else symbol
    return "".join(result)


def _opaque(match: re.Match[str], cipher: Feistel) -> str:
    """A mailbox or token. A hexadecimal one stays hexadecimal, and any other does not become so."""
    pieces = re.findall(f".{{1,{_PIECE_SYMBOLS}}}", match["value"])
    return "".join(_opaque_piece(piece, cipher) or piece for piece in pieces)


def _opaque_piece(piece: str, cipher: Feistel) -> str | None:
    def is_hex(symbols: str) -> bool:
        has_hex_form = re.fullmatch("[0-9a-f]{16,}", symbols) and not symbols.isdigit()
        return bool(has_hex_form) and (piece.islower() or piece.isupper())

    if is_hex("".join(filter(str.isalnum, piece.lower()))):
        return _permute_characters(piece, cipher, "hex", 0, is_hex, lambda _: _HEX)
    return _permute_characters(
        piece, cipher, "text", 0, lambda found: found and not is_hex(found)
    )


def _card(match: re.Match[str], cipher: Feistel) -> str | None:
    def passes_luhn(number: str) -> bool:
        doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
        return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0

    return _permute_characters(match["value"], cipher, "card", 1, passes_luhn)


def _iban(match: re.Match[str], cipher: Feistel) -> str | None:
    def passes_mod_97(number: str) -> bool:
        return (
            int("".join(str(int(symbol, 36)) for symbol in number[4:] + number[:4]))
            % 97
            == 1
        )

    return _permute_characters(match["value"], cipher, "iban", 2, passes_mod_97)


def _social_security(match: re.Match[str], cipher: Feistel) -> str | None:
    is_issued = re.compile(r"(?!000|666|9)\d{3}(?!00)\d{2}(?!0000)").match
    return _permute_characters(match["value"], cipher, "ssn", 0, is_issued)


def _phone(match: re.Match[str], cipher: Feistel) -> str | None:
    return _permute_characters(
        match["value"], cipher, "phone", 0, lambda n: 7 <= len(n) <= 14
    )


def _ipv4(match: re.Match[str], cipher: Feistel) -> str | None:
    octets = match["value"].split(".")
    alphabets = [_OCTETS[len(octet)] for octet in octets]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(cipher.permute_symbols(octets, alphabets, "ipv4"))


def _ipv6(match: re.Match[str], cipher: Feistel) -> str | None:
    try:
        IPv6Address(match["value"])
    except ValueError:
        return None
    return _hex_address(match, cipher)


def _hex_address(match: re.Match[str], cipher: Feistel) -> str | None:
    """An address with letters keeps at least one, which carries its case."""
    value = match["value"]
    if not any(map(str.isalpha, value)):
        return _permute_characters(value, cipher, "address")
    return _permute_characters(value, cipher, "address", 0, _HAS_LETTER, lambda _: _HEX)


def _date(match: re.Match[str], cipher: Feistel, least_day: int = 1) -> str | None:
    """The same day gets the same pseudonym in every format."""
    is_named = match["month"].isalpha()
    month = (
        _SHORT_MONTHS.index(match["month"][:3]) + 1 if is_named else int(match["month"])
    )
    try:
        day = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    while True:
        number = cipher.permute(
            (day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date"
        )
        day = FIRST_DAY + timedelta(number)
        if day.day >= least_day:
            break
    return _written_like(match, day)


def _written_like(match: re.Match[str], day: date) -> str:
    if match["month"].isalpha():
        width = 2 if match["day"].startswith("0") else 1
        month = (_MONTHS if match["month"] in _MONTHS else _SHORT_MONTHS)[day.month - 1]
    else:
        width = min(len(match["month"]), len(match["day"]))
        month = str(day.month).zfill(width)
    fields = {"year": str(day.year), "month": month, "day": str(day.day).zfill(width)}
    if match.groupdict().get("ending"):
        fields["day"] += _ORDINAL_ENDINGS.get(day.day, "th")
    in_order = iter(sorted(fields, key=match.start))
    return re.sub(r"\w+", lambda _: fields[next(in_order)], match["value"])


def _day_first_date(match: re.Match[str], cipher: Feistel) -> str | None:
    """Without dots only a day above 12 shows that it comes first, so the pseudonym has one too."""
    return _date(match, cipher, least_day=13)


def _standing_alone(value: str, before: str = "") -> re.Pattern[str]:
    """A value that is no part of a word or of a longer dotted or dashed number."""
    opening = r"(?<!\w)(?<!\d[.-])"
    closing = r"(?![.-]\d)(?:\b|(?=T\d))"
    return re.compile(f"{opening}{before}(?P<value>{value}){closing}", re.A)


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join(_MONTHS + _SHORT_MONTHS)})"
_ORDINAL_DAY = f"{_DAY}(?P<ending>st|nd|rd|th)?"
# Only its length parts an IBAN from a bank code or an amount that follows it.
_REGISTERED_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_OTHER_IBAN = r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?:[A-Z\d]{1,3}| \d[A-Z\d]{0,2})?"
# At least three groups, since two are more likely a scoped name in source code.
_IPV6 = r"(?i:[\da-f]{1,4}(?:::?[\da-f]{1,4}){2,7})"
_MAC = r"(?i:[\da-f]{2}(?:[:-][\da-f]{2}){5})"
_CARD = r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
_AMERICAN_PHONE = r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
# An apostrophe after a dot and one letter is part of a surname. Any other may be a quote.
_MAILBOX = r"[\w.%+-]+(?:'(?<=\.\w')[\w.%+-]+)?"
_ASSIGNED = r"""(?i:token|secret|passw(?:or)?d|key)["']?\s{0,3}[=:]\s{0,3}["']?"""

# Each kind of personal data: its pattern and its replacement, which gives None for invalid values.
_FORMATS = [
    (
        "email",
        re.compile(rf"(?<![\w.%+-])(?P<value>{_MAILBOX})@[\w-]+(?:\.[\w-]+)+"),
        _opaque,
    ),
    ("secret", re.compile(rf"{_ASSIGNED}(?P<value>[\w/+-]{{16,}})", re.A), _opaque),
    (
        "secret",
        re.compile(r"\b(?:AKIA|gh[pousr]_|sk_live_)(?P<value>\w{16,})", re.A),
        _opaque,
    ),
    ("iban", _standing_alone(_REGISTERED_IBAN, r"(?=[A-Z]{2}\d)"), _iban),
    ("iban", _standing_alone(_OTHER_IBAN), _iban),
    ("card", _standing_alone(_CARD), _card),
    ("ssn", _standing_alone(r"\d{3}-\d\d-\d{4}"), _social_security),
    ("ipv4", _standing_alone(r"\d{1,3}(?:\.\d{1,3}){3}"), _ipv4),
    ("ipv6", _standing_alone(_IPV6), _ipv6),
    ("mac", _standing_alone(_MAC), _hex_address),
    ("date", _standing_alone(f"{_YEAR}[-/]{_MONTH}[-/]{_DAY}"), _date),
    ("date", _standing_alone(rf"{_DAY}\.{_MONTH}\.{_YEAR}"), _date),
    ("date", _standing_alone(f"{_MONTH}[-/]{_DAY}[-/]{_YEAR}"), _date),
    (
        "date",
        _standing_alone(rf"(?P<day>1[3-9]|[23]\d)[-/]{_MONTH}[-/]{_YEAR}"),
        _day_first_date,
    ),
    ("date", _standing_alone(f"{_MONTH_NAME} {_ORDINAL_DAY},? {_YEAR}"), _date),
    ("date", _standing_alone(f"{_ORDINAL_DAY} {_MONTH_NAME},? {_YEAR}"), _date),
    ("phone", _standing_alone(_AMERICAN_PHONE, r"(?:\+?1[ .-])?"), _phone),
    (
        "phone",
        _standing_alone(r"\(?\d{1,4}\)?(?:[ .-]\d{2,8}){1,4}", r"\+\d{1,3}[ .-]"),
        _phone,
    ),
    ("phone", _standing_alone(r"\d{8,14}", r"\+\d"), _phone),
]
