"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust the score.

Four kinds have fixed rules and always count: e-mail addresses, IPv4 addresses, payment card
numbers and international phone numbers. Other kinds start from a score that says how telling
their pattern is; a valid checksum raises it, as does a word nearby that names the kind. They
count from a score of 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from vigilo.llm.spans import Span, apart, has_word_near, report

KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("iban", "national_id", "local_phone", "spaced_card")
COUNT_FROM = 0.5

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
AT = re.compile("@")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits, as it would have begun earlier; possessive runs save retries.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+(])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])")
SPACED_CARD = re.compile(r"(?<![0-9.])[0-9]{4}([._/]|\x20{2,3})[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9.])")

ID_WORDS = re.compile(r"(?i)\b(?:ssn|social security|tax id|national id|insurance)\b")
PHONE_WORDS = re.compile(r"(?i)\b(?:phone|tel|telefon|téléphone|teléfono|mobile|cell|call|fax)\b")
CARD_WORDS = re.compile(r"(?i)\b(?:card|visa|mastercard|karte|carte|tarjeta)\b")
BANK_WORDS = re.compile(r"(?i)\b(?:iban|account|konto|compte|cuenta|bank)\b")


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Payment cards: double every second digit from the right; the digit sum ends in 0."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Bank accounts: with the first four characters moved last and letters as 10 to 35, the rest by 97 is 1."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def emails(text: str) -> Iterator[Span]:
    """Starts from each "@" and reaches back, so long words without one cost nothing."""
    done = 0
    for at in AT.finditer(text):
        place = at.start()
        if place < done:
            continue
        start = place
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < place and (domain := DOMAIN.match(text, place)):
            done = domain.end()
            yield Span("email", start, done)


def fixed_findings(text: str) -> list[Span]:
    found = list(emails(text))
    if DIGIT.search(text):
        found += [Span("ip", *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
        found += [Span("card", *m.span()) for m in CARD.finditer(text) if len(m[0]) >= 13 and 13 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
        found += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


def scored_findings(text: str) -> Iterator[Span]:
    """Findings of the further kinds: pattern score, checksum, then context."""
    for kind, pattern, score, confirm, words in (
        ("iban", IBAN, 0.2, mod_97, BANK_WORDS),
        ("national_id", NATIONAL_ID, 0.3, None, ID_WORDS),
        ("local_phone", LOCAL_PHONE, 0.5, None, PHONE_WORDS),
        ("spaced_card", SPACED_CARD, 0.2, lambda t: luhn(digits_of(t)), CARD_WORDS),
    ):
        for m in pattern.finditer(text):
            value = score if confirm is None else score + (0.5 if confirm(m[0]) else -0.5)
            value += 0.3 * has_word_near(text, *m.span(), words)
            if value >= COUNT_FROM:
                yield Span(kind, *m.span(), min(value, 1.0), False)


def find_personal_data(text: str) -> list[Span]:
    """All findings by kind, then start. Further kinds never overlap a finding made before them."""
    found = fixed_findings(text)
    return apart(found, scored_findings(text)) if DIGIT.search(text) else found


def personal_data(docs: DataFrame) -> DataFrame:
    """Findings of every whole text, see :func:`vigilo.llm.spans.report`. Empty and null texts have none."""
    return report(docs, lambda texts: list(map(find_personal_data, texts)), KINDS)
