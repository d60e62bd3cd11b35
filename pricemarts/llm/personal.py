"""Finding personal data: patterns propose, checksums confirm, context adjusts.

Each finding has a kind, its place in the text (code points, end exclusive) and
a score. Mail addresses, IP addresses, payment cards and phone numbers are
always reported when their pattern and check hold; the score tells how sure the
context makes them. Bank account numbers need a valid mod-97 checksum. Social
security numbers have no checksum, so they are reported only beside a word that
announces them.

All scans are linear in the text's length, also for very long runs of letters
or digits. Defined results: null and empty texts have no findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds whose findings never depend on the context, in the order of reports.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Z0-9])")
#: Characters of an account number by its country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21, "CR": 22,
    "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22,
    "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30,
    "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27,
    "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31,
    "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}
ACCOUNT = {n: re.compile(rf"[A-Z0-9](?: ?[A-Z0-9]){{{n - 1}}}(?![A-Z0-9])") for n in set(IBAN_LENGTHS.values())}
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Score of a confirmed finding, and what a context word near it adds.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
CONTEXT_GAIN = 0.3
CONTEXT_CHARACTERS = 48
CONTEXT = {
    "email": re.compile(r"e-?mail|contact|write to|address", re.I),
    "ip": re.compile(r"\bip\b|host|server|client|login", re.I),
    "card": re.compile(r"card|visa|master|credit|debit|payment", re.I),
    "phone": re.compile(r"phone|tel\b|call|mobile|fax|contact", re.I),
    "iban": re.compile(r"iban|account|bank|transfer", re.I),
    "ssn": re.compile(r"\bssn\b|social security", re.I),
}
REPORTED_FROM = 0.5


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, ``@`` and domain, found from each ``@`` outwards."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern and checksum hold."""
    yield from (("email", a, b) for a, b in emails(text))
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield "ip", *m.span()
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= len(DIGIT.findall(m[0])) <= 15:
            yield "phone", *m.span()
    for m in IBAN.finditer(text):
        account = m[0][:2] in IBAN_LENGTHS and ACCOUNT[IBAN_LENGTHS[m[0][:2]]].match(m[0])
        if account and mod97(account[0].replace(" ", "")):
            yield "iban", m.start(), m.start() + account.end()
    for m in SSN.finditer(text):
        yield "ssn", *m.span()


def find(text: str | None) -> list[tuple[str, int, int, float]]:
    """Findings as (kind, start, end, score), by kind and then by place."""
    found = []
    for kind, start, end in proposals(text or ""):
        near = text[max(0, start - CONTEXT_CHARACTERS):start] + " " + text[end:end + CONTEXT_CHARACTERS]
        score = min(1.0, SCORES[kind] + CONTEXT_GAIN * bool(CONTEXT[kind].search(near)))
        if kind in BASE_KINDS or score >= REPORTED_FROM:
            found.append((kind, start, end, score))
    return found


def personal_data(text: Column) -> Column:
    """Array of findings in a text."""
    @F.pandas_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def findings(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end", "score"), f)) for f in find(t)] for t in texts], dtype=object)

    return findings(text)
