"""Personal data in texts, found by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits, URL
schemes and cue words such as "iban" or "token". A small parser for each kind then
expands an anchor to the boundaries of the item around it and validates it, so text
without anchors costs one automaton step per character, whatever the patterns are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.frames import table

Span = tuple[int, int]

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account", "secret")

# Anchor texts, all in lower case, and the parser that each calls.
ANCHORS = {
    "@": "email",
    "+": "phone",
    **{str(d): "digits" for d in range(10)},
    "http://": "url",
    "https://": "url",
    "ftp://": "url",
    "iban": "account",
    "account": "account",
    "acct": "account",
    "ssn": "account",
    **dict.fromkeys(("password", "passwd", "passphrase", "pwd", "secret", "token", "credential", "credentials"), "secret"),
    **dict.fromkeys(("api_key", "api-key", "api key", "apikey", "access_key", "access key", "accesskey"), "secret"),
    **dict.fromkeys(("private_key", "privatekey", "auth", "authorization"), "secret"),
    "bearer": "bearer",
    "-----begin ": "private_key",
    "akia": "access_key",
}

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
URL_REST = re.compile(r"""[^\s<>"'|\\^`{}]+""")
ACCOUNT = re.compile(r"(?:\s*(?:number|no\.?|#))?\s*[:=#]?\s*([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}|[0-9](?:[\x20-]?[0-9]){5,33})(?![A-Za-z0-9])")
# The rest of a name such as secret_access_key or tokenValue, after its cue.
NAME_REST = re.compile(r"(?i:[_-][a-z0-9]++|access|key|value)*+")
# Between a name and its value: closing quotes and brackets, a sign, an opening quote, an authorization scheme.
ASSIGNED = re.compile(r"""["'\]]*+\s*+[:=]=?>?\s*+["']?(?i:(?:bearer|basic|token)\s++)?""")
SECRET = re.compile(r"""(?!-----BEGIN)[^\s"']{8,}""")
# Without a sign before it, a word after "bearer" is a token only if it holds a digit.
BEARER = re.compile(r"""\s++(?=[^\s"'0-9]*+[0-9])""")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z0-9]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----")
KEY_END = re.compile(r"-----END [A-Z0-9 ]++-----")
KEY_LINES = re.compile(r"(?:(?:\s|\\n)++[A-Za-z0-9+/=]{16,}+)*+")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")

# Characters of an IBAN by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST",
        26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}

_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor, kind in ANCHORS.items():
        found.add_word(anchor, (len(anchor), kind))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def iban(text: str) -> bool:
    moved = text[4:] + text[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _email(text: str, at: int, free_from: int) -> Span | None:
    """The address around an at-sign; its local part may not reach before ``free_from``."""
    start = at
    while start > free_from and text[start - 1] in LOCAL:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end()) if domain else None


def _ips(text: str, at: int) -> tuple[int, list[Span]]:
    """The end of the dotted number that starts here, and its groups of four parts up to 255."""
    run = DOTTED.match(text, at)
    parts = [m.span() for m in re.finditer("[0-9]+", run.group())]
    found = []
    for i in range(0, len(parts) - 3, 4):
        # Leading zeros aside, more than three digits are above 255.
        if all(len(p := run.group()[a:b].lstrip("0")) <= 3 and int(p or 0) <= 255 for a, b in parts[i : i + 4]):
            found.append((at + parts[i][0], at + parts[i + 3][1]))
    return run.end(), found


def _url(text: str, start: int, end: int) -> Span | None:
    rest = URL_REST.match(text, end)
    stop = end + len(rest.group().rstrip(".,;:!?)]")) if rest else end
    return (start, stop) if stop > end else None


def _iban_end(text: str) -> int | None:
    """Where the IBAN ends that a run of capitals, digits and spaces starts with.

    The words after it may be a bank code or another number. Readings of the country's
    length come first, then longer ones.
    """
    readings = [(end, text[:end].replace(" ", "")) for end in (*(m.start() for m in re.finditer(" ", text)), len(text))]
    readings.sort(key=lambda r: (len(r[1]) == IBAN_LENGTHS.get(r[1][:2]), r[0]), reverse=True)
    return next((end for end, plain in readings if len(plain) >= 15 and iban(plain)), None)


def _account(text: str, end: int) -> Span | None:
    found = ACCOUNT.match(text, end)
    if not found:
        return None
    start, stop = found.span(1)
    if text[start].isdigit():
        return start, stop
    length = _iban_end(found.group(1))
    return (start, start + length) if length else None


def _secret(text: str, name_end: int, bearer: bool, free_from: int) -> Span | None:
    """The value that follows a name, or the word "bearer", which ends at ``name_end``.

    It may not start before ``free_from``, so cues within a long value do not read it again.
    """
    gap = ASSIGNED.match(text, name_end) or (BEARER.match(text, name_end) if bearer else None)
    value = SECRET.match(text, gap.end()) if gap and gap.end() >= free_from else None
    return value.span() if value else None


def _private_key(text: str, start: int) -> Span | None:
    """A private key from its header to its footer, or to its last whole line if it is cut off."""
    header = PRIVATE_KEY.match(text, start)
    if not header:
        return None
    footer = KEY_END.match(text, max(text.find("-----", header.end()), header.end()))
    return start, (footer or KEY_LINES.match(text, header.end())).end()


def find(text: str) -> dict[str, list[Span]]:
    """The spans of every kind in a text, in order and without overlap within a kind."""
    spans: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys((*KINDS, "dotted", "name"), 0)  # where the next item of a kind may start
    # Lower-casing ASCII text as a whole is fast; elsewhere it could change the length.
    lowered = text.lower() if text.isascii() else text.translate(_ASCII_LOWER)
    for last, (length, kind) in _automaton().iter(lowered):
        start, end = last + 1 - length, last + 1
        span = None
        if kind == "email":
            span = _email(text, start, free["email"])
        elif kind == "phone":
            number = PHONE.match(text, start)
            span = number.span() if number and 9 <= len(re.findall("[0-9]", number.group())) <= 15 else None
        elif kind == "digits":
            if start >= free["dotted"]:
                free["dotted"], ips = _ips(text, start)
                spans["ip"] += ips
            if start >= free["card"]:
                number = CARD.match(text, start)
                free["card"] = number.end() if number else end
                digits = re.sub("[ -]", "", number.group()) if number else ""
                if 13 <= len(digits) <= 19 and luhn(digits):
                    spans["card"].append(number.span())
            continue
        elif kind == "url":
            span = _url(text, start, end)
        elif kind == "account":
            span = _account(text, end)
        elif kind in ("secret", "bearer"):
            # Every cue within a name leads to the same value.
            if end > free["name"]:
                free["name"] = NAME_REST.match(text, end).end()
                span = _secret(text, free["name"], kind == "bearer", free["secret"])
            kind = "secret"
        elif kind == "private_key":
            span, kind = _private_key(text, start), "secret"
        elif kind == "access_key":
            key, kind = ACCESS_KEY.match(text, start), "secret"
            span = key.span() if key else None
        if span and span[0] >= free[kind]:
            free[kind] = span[1]
            spans[kind].append(span)
    return spans


def _written(spans: dict[str, list[Span]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in kinds for a, b in spans[kind])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find(t or "") for t in batch.column(1).to_pylist()]
        columns = {"doc_id": batch.column(0)}
        columns |= {f"n_{k}": pa.array([len(f[k]) for f in found], pa.int64()) for k in KINDS}
        columns |= {"base_spans": pa.array([_written(f, BASE_KINDS) for f in found], pa.string()), "spans": pa.array([_written(f, KINDS) for f in found], pa.string())}
        yield pa.RecordBatch.from_pydict(columns)


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` how many items of each kind its text holds, and where.

    ``base_spans`` lists emails, IP addresses, payment cards and phone numbers, ``spans``
    also URLs, accounts and secrets, as kind:start:end in code points, end exclusive. A
    null or empty text has none; repeated rows give repeated results.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(_scan, f"doc_id {id_type}, {counts}, base_spans string, spans string")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with a digest of the base spans."""
    found = personal_data(table(spark, folder, "documents"))
    counts = [f"n_{k}" for k in KINDS]
    return found.select("doc_id", *counts[:4], F.sha2("base_spans", 256).alias("base_sha256"), "spans", *counts[4:])
