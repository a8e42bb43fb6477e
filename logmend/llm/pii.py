"""Personal data: patterns propose spans, checksums confirm them, context adjusts scores."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StringType, StructField,
                               StructType)

# Reported order of the kinds; the first four are reported whatever their context.
KINDS = ("email", "ip", "card", "phone", "iban", "short_card")
MAILBOX = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
WORD_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
# Characters of an IBAN by country.
IBAN_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items()
    for country in countries.split()}
DIGIT = re.compile("[0-9]")
NOT_DIGIT = re.compile("[^0-9]+")

# Score without context, and words that raise it when they stand within CONTEXT characters.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "short_card": 0.3}
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank"),
    "short_card": ("card", "amex", "american express", "diners", "credit"),
}
CONTEXT = 40
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.5

SPANS = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()),
    StructField("end", IntegerType()), StructField("score", DoubleType())]))


def luhn(digits: str) -> bool:
    """Whether the last digit is right for the Luhn checksum."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN's check digits are right."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Addresses from left to right, found from their @ so that long words cost no retries."""
    free = at = 0
    while (at := text.find("@", at)) >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(MAILBOX))
        host = DOMAIN.match(text, at) if start < at else None
        at = free = host.end() if host else at + 1
        if host:
            yield "email", start, at


def _ibans(text: str) -> Iterator[tuple[str, int, int]]:
    """IBANs as long as their country prescribes; of other countries, the longest that is right."""
    at = 0
    while m := IBAN.search(text, at):
        at = m.start() + 4
        size = IBAN_SIZES.get(m[0][:2])
        ends = [e.start() for e in WORD_END.finditer(text, at, m.end() + 1) if e.start() <= m.end()]
        for end in reversed(ends):
            account = text[m.start():end].replace(" ", "")
            if (len(account) == size if size else len(account) >= 15) and mod97(account):
                yield "iban", m.start(), end
                at = end
                break


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        size = len(digits := NOT_DIGIT.sub("", m[0]))
        if 13 <= size <= 19 and luhn(digits):
            yield "card" if size >= 16 else "short_card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            yield "phone", *m.span()
    yield from _ibans(text)


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Spans (kind, start, end, score) in code points, by kind as in ``KINDS``, then start."""
    text = text or ""
    found = list(_emails(text))
    if DIGIT.search(text):
        found += _numbers(text)
    spans = []
    for kind, start, end in sorted(found, key=lambda s: (KINDS.index(s[0]), s[1])):
        near = (text[max(0, start - CONTEXT):start] + " " + text[end:end + CONTEXT]).lower()
        bonus = CONTEXT_BONUS if any(w in near for w in CONTEXT_WORDS[kind]) else 0.0
        score = min(1.0, SCORES[kind] + bonus)
        if score >= LEAST_SCORE:
            spans.append((kind, start, end, score))
    return spans


def personal_spans(text: Column) -> Column:
    """Column of the personal data in a text column; empty for NULL and empty texts."""

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("kind", "start", "end", "score")
        for texts in batches:
            yield pd.Series([[dict(zip(names, s)) for s in find_spans(t)] for t in texts],
                            dtype=object)

    return spans(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pii``: kind, start, end and score of each span of personal data.

    Positions count code points, the end is exclusive.  E-mail addresses, IP addresses,
    card numbers and phone numbers are always reported; IBANs must pass their checksum,
    and card numbers of 13 to 15 digits need a telling word nearby as well.  Every row
    gives one row, repeated ones and those with a NULL id too; an existing ``pii`` column
    is replaced.
    """
    return docs.withColumn("pii", personal_spans(F.col("text")))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every text of ``documents``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    base = KINDS[:4]
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    always = F.filter("pii", lambda s: s["kind"].isin(*base))
    count = lambda kind: F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long")
    return find_personal_data(docs).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(F.array_join(F.transform(always, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("pii", place), ",").alias("spans"))
