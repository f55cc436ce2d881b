"""Personal data in documents: patterns propose spans, checksums confirm them, nearby words raise their score.

Payment cards must pass the Luhn check and international bank account numbers the mod-97 check.  A span's score starts
with how telling its kind is and rises if a word that belongs to the kind stands in the 40 characters before it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.llm.spans import labels, match_spans, no_spans, of_kind, with_value

#: Characters before a span that are searched for context words, and what such a word adds to the score.
CONTEXT_CHARS, CONTEXT_SCORE = 40, 0.3
#: Characters in a piece of a text; no fewer than those of a context.
PIECE_CHARS = 1000
#: One part of an address: at most 255, with any leading zeros.
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Characters of an international bank account number, and the country codes whose numbers have that many.
ACCOUNT_CHARS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def account_pattern() -> str:
    """Account numbers as long as their country's are, in one piece or in groups of four, whatever follows them."""
    forms = []
    for chars, countries in ACCOUNT_CHARS.items():
        groups, rest = divmod(chars - 4, 4)
        forms.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}"
                     + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""))
    return rf"\b(?:{'|'.join(forms)})\b"


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, -place, 1).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether a bank account number without spaces passes the mod-97 check."""
    moved = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(moved, "(?!^|$)"), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. Every match contains ``hint`` (an expression that is quick to search for)."""

    name: str
    hint: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind("email", "@", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.7, "mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), 0.5,
         r"\bip\b|address|host|server"),
    Kind("card", "[0-9]{2}|[0-9][ -][0-9]", r"[0-9](?:[\x20-]?[0-9]){11,}+",
         lambda m: (F.length(digits(m)) <= 19) & passes_luhn(digits(m)), 0.6, "card|visa|credit|debit|pay"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(9, 15), 0.5,
         "phone|tel|call|mobile|fax"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", account_pattern(), lambda m: passes_mod_97(F.replace(m, F.lit(" "), F.lit(""))), 0.7,
         "iban|account|bank|transfer"),
)
#: How many of KINDS belong to the base set; the others are additions.
BASE_KINDS = 4


def personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, scores) for every row of ``documents`` (doc_id, text).

    ``spans`` lists kind:start:end by start, comma-joined, and ``scores`` the score of each, from 0 to 1. ``base_sha256``
    digests the spans of the base kinds.  A NULL text holds nothing.
    """
    text = F.col("text")
    spans = [F.when(text.rlike(k.hint), match_spans(text, k.pattern, i, k.name, k.confirmed)).otherwise(no_spans())
             for i, k in enumerate(KINDS)]
    found = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.array_sort(F.concat(*spans)).alias("found"))

    def score(pieces: Column, span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)).cast("int")
        piece = F.floor(first / PIECE_CHARS).cast("int")
        near = F.concat(F.get(pieces, piece), F.coalesce(F.get(pieces, piece + 1), F.lit("")))
        before = F.lower(F.substring(near, first % PIECE_CHARS + 1, F.least(span["start"], F.lit(CONTEXT_CHARS)).cast("int")))
        start, context = (F.get(F.array(*map(F.lit, values)), span["kind"])
                          for values in ([k.score for k in KINDS], [k.context for k in KINDS]))
        return F.round(start + F.when(F.regexp_like(before, context), CONTEXT_SCORE).otherwise(0.0), 2)

    # Counting characters from the start of a long text for each span would be slow, so the text is cut once.
    pieces = F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    scores = with_value(pieces, lambda all_: F.transform("found", lambda s: score(all_, s).cast("string")))
    return found.select(
        "doc_id", *[of_kind(F.col("found"), i).alias(f"n_{k.name}") for i, k in enumerate(KINDS[:BASE_KINDS])],
        F.sha2(labels(F.filter("found", lambda s: s["kind"] < BASE_KINDS)), 256).alias("base_sha256"),
        labels(F.col("found")).alias("spans"), F.array_join(scores, ",").alias("scores"))
