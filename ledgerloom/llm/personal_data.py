"""Find personal data in texts: patterns propose spans, checksums confirm them, context weighs in.

Every kind starts from the score of its pattern. Passing the kind's check adds to it, and so does a
telling word shortly before or after the span. Spans that fail their check or stay under the threshold are
dropped. E-mail addresses, IP addresses, card and international phone numbers need only their check;
account numbers need their mod-97 remainder; social security numbers, which have no check digit,
need a telling word. Everything is built from Spark's own functions.

The patterns are written so that no run of characters is scanned from more than one start and no
group is repeated recursively, which keeps them linear and safe on very long texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks the ends of matches. Where a text holds it already, a neighbour from the same private range,
# which no pattern treats differently, stands in.
_MARK, _STAND_IN = chr(0xE000), chr(0xE001)
CONTEXT_CHARS = 40
THRESHOLD = 0.5
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten. Leading zeros don't change the sum."""
    digits = _digits(value)
    places = F.split(F.reverse(F.lpad(digits, 19, "0")), "")
    # Every second digit from the right counts double, less nine when that has two digits.
    total = F.aggregate(
        F.transform(places, lambda d, i: F.when(i % 2 == 0, d).otherwise(F.translate(d, "0123456789", "0246813579"))),
        F.lit(0), lambda total, d: total + d.cast("int"))
    return F.length(digits).between(13, 19) & (total % 10 == 0)


def passes_mod97(value: Column) -> Column:
    """An account number of 15 to 34 characters whose rearranged number leaves 1 when divided by 97."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(
        c >= "A", rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97)
    return F.length(compact).between(15, 34) & (rest == 1)


# How many characters an account number has, by the country code it begins with.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in groups of four, as long as their country's are; any length for other codes."""
    known = {n: codes.replace(" ", "|") for n, codes in _ACCOUNT_LENGTHS.items()}
    forms = [rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
             for n, codes in known.items()]
    forms.append(rf"(?!{'|'.join(known.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """``hint`` is a cheap pattern that every text with a match contains."""

    name: str
    hint: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    checked: float
    words: str


_LOCAL = "A-Za-z0-9._%+-"
KINDS = [
    # After an address that ended inside such a run, the rest of the run may hold another one.
    Kind("email", "@", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.5, 0.3, "mail|contact|write|reach"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.3, 0.4, "ip|address|host|server"),
    Kind("card", "[0-9]", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){12,}+",
         passes_luhn, 0.2, 0.5, "card|visa|credit|debit|payment"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda v: F.length(_digits(v)).between(9, 15), 0.3, 0.3, "phone|call|tel|fax|mobile"),
    Kind("iban", "[A-Z][A-Z][0-9][0-9]", _account_pattern(),
         passes_mod97, 0.2, 0.6, "iban|account|bank|transfer"),
    Kind("ssn", "[0-9]-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda v: ~v.rlike("^(?:000|666|9)|-00-|0000$"), 0.2, 0.1, "ssn|social security|taxpayer"),
]
BASE_KINDS = ("email", "ip", "card", "phone")
_SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
# No kind has matches of fewer characters, so this many earlier matches fill the context before a span.
_SHORTEST = 4
_NEAR = CONTEXT_CHARS // _SHORTEST
_BLOCK = 128


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out a single time however often it is read."""
    return F.transform(F.array(value), use)[0]


def _total(first: Column, last: Column, value: Callable[[Column], Column]) -> Column:
    return F.aggregate(F.sequence(first, last), F.lit(0), lambda total, i: total + value(i))


def _located(matches: Column) -> Column:
    """Spans of the matches, whose places are running totals of what each match moves on by.

    Totals of whole blocks come first, so that a match adds up its own block only. An array that grows
    match by match would be copied for each of them.
    """
    last = F.size(matches) - 1
    blocks = F.transform(F.sequence(F.lit(0), F.floor(last / _BLOCK).cast("int")), lambda b: _total(
        b * _BLOCK, F.least(b * _BLOCK + _BLOCK - 1, last), lambda i: matches[i]["moved"]))

    def span(match: Column, i: Column, begins: Column) -> Column:
        block = F.floor(i / _BLOCK).cast("int")
        end = begins[block] + _total(block * _BLOCK, i, lambda j: matches[j]["moved"])
        near = F.transform(F.sequence(F.greatest(i - _NEAR, F.lit(0)), i), lambda j: F.concat(
            matches[j]["gap"], F.when(j < i, matches[j]["value"]).otherwise("")))
        return F.struct((end - F.length(match["value"])).alias("start"), end.alias("end"), match["value"].alias("value"),
                        F.right(F.array_join(near, ""), F.lit(CONTEXT_CHARS)).alias("before"), match["after"].alias("after"))

    begins = _once(blocks, lambda own: F.transform(own, lambda n, b: _total(F.lit(0), b, lambda i: own[i]) - n))
    return _once(begins, lambda begins: F.transform(matches, lambda match, i: span(match, i, begins)))


def _proposed(text: Column, kind: Kind) -> Column:
    """The kind's matches with their place in code points and the characters before and after them."""
    # Three pieces in turn: text between matches, a match, and a copy of what follows it.
    ahead = rf"(?:{kind.pattern})(?=((?s:.{{0,{CONTEXT_CHARS}}})))"
    marked = F.regexp_replace(text, ahead, f"{_MARK}$0{_MARK}$1{_MARK}")

    def match(pieces: Column, i: Column) -> Column:
        gap, value = pieces[3 * i], pieces[3 * i + 1]
        return F.struct((F.length(gap) + F.length(value)).alias("moved"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("gap"),
                        value.alias("value"), pieces[3 * i + 2].alias("after"))

    matches = _once(F.split(marked, _MARK, -1), lambda pieces: F.when(F.size(pieces) > 1, F.transform(
        F.sequence(F.lit(0), F.floor(F.size(pieces) / 3).cast("int") - 1), lambda i: match(pieces, i))))
    found = _once(matches, lambda matches: F.when(matches.isNotNull(), _located(matches)))
    return F.when(text.rlike(kind.hint), F.coalesce(found, F.array().cast(_SPANS))).otherwise(F.array().cast(_SPANS))


def _confirmed(text: Column, kind: Kind) -> Column:
    def scored(span: Column) -> Column:
        telling = rf"(?i)\b(?:{kind.words})"
        near = span["before"].rlike(telling) | span["after"].rlike(telling)
        score = F.lit(kind.score) + F.when(kind.check(span["value"]), kind.checked).otherwise(-1.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        F.round(score + F.when(near, 0.2).otherwise(0.0), 2).alias("score"))

    return F.filter(F.transform(_proposed(text, kind), scored), lambda span: span["score"] >= THRESHOLD)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and, for every kind, an array of its spans: ``kind``, ``start`` and ``end`` (code
    points, end exclusive) and ``score``, in order of appearance.

    Matches of a kind are the leftmost ones that don't overlap; one that fails its check is dropped
    and not tried again from a later character. Null and empty texts have empty arrays. Repeated rows
    are searched each; other columns are left out.
    """
    text = F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit(_MARK), F.lit(_STAND_IN))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    return texts.select("doc_id", *[_confirmed(F.col("text"), kind).alias(kind.name) for kind in KINDS])


def span_list(*kinds: str) -> Column:
    """The spans of these kinds as ``kind:start:end``, joined by commas."""
    spans = F.concat(*[F.col(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
