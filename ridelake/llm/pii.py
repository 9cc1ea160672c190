"""Find and redact personal data with built-in functions alone, and without a shuffle.

A regular expression proposes spans, a validator such as Luhn's rule or mod 97 confirms them, and
words nearby raise or lower their score. Addresses, card numbers and international phone numbers
stay above the default threshold in any context. Bare numbers need a word that says what they are.

The patterns are possessive and start only at the edge of a run, so they take linear time and no
stack on texts of any length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    forall,
    least,
    left,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from ridelake.llm.checksums import passes_luhn, passes_mod_97, passes_routing_check
from ridelake.llm.columns import let, prefix_sums

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
POSITIVE_CUE_BONUS = 0.3
NEGATIVE_CUE_PENALTY = 0.2

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, score: double,"
    " byte_start: int, byte_end: int>>"
)
# Words that mark a number as that of a thing rather than of a person.
_NEGATIVE_CUES = (
    "order|invoice|serial|version|build|release|isbn|sku|tracking|section|dummy"
)


@dataclass(frozen=True)
class Recogniser:
    """How one kind of personal data is proposed, confirmed and scored.

    ``pattern`` never matches the empty text, and every match holds a character of ``sign``, a cheap
    test that spares most texts the pattern. ``cues`` are alternatives of a regular expression.
    """

    kind: str
    sign: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    cues: str


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _always_valid(_: Column) -> Column:
    return lit(True)


def _is_ipv4(value: Column) -> Column:
    parts = split(value, r"\.")
    return forall(parts, lambda part: coalesce(part.try_cast("int") <= 255, lit(False)))


def _is_ipv6(value: Column) -> Column:
    """Eight groups, or fewer and one gap. Two groups alone are more often a slice in code."""
    groups = F.size(split(value, ":+"))
    gaps = regexp_count(value, lit("::"))
    return when(gaps == 0, groups == 8).otherwise((gaps == 1) & groups.between(3, 7))


def _is_card(value: Column) -> Column:
    digits = _extract_digits(value)
    return F.length(digits).between(13, 19) & passes_luhn(digits)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    account = replace(value, lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


# The countries whose IBANs end with a full group of four, by length. Only the length tells such an
# account from a short word or number that follows it.
_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBANS_OF_FULL_GROUPS = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_GROUPED_CARD_BEFORE_EXPIRY = (
    r"(?<![0-9])[0-9]{4}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})"
    r"(?= (?:[0-9]{3,4} )?[01]?[0-9]/[0-9]{2})"
)

_IP_CUES = "ip|ipv4|ipv6|address|host|server|client|login"
_CARD_CUES = "card|credit|debit|visa|mastercard|amex|kreditkarte|carte|tarjeta"
_PHONE_CUES = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"

RECOGNISERS = (
    Recogniser(
        kind="email",
        sign="@",
        pattern=(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        confirms=_always_valid,
        score=0.8,
        cues="e-?mail|mail|contact|write|courriel|correo",
    ),
    Recogniser(
        kind="ip",
        sign="0-9",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        confirms=_is_ipv4,
        score=0.7,
        cues=_IP_CUES,
    ),
    Recogniser(
        kind="card",
        sign="0-9",
        pattern=r"[0-9](?:[ -]?[0-9]){12,}+",
        confirms=_is_card,
        score=0.75,
        cues=_CARD_CUES,
    ),
    Recogniser(
        kind="phone",
        sign="+",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=_is_phone,
        score=0.7,
        cues=_PHONE_CUES,
    ),
    Recogniser(
        kind="card_among_numbers",
        sign="0-9",
        pattern=(
            r"(?<=[0-9][ -])[0-9]{13,19}+(?![0-9])|(?<![0-9])[0-9]{13,19}+(?=[ -][0-9])"
            f"|{_GROUPED_CARD_BEFORE_EXPIRY}"
        ),
        confirms=_is_card,
        score=0.55,
        cues=_CARD_CUES,
    ),
    Recogniser(
        kind="iban",
        sign="0-9",
        pattern=(
            rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBANS_OF_FULL_GROUPS}"
            r"|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
        ),
        confirms=_is_iban,
        score=0.85,
        cues="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recogniser(
        kind="ipv6",
        sign=":",
        pattern=r"(?i)\b(?:[23][0-9a-f]{3}|fe80|fd[0-9a-f]{2})(?:::?+[0-9a-f]{1,4}+\b)++",
        confirms=_is_ipv6,
        score=0.7,
        cues=_IP_CUES,
    ),
    Recogniser(
        kind="ssn",
        sign="0-9",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirms=_is_valid_ssn,
        score=0.5,
        cues="ssn|social security|taxpayer",
    ),
    Recogniser(
        kind="routing_number",
        sign="0-9",
        pattern=r"(?<![\w-])[0-9]{9}(?![\w-])",
        confirms=passes_routing_check,
        score=0.3,
        cues="routing|aba|rtn|bank",
    ),
    Recogniser(
        kind="local_phone",
        sign="0-9",
        pattern=(
            r"(?<![\w(+.-]|[0-9] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}"
            r"(?![\w-]|[ .][0-9])"
        ),
        confirms=_is_phone,
        score=0.3,
        cues=_PHONE_CUES,
    ),
    Recogniser(
        kind="credential",
        sign="0-9",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{32,}+",
        confirms=_always_valid,
        score=0.3,
        cues="token|password|secret|bearer|api[ _]?key",
    ),
)


def find_pii(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_score: float = MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """One row per input row, repeats included: the id and the ``spans`` of ``pii_spans``."""
    return docs.select(
        id_col, pii_spans(col(text_col), min_score, recognisers).alias("spans")
    )


def redact_pii(
    docs: DataFrame,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """All rows and columns, with each span replaced by its kind, as in ``<EMAIL>``.

    Spans that overlap go together under the name of the first. Other texts, null and empty ones
    among them, stay as they are.
    """
    text = col(text_col)
    redacted = let(
        pii_spans(text, min_score, recognisers),
        lambda spans: when(F.size(spans) > 0, _redact_spans(text, spans)).otherwise(
            text
        ),
    )
    return docs.withColumn(text_col, redacted)


def pii_spans(
    text: Column,
    min_score: float = MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> Column:
    """The spans that score at least ``min_score``, by recogniser and then from left to right.

    Each has ``kind``, ``score``, and ``start`` and exclusive ``end`` in code points and in UTF-8
    bytes. Spans of one kind never overlap, and a proposal that fails is not tried again in part.
    A null or empty text has no spans.
    """
    none = array().cast(_SPANS_SCHEMA)
    by_kind = [
        when(
            text.rlike(f"[{recogniser.sign}]"), _find_validated_spans(text, recogniser)
        ).otherwise(none)
        for recogniser in recognisers
    ]
    any_sign = "".join(dict.fromkeys(recogniser.sign for recogniser in recognisers))
    scoring = F.filter(concat(*by_kind), lambda span: span["score"] >= min_score)
    return when(text.rlike(f"[{any_sign}]"), scoring).otherwise(none)


def _find_validated_spans(text: Column, recogniser: Recogniser) -> Column:
    """The matches and the gaps between them tile the text, so their lengths give the positions."""

    def spans(matches: Column) -> Column:
        located = let(
            split(text, recogniser.pattern), lambda gaps: locate(matches, gaps)
        )
        return when(F.size(matches) > 0, located).otherwise(array().cast(_SPANS_SCHEMA))

    def locate(matches: Column, gaps: Column) -> Column:
        def ends_in(size: Callable[[Column], Column]) -> Column:
            steps = transform(matches, lambda match, at: size(gaps[at]) + size(match))
            return prefix_sums(steps)

        def span(ends: Column, match: Column, at: Column) -> Column:
            found = struct(
                lit(recogniser.kind).alias("kind"),
                (ends["chars"][at] - F.length(match)).alias("start"),
                ends["chars"][at].alias("end"),
                _score_with_context(recogniser, gaps[at], gaps[at + 1]).alias("score"),
                (ends["bytes"][at] - octet_length(match)).alias("byte_start"),
                ends["bytes"][at].alias("byte_end"),
            )
            return when(recogniser.confirms(match), found)

        return let(
            struct(
                ends_in(F.length).alias("chars"), ends_in(octet_length).alias("bytes")
            ),
            lambda ends: _drop_nulls(
                transform(matches, lambda match, at: span(ends, match, at))
            ),
        )

    return let(regexp_extract_all(text, lit(recogniser.pattern), 0), spans)


def _score_with_context(
    recogniser: Recogniser, before: Column, after: Column
) -> Column:
    """Context reaches ``CONTEXT_CHARS`` to each side, or to the next proposal of the same kind."""
    reach = lit(CONTEXT_CHARS)
    context = concat_ws("\n", right(before, reach), left(after, reach))

    def mentions(words: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

    adjusted = POSITIVE_CUE_BONUS * mentions(
        recogniser.cues
    ) - NEGATIVE_CUE_PENALTY * mentions(_NEGATIVE_CUES)
    return F.round(least(recogniser.score + adjusted, lit(1.0)), 2)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Cut by bytes, because finding a code point means walking the text from its start."""
    in_order = array_sort(
        transform(
            spans,
            lambda span: struct(
                span["byte_start"].alias("start"),
                (-span["byte_end"]).alias("longest_first"),
                concat(lit("<"), upper(span["kind"]), lit(">")).alias("mask"),
            ),
        )
    )
    ends = concat(array(lit(0)), array_sort(spans["byte_end"]))

    def rebuild(known: Column) -> Column:
        content, closed = known["content"], known["ends"]

        def kept_and_mask(span: Column, at: Column) -> Column:
            """A span opens a new cut if the ``at`` spans before it have all ended."""
            kept = substr(content, closed[at] + 1, span["start"] - closed[at]).cast(
                "string"
            )
            return when(closed[at] <= span["start"], concat(kept, span["mask"]))

        tail = substr(content, element_at(closed, -1) + 1).cast("string")
        return concat_ws("", transform(known["spans"], kept_and_mask), tail)

    content = text.cast("binary").alias("content")
    return let(struct(content, in_order.alias("spans"), ends.alias("ends")), rebuild)


def _drop_nulls(values: Column) -> Column:
    return F.filter(values, lambda value: value.isNotNull())
