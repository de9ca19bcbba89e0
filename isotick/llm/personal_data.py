"""Detect and mask personally identifiable information (PII) with row-level Spark expressions.

A regex finds candidate spans, a validator such as a checksum verifies them, and context words raise
or lower their score. Offsets are zero-based code point positions with an exclusive end. Patterns use
possessive quantifiers and lookbehinds to avoid quadratic backtracking and stack overflows on long
runs of digits or letters.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotick.llm.arrays import bind_once, prefix_scan, total
from isotick.llm.corpus import null_to_empty

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT_BONUS, DOUBT_PENALTY = 0.35, 0.25
CARD_CONTEXT_WORDS = "card|visa|mastercard|amex"
PHONE_CONTEXT_WORDS = "phone|telephone|tel|mobile|fax|call"
# A number that follows one of these words is unlikely to be PII.
NEGATIVE_CONTEXT_WORDS = (
    "order|invoice|serial|version|isbn|sku|tracking|checksum|commit"
)

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"
_UTF32_BE_BOM = b"\x00\x00\xfe\xff"


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string ends in a valid Luhn check digit."""

    def luhn_value(char: Column, index: Column) -> Column:
        weighted = char.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return total(F.transform(F.split(F.reverse(digits), ""), luhn_value)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN of digits and uppercase letters has valid mod-97 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ipv4_address(span: Column) -> Column:
    return F.forall(F.split(span, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(span: Column) -> Column:
    return bind_once(
        _extract_digits(span),
        lambda digits: F.length(digits).between(13, 19) & passes_luhn(digits),
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII. Spans that fail the ``confirms`` validator are always dropped.

    ``score`` is the base score before context is applied. Below ``MIN_SCORE``, a span needs one of
    ``support_words`` nearby; at ``MIN_SCORE + DOUBT_PENALTY`` or above, it is kept in any context.
    ``needs`` is a cheap prefilter regex that every span must match, used to skip most texts early.
    """

    kind: str
    pattern: str
    score: float
    support_words: str
    confirms: Callable[[Column], Column] = lambda span: F.lit(True)
    needs: str = "[0-9@]"


BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|contact|write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        "ip|host|address",
        _is_ipv4_address,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", 0.8, CARD_CONTEXT_WORDS, _is_card_number
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        PHONE_CONTEXT_WORDS,
        lambda span: F.length(_extract_digits(span)).between(9, 15),
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + (
    # The base patterns merge adjacent numbers into a single match, which then fails validation.
    Recognizer(
        "adjoining_card",
        r"(?<![0-9])[0-9]{13,19}+(?![0-9])(?:(?=[ -][0-9])|(?<=[0-9][ -][0-9]{13,19}))",
        0.7,
        CARD_CONTEXT_WORDS,
        passes_luhn,
    ),
    Recognizer(
        "adjoining_phone",
        r"\+[0-9]{1,3} ?\([0-9]{3}\) ?[0-9]{3}[-. ][0-9]{4}(?=[ ().-]++[0-9])",
        0.7,
        PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9][A-Z]?)?)\b",
        0.8,
        "iban|account|bank",
        lambda span: passes_mod_97(F.replace(span, F.lit(" "))),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        "ssn|social security|taxpayer",
        lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9])",
        0.3,
        PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        0.3,
        "token|secret|password|key|apikey|bearer",
        lambda span: span.rlike("[0-9]") & span.rlike("[A-Za-z]"),
    ),
)


def find_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of PII spans with the fields ``kind``, ``start``, ``end`` and ``score``.

    Spans are ordered by recognizer, then by start. Each recognizer yields its leftmost non-overlapping
    matches, but spans of different kinds may overlap. Null or empty text has no spans.
    """
    candidates = F.concat(
        *(
            _find_candidate_spans(null_to_empty(text), recognizer)
            for recognizer in recognizers
        )
    )
    passes_prefilter = text.rlike(
        "|".join(dict.fromkeys(recognizer.needs for recognizer in recognizers))
    )
    accepted = F.filter(candidates, lambda span: span["score"] >= min_score)
    return F.when(passes_prefilter, accepted).otherwise(F.array().cast(_SPANS_TYPE))


def _find_candidate_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return all matches for one recognizer, with a null score for those that fail validation.

    Spark does not expose match offsets, so they are derived from cumulative match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            score = _score_with_context(recognizer, gaps[index], gaps[index + 1])
            score = F.when(recognizer.confirms(matches[index]), score)
            return F.struct(
                F.lit(recognizer.kind), end - F.length(matches[index]), end, score
            )

        lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(prefix_scan(lengths, operator.add), build_span).cast(
            _SPANS_TYPE
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = bind_once(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_SPANS_TYPE))

    return bind_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_or_empty
    )


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    def contains_keyword(context: Column, keywords: str) -> Column:
        return context.rlike(rf"(?i)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")

    before = F.right(before, F.lit(CONTEXT_BEFORE))
    surrounding_text = F.concat_ws(" ", before, F.left(after, F.lit(CONTEXT_AFTER)))
    bonus = SUPPORT_BONUS * contains_keyword(surrounding_text, recognizer.support_words)
    penalty = DOUBT_PENALTY * contains_keyword(before, NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(recognizer.score + bonus - penalty, F.lit(1.0)), 2)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Null text stays null.

    Overlapping spans are merged and take the kind of the earliest span, with ties going to the longest.
    """

    def to_sortable_span(span: Column) -> Column:
        fields = span["start"].alias("start"), -span["end"], span["end"].alias("end")
        return F.struct(
            *fields, F.format_string("[%s]", F.upper(span["kind"])).alias("mask")
        )

    def apply_masks(sorted_spans: Column, max_ends: Column, utf32: Column) -> Column:
        def build_fragment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            prefix = _slice_utf32(utf32, prev_end, span["start"])
            return F.when(span["start"] >= prev_end, F.concat(prefix, span["mask"]))

        suffix = _slice_utf32(utf32, F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(sorted_spans, build_fragment), suffix)

    def mask_if_needed(sorted_spans: Column) -> Column:
        masked = bind_once(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: bind_once(
                F.encode(text, "UTF-32"),
                lambda utf32: apply_masks(sorted_spans, max_ends, utf32),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, masked).otherwise(text)

    return bind_once(F.sort_array(F.transform(spans, to_sortable_span)), mask_if_needed)


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    """Extract a substring from UTF-32 bytes, which unlike UTF-8 allow constant-time indexing."""
    byte_slice = F.substring(utf32, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(_UTF32_BE_BOM), byte_slice), "UTF-32")
