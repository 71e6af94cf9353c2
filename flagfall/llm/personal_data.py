"""Detect and redact personal data (PII) using built-in Spark functions, without a shuffle.

A regular expression finds candidate spans of each kind, a validator such as the Luhn or mod-97
checksum checks them, and context words raise or lower their score. Kinds with a distinctive format
always score above the default threshold. The others are reported only near a matching context word.

A card or phone number adjacent to another number, such as an expiry date, is matched together with
it and fails validation. Two additional kinds, ``pan`` and ``msisdn``, detect these cases by format.
"""

import codecs
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.corpus import sanitize_text
from flagfall.llm.expressions import let, prefix_scan

MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.3, 0.15
# Words which suggest that a match is a placeholder or some other kind of number.
_NEGATIVE_CONTEXT_WORDS = (
    "example|sample|dummy|version|build|order|invoice|serial|isbn|tracking"
)
# Card numbers without separators, or in the digit groupings used by the major issuers.
_CARD_PATTERN = (
    "(?:[0-9]{15,16}|[3-6][0-9]{3}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5}))"
)
# Countries whose IBANs end in a full group of four, keyed by length (ISO 13616). The exact length
# is needed to keep the match from consuming the next word, as in "... 7034 BIC".
_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_ACCOUNTS = [
    *(
        f"(?<=(?:{codes})..)(?: ?[A-Z0-9]){{{size - 4}}}"
        for size, codes in _IBAN_COUNTRIES.items()
    ),
    "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
]


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    ``context`` lists the keywords that boost the score, joined by ``|``. Every match contains at
    least one character from ``needs``, so texts without any of them can be skipped.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str
    needs: str = string.digits


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    """Check the Luhn sum, where every second digit from the right is doubled and digit-summed."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, i: F.when(i % 2 == 0, digit)
        .otherwise(F.translate(digit, "0123456789", "0246813579"))
        .cast("int"),
    )
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(12, 19) & _passes_luhn(
        _extract_digits(match)
    )


def _is_ip(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    """Validate the length and mod-97 checksum of an IBAN.

    With the first four characters moved to the end and A-Z mapped to 10-35, the remainder is 1.
    """

    def mod97_step(acc: Column, value: Column) -> Column:
        return (acc * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return F.length(rotated).between(15, 34) & (
        F.aggregate(values, F.lit(0), mod97_step) == 1
    )


def _is_ssn(match: Column) -> Column:
    """Reject SSNs with an area, group or serial number that is never issued."""
    return ~match.rlike("^(000|666|9)|-00-|0000$")


# The lookbehinds and possessive quantifiers in the first three patterns do not affect the matches.
# They keep matching linear and avoid JVM stack overflows on very long runs of letters or digits.
EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    confirms=lambda match: F.lit(True),
    score=0.85,
    context="e-?mail|mail|contact|courriel|correo",
    needs="@",
)
IP = Recognizer(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    confirms=_is_ip,
    score=0.7,
    context="ip|ipv4|host|server|client|address",
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    confirms=_is_card,
    score=0.8,
    context="card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    confirms=_is_phone,
    score=0.7,
    context="phone|telephone|tel|mobile|call|fax|telefon|téléphone|teléfono",
    needs="+",
)
IBAN = Recognizer(
    "iban",
    f"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9][0-9](?:{'|'.join(_IBAN_ACCOUNTS)})(?![A-Za-z0-9])",
    confirms=_is_iban,
    score=0.85,
    context="iban|bank|account|konto|compte|cuenta",
)
SSN = Recognizer(
    "ssn",
    r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
    confirms=_is_ssn,
    score=0.4,
    context="ssn|social security|taxpayer",
    needs="-",
)
LOCAL_PHONE = Recognizer(
    "tel",
    r"[+(0-9][ ().0-9-]+[0-9]",
    confirms=lambda match: ~match.startswith("+") & _is_phone(match),
    score=0.3,
    context=PHONE.context,
)
EMBEDDED_CARD = Recognizer(
    "pan",
    f"(?=[0-9])(?<![0-9])(?:(?<=[0-9][ -]){_CARD_PATTERN}(?![0-9])|{_CARD_PATTERN}(?=[ -][0-9]))",
    confirms=_is_card,
    score=0.6,
    context=CARD.context,
)
# In a digit run too long for a phone number, match the fewest whole groups covering ten digits.
EMBEDDED_PHONE = Recognizer(
    "msisdn",
    r"\+(?=(?:[0-9][ ().-]{0,3}){16})(?:[0-9][ ().-]{0,3}){9,14}?[0-9](?=[.)]? )",
    confirms=_is_phone,
    score=0.6,
    context=PHONE.context,
    needs="+",
)

BASE_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)
RECOGNIZERS = (*BASE_RECOGNIZERS, IBAN, SSN, LOCAL_PHONE, EMBEDDED_CARD, EMBEDDED_PHONE)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column: an array of ``kind``, ``start``, ``end`` and ``score`` (0 to 1).

    Offsets are zero-based code points, and ends are exclusive. Matches of one kind are leftmost and
    non-overlapping, and substrings of a match that fails validation are not retried. Spans are
    sorted by start, then by recognizer order. Null or empty text has no spans. All rows are kept,
    including duplicates and rows with a null id. An existing ``spans`` column is overwritten.
    """
    spans = let(
        sanitize_text(), lambda text: _detect_spans(text, recognizers, min_score)
    )
    return docs.withColumn("spans", spans)


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each detected span in ``text`` with a tag such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's tag. Texts without spans, including
    nulls, and all other columns are unchanged.
    """

    def redact(text: Column) -> Column:
        detected = _detect_spans(text, recognizers, min_score)
        return let(
            detected,
            lambda spans: F.when(
                F.size(spans) > 0, _replace_spans_with_tags(text, spans)
            ),
        )

    return docs.withColumn("text", F.coalesce(let(sanitize_text(), redact), "text"))


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    charset = re.escape(
        "".join(sorted({char for rec in recognizers for char in rec.needs}))
    )
    candidates = F.array(
        *(_find_candidates(text, rec, rank) for rank, rec in enumerate(recognizers))
    )
    candidates = F.when(
        text.rlike(f"[{charset}]"), F.array_compact(candidates)
    ).otherwise(F.array())
    spans = F.flatten(
        F.transform(candidates, lambda group: _validate_candidates(group, recognizers))
    )
    ordered = F.sort_array(F.filter(spans, lambda span: span["score"] >= min_score))
    fields = ("kind", "start", "end", "score")
    return F.transform(
        ordered, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )


def _find_candidates(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a recognizer's ``matches`` and the ``gaps`` around them, or null if none match."""

    def with_gaps(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern).alias("gaps")
        result = F.struct(F.lit(rank).alias("rank"), matches.alias("matches"), gaps)
        return F.when(F.size(matches) > 0, result)

    candidates = let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), with_gaps
    )
    needs_single_char = len(recognizer.needs) == 1
    return (
        F.when(text.contains(recognizer.needs), candidates)
        if needs_single_char
        else candidates
    )


def _validate_candidates(
    candidates: Column, recognizers: Sequence[Recognizer]
) -> Column:
    """Return one scored span per match, with null for matches that fail validation.

    Spark returns regex matches without their offsets. The matches alternate with the gaps produced
    by splitting on the same pattern, so end offsets are cumulative sums of gap and match lengths.
    """
    rank = candidates["rank"]
    matches = candidates["matches"]
    gaps = candidates["gaps"]

    def dispatch(selector: Callable[[Recognizer], Column | str | float]) -> Column:
        return F.coalesce(
            *(F.when(rank == n, selector(rec)) for n, rec in enumerate(recognizers))
        )

    def build_span(end: Column, i: Column) -> Column:
        before = F.get(gaps, i)
        match = F.get(matches, i)
        after = F.get(gaps, i + 1)
        context_chars = F.lit(_CONTEXT_CHARS)
        context = F.concat_ws(
            " ", F.right(before, context_chars), F.left(after, context_chars)
        )
        boosted = dispatch(
            lambda rec: rec.score + _SUPPORT * _contains_keyword(context, rec.context)
        )
        score = F.least(
            boosted - _DOUBT * _contains_keyword(context, _NEGATIVE_CONTEXT_WORDS),
            F.lit(1.0),
        )
        span = F.struct(
            (end - F.length(match)).alias("start"),
            rank.alias("rank"),
            dispatch(lambda rec: rec.kind).alias("kind"),
            end.alias("end"),
            F.round(score, 2).alias("score"),
        )
        return F.when(dispatch(lambda rec: rec.confirms(match)), span)

    lengths = F.transform(
        matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)
    )
    return F.transform(prefix_scan(lengths, operator.add), build_span)


def _contains_keyword(text: Column, keywords: str) -> Column:
    return text.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")


def _replace_spans_with_tags(text: Column, spans: Column) -> Column:
    """Replace spans with their tags, slicing the text as UTF-32 for constant-time indexing."""

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_chars(start: Column, end: Column) -> Column:
            return F.substring(utf32, 4 * start + 1, 4 * (end - start))

        def decode(part: Column) -> Column:
            # The decoder strips a leading byte order mark, so prepend one to preserve the text.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prefix = decode(slice_chars(F.get(max_ends, i), span["start"]))
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(span["start"] >= F.get(max_ends, i), F.concat(prefix, tag))

        suffix = decode(slice_chars(F.element_at(max_ends, -1), F.length(text)))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_ends = prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(running_ends, lambda ends: rebuild_text(utf32, ends)),
    )
