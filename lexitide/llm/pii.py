"""PII detection and redaction using regex matching, checksum validation and context-based scoring.

Everything is a column expression, so detection and redaction need no shuffle or Python worker.
The patterns never backtrack over long runs, and no step rescans the text for each span, so very
large texts and texts with many matches are safe to process.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitide.llm.documents import (
    bind_once,
    text_or_empty,
    restore_columns_with_text,
    alias_passthrough_columns,
)
from lexitide.operators.columns import with_column_no_pushdown

CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, 0.2
MIN_SCORE = 0.5
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one type of PII.

    Candidates are the leftmost non-overlapping matches of ``pattern``; those that fail ``valid`` are
    dropped. ``score`` is the base score. It increases by :data:`SUPPORT` if a ``support`` context word is
    nearby, and decreases by :data:`DOUBT` if a ``doubt`` context word is. ``hint`` is a cheap prefilter
    that must be true for every text containing a match.
    """

    kind: str
    pattern: str
    score: float
    support: str
    doubt: str = "(?!)"
    valid: Callable[[Column], Column] = lambda match: F.lit(True)
    hint: Callable[[Column], Column] = lambda text: F.lit(True)


def passes_luhn(number: Column) -> Column:
    """Check whether a string's digits pass the Luhn checksum used by payment cards."""
    digits = F.split(F.reverse(_extract_digits(number)), "").try_cast("array<int>")
    weighted = F.transform(
        digits,
        lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return F.aggregate(weighted, F.lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Check whether an IBAN has a plausible length and a valid mod-97 checksum."""

    def validate(iban: Column) -> Column:
        rotated = F.split(
            F.concat(F.substring(iban, 5, 30), F.substring(iban, 1, 4)), ""
        )
        values = F.transform(
            rotated, lambda character: F.conv(character, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            values,
            F.lit(0),
            lambda acc, value: (acc * F.when(value < 10, 10).otherwise(100) + value)
            % 97,
        )
        return F.length(iban).between(15, 34) & (remainder == 1)

    return bind_once(F.replace(account, F.lit(" ")), validate)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SECRET_NAMES = "password|passwd|secret|token|api_key|apikey|api-key"

# These four still reach MIN_SCORE after the DOUBT penalty, so valid matches are reported in any context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        support="e-?mail|contact|write|courriel|correo",
        hint=lambda text: text.contains("@"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        support="ip|address|host|server|client",
        doubt="version|release|section|build",
        valid=lambda match: match.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
        hint=_has_digit,
    ),
    Recognizer(
        "card",
        r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        0.75,
        support="card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
        doubt="isbn|order|tracking|serial",
        valid=passes_luhn,
        hint=_has_digit,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        support="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        valid=lambda match: F.length(_extract_digits(match)).between(9, 15),
        hint=lambda text: text.contains("+"),
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)(?!\w)",
        0.8,
        support="iban|account|bank|transfer|konto|compte|cuenta",
        valid=passes_mod97,
        hint=_has_digit,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        support="ssn|social security",
        valid=lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
        hint=_has_digit,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(2-9])(?<![\w+.-]|[0-9] )(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.3,
        support="phone|tel|call|mobile|fax",
        doubt="order|invoice|serial",
        hint=_has_digit,
    ),
    Recognizer(
        "secret",
        rf"""(?i:{_SECRET_NAMES}) ?[=:] ?["']?(?=[A-Za-z_/+.-]*+[0-9])[\w/+.-]{{8,}}+["']?""",
        0.6,
        support="login|user|auth|credentials",
        doubt="example|placeholder|dummy",
        hint=lambda text: text.contains("=") | text.contains(":"),
    ),
    Recognizer(
        "access_key",
        r"(?<!\w)(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{16,}+)(?!\w)",
        0.8,
        support="key|token|secret",
        doubt="example|placeholder|dummy",
        hint=lambda text: text.contains("AKIA") | text.contains("_"),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row, where each PII span is ``(kind, start, end, score)``.

    Positions are zero-based code point offsets with an exclusive end. Spans are ordered by recognizer and
    then by start; spans of different kinds may overlap. A null or empty text has no spans. Null and
    duplicate ids pass through. Other columns are ignored, and empty input produces empty output.
    """
    return _with_spans(docs.select("doc_id", "text"), recognizers, min_score).select(
        "doc_id", "spans"
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in the text with a tag such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged under the tag of the first, or of the longest if they share a start.
    Null texts and texts without spans are unchanged.
    """
    detected = _with_spans(alias_passthrough_columns(docs), recognizers, min_score)
    redacted = F.when(
        F.size("spans") > 0, _redact(F.col("readable"), F.col("spans"))
    ).otherwise(F.col("text"))
    return restore_columns_with_text(
        with_column_no_pushdown(detected, "redacted", redacted),
        F.col("redacted"),
        docs.columns,
    )


def _with_spans(
    docs: DataFrame, recognizers: Sequence[Recognizer], min_score: float
) -> DataFrame:
    candidates = F.concat(
        *(_find_spans(F.col("readable"), recognizer) for recognizer in recognizers)
    )
    accepted = F.filter(candidates, lambda span: span.score >= min_score)
    return with_column_no_pushdown(
        docs.withColumn("readable", text_or_empty()), "spans", accepted
    )


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return the validated, scored spans for one recognizer.

    The matches and the gaps between them cover the whole text, so a prefix sum of their lengths gives the offsets.
    """

    def build_span(match: Column, end: Column, before: Column, after: Column) -> Column:
        context = F.lower(
            F.concat_ws(
                " ",
                F.right(before, F.lit(CONTEXT_CHARS)),
                F.left(after, F.lit(CONTEXT_CHARS)),
            )
        )
        has_support_word, has_doubt_word = (
            context.rlike(rf"(?<!\pL)(?:{words})(?!\pL)").cast("int")
            for words in (recognizer.support, recognizer.doubt)
        )
        score = F.round(
            F.least(
                recognizer.score + SUPPORT * has_support_word - DOUBT * has_doubt_word,
                F.lit(1.0),
            ),
            2,
        )
        return F.when(
            recognizer.valid(match),
            F.struct(F.lit(recognizer.kind), end - F.length(match), end, score),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return bind_once(
            _prefix_scan(segment_lengths, lambda acc, length: acc + length),
            lambda ends: F.transform(
                matches,
                lambda match, i: build_span(match, ends[i + 1], gaps[i], gaps[i + 1]),
            ),
        )

    def locate_if_matched(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            bind_once(
                F.split(text, recognizer.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    spans = F.when(
        recognizer.hint(text),
        bind_once(
            F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_if_matched
        ),
    )
    return F.array_compact(
        F.coalesce(spans.cast(_SPANS_TYPE), F.array().cast(_SPANS_TYPE))
    )


def _redact(text: Column, spans: Column) -> Column:
    def replace_spans(
        utf32_bytes: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(BOM_UTF32_BE),
                    utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            tag = F.format_string("[%s]", F.upper(span.kind))
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), tag),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_gap_and_tag), ""), tail
        )

    def redact_sorted(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing at an offset doesn't scan the preceding text.
        utf32_bytes = F.encode(text, "UTF-32")
        max_ends = _prefix_scan(sorted_spans["end"], lambda a, b: F.greatest(a, b))
        return bind_once(
            utf32_bytes,
            lambda encoded: bind_once(
                max_ends, lambda ends: replace_spans(encoded, sorted_spans, ends)
            ),
        )

    keyed_spans = F.transform(
        spans, lambda span: F.struct(span.start, -span.end, span.alias("span"))
    )
    return bind_once(F.sort_array(keyed_spans)["span"], redact_sorted)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return zero followed by the running aggregate of a non-empty integer array.

    Appending to an array copies it, so the n values are processed in blocks of sqrt(n).
    """

    def scan(block: Column, initial: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial),
            lambda acc, value: F.array_append(
                acc, combine(F.element_at(acc, -1), value)
            ),
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(items))).cast("int")
        return F.transform(
            F.sequence(F.lit(1), F.size(items), block_size),
            lambda start: F.slice(items, start, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_prefixes = scan(
            F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine)),
            F.lit(0),
        )
        return bind_once(
            block_prefixes,
            lambda prefixes: F.transform(
                blocks,
                lambda block, i: F.slice(scan(block, prefixes[i]), 2, F.size(block)),
            ),
        )

    return F.concat(
        F.array(F.lit(0)),
        F.flatten(bind_once(bind_once(values, split_into_blocks), scan_blocks)),
    )
