"""Detect and redact personally identifiable information (PII).

A regular expression finds candidate spans, a checksum or range check validates them, and context
words raise or lower their score. Four PII types are always reported once validated; the others,
which look more like ordinary numbers, only if they meet the score threshold. Every pattern runs in
linear time, even on long runs of letters or digits.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.llm.arrays import struct_array
from floodmark.llm.frames import (
    prepare_for_kernels,
    apply_kernel,
    text_bytes,
    with_struct_fields,
)

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35

# Context words that suggest a nearby number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)
_RESULT_SCHEMA = "pii_spans array<struct<kind string, start int, end int, score double>>, redacted string"


class Span(NamedTuple):
    """A detected PII span. Offsets are zero-based code point indices, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    `sign` is a cheap prefilter regex that must match any text containing a `pattern` match. `run`
    is the character class of the unbounded run that `pattern` starts with, if any: a search that
    fails at the start of such a run fails everywhere in it, so it is not retried there. Set
    `overruns` if the pattern may match past the end of the value; a match that fails validation is
    then retried without its last space-separated group.
    """

    kind: str
    pattern: str
    sign: str
    score: float
    context: str
    confirm: Callable[[str], bool] = bool
    run: str = ""
    overruns: bool = False
    always: bool = False

    def spans(self, text: str, min_score: float) -> Iterator[Span]:
        """Yield valid leftmost non-overlapping matches, applying `min_score` unless `always`."""
        for match in self._confirmed(text):
            score = self._score(text, *match.span())
            if self.always or score >= min_score:
                yield Span(self.kind, *match.span(), score)

    def _confirmed(self, text: str) -> Iterator[re.Match]:
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}") if self.run else match_regex
        )
        position = 0
        while match := match_regex.match(text, position) or search_regex.search(
            text, position
        ):
            start, position = match.span()
            while match and not self.confirm(match[0]):
                match = self.overruns and match_regex.match(
                    text, start, text.rfind(" ", *match.span())
                )
            if match:
                yield match
                position = match.end()

    def _score(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(re.findall(r"[^\W\d_]+", context_text.lower()))
        evidence = bool(words & set(self.context.split())) - bool(
            words & NON_PII_CONTEXT_WORDS
        )
        return round(min(max(self.score + CONTEXT_WEIGHT * evidence, 0.0), 1.0), 2)


def passes_luhn(number: str) -> bool:
    """Return whether the digits pass the Luhn checksum for payment cards (ISO/IEC 7812)."""
    digits = [int(digit) for digit in reversed(_extract_digits(number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Return whether an IBAN passes the mod-97 checksum (ISO 13616)."""
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


# Context words for each PII type, in English, French, German and Spanish.
_ADDRESS_WORDS = "ip ipv address adresse dirección client host login"
_CARD_WORDS = "card credit debit visa mastercard amex carte karte kreditkarte tarjeta"
_PHONE_WORDS = (
    "phone tel telephone call mobile fax téléphone telefon handy teléfono móvil"
)

RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
        sign="@",
        score=0.85,
        context="email mail contact write courriel kontakt correo",
        run="[A-Za-z0-9._%+-]",
        always=True,
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9]++(?:\.[0-9]++){3}",
        sign=r"[0-9]\.[0-9]+\.[0-9]",
        score=0.6,
        context=_ADDRESS_WORDS,
        confirm=_is_ipv4,
        run="[0-9]",
        always=True,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        sign="([0-9][ -]?){16}",
        score=0.65,
        context=_CARD_WORDS,
        confirm=lambda value: 16 <= len(_extract_digits(value)) <= 19
        and passes_luhn(value),
        always=True,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        sign=r"\+[0-9]",
        score=0.6,
        context=_PHONE_WORDS,
        confirm=lambda value: 8 <= len(_extract_digits(value)) <= 15,
        always=True,
    ),
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{1,4})\b",
        sign="[A-Z]{2}[0-9]{2}",
        score=0.85,
        context="iban account bank transfer compte konto cuenta",
        confirm=passes_mod97,
        overruns=True,
    ),
    Recognizer(
        kind="short_card",
        pattern=r"(?<![\w+])(?<![0-9][ -])[34](?:[ -]?[0-9]){12,14}(?![ -]?[0-9]|\w)",
        sign="([0-9][ -]?){13}",
        score=0.4,
        context=_CARD_WORDS,
        confirm=passes_luhn,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        sign="-[0-9]{2}-[0-9]{4}",
        score=0.4,
        context="ssn social security taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![\w+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        sign="[0-9]{3}[ .-][0-9]{4}",
        score=0.4,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        sign=":[0-9A-Fa-f]{0,4}:",
        score=0.6,
        context=_ADDRESS_WORDS,
        confirm=_is_ipv6,
    ),
)


def detect_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Scan the full `text` and add `pii_spans` (kind, start, end, score) and `redacted` columns.

    Spans are ordered by recognizer, then by start offset. Different types may overlap, but a span
    from a recognizer without `always` is dropped if earlier spans fully cover it. In `redacted`,
    each group of overlapping spans is replaced by the tag of its earliest span (longest on ties),
    such as `[EMAIL]`. Null or empty text has no spans and is unchanged. Duplicate rows are kept.
    """
    scanned_df = with_struct_fields(
        prepare_for_kernels(docs), _pii_result_column(min_score, recognizers)
    )
    return scanned_df.withColumn("redacted", F.coalesce("redacted", "text"))


def redact(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Redact `text` as in `detect_pii`, preserving all rows and other columns."""
    redacted = _pii_result_column(min_score, recognizers).redacted
    return prepare_for_kernels(docs).withColumn("text", F.coalesce(redacted, "text"))


def _pii_result_column(min_score: float, recognizers: Sequence[Recognizer]) -> Column:
    return apply_kernel(
        partial(_scan_texts, min_score, recognizers), text_bytes(), _RESULT_SCHEMA
    )


def _scan_texts(
    min_score: float, recognizers: Sequence[Recognizer], texts: pa.Array
) -> pa.Array:
    """Return each row's spans and redacted text (null if it has no PII, to cut data transfer)."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    candidate_rows = _find_matching_rows(
        texts, "|".join(recognizer.sign for recognizer in recognizers)
    )
    candidate_texts = texts.take(candidate_rows)
    decoded = dict(zip(candidate_rows, candidate_texts.cast(pa.string()).to_pylist()))
    for recognizer in recognizers:
        for row in candidate_rows[
            _find_matching_rows(candidate_texts, recognizer.sign)
        ]:
            spans = list(recognizer.spans(decoded[row], min_score))
            spans_by_row[row] += (
                spans
                if recognizer.always
                else _drop_covered_spans(spans, spans_by_row[row])
            )
    redacted = [
        _replace_spans_with_tags(decoded[row], spans) if spans else None
        for row, spans in enumerate(spans_by_row)
    ]
    return struct_array(
        pii_spans=pa.array(spans_by_row, pa.list_(_SPAN_TYPE)),
        redacted=pa.array(redacted, pa.string()),
    )


def _find_matching_rows(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )


def _drop_covered_spans(spans: list[Span], existing_spans: list[Span]) -> list[Span]:
    covered = np.zeros(spans[-1].end if spans else 0, bool)
    for span in existing_spans:
        covered[span.start : span.end] = True
    return [span for span in spans if not covered[span.start : span.end].all()]


def _replace_spans_with_tags(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
