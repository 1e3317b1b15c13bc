"""Secret scanning that links related components into credentials.

Many secrets look harmless in isolation, such as 40 alphanumeric characters or a short word after `password=`.
These are reported only if the identifier or endpoint needed to use them appears nearby in the same scope.
A credential never spans multiple texts, so components are linked within each task, without a shuffle.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from halfstar.llm.batches import map_texts
from halfstar.llm.secret_patterns import (
    DETECTORS,
    PLACEHOLDER_PATTERN,
    SCOPE_BOUNDARY_PATTERN,
    CREDENTIAL_RULES,
    Detector,
    CredentialRule,
)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_CREDENTIAL_TYPE = pa.struct(
    {
        "shape": pa.string(),
        "secret": _SPAN_TYPE,
        "identifier": _SPAN_TYPE,
        "endpoint": _SPAN_TYPE,
    }
)
_FINDINGS_TYPE = pa.struct(
    {"spans": pa.list_(_SPAN_TYPE), "credentials": pa.list_(_CREDENTIAL_TYPE)}
)
_START = attrgetter("start")
_END = attrgetter("end")


class _Span(NamedTuple):
    kind: str
    start: int
    end: int


class _Credential(NamedTuple):
    shape: str
    secret: _Span
    identifier: _Span | None
    endpoint: _Span | None


def _entropy(value: str) -> float:
    return -sum(n * math.log2(n / len(value)) for n in Counter(value).values()) / len(
        value
    )


def _detect_spans(detector: Detector, text: str) -> Iterator[tuple[_Span, _Span]]:
    """Yield the span of each detected component, paired with the span of its full regex match."""
    pattern = re.compile(detector.pattern, re.ASCII)
    group = pattern.groupindex.get("part", 0)
    for match in pattern.finditer(text):
        value = match[group] or ""
        if detector.min_length <= len(value) <= (detector.max_length or len(value)):
            if not detector.min_entropy or _entropy(value) >= detector.min_entropy:
                yield _Span(detector.kind, *match.span(group)), _Span(
                    detector.kind, *match.span()
                )


def _find_nearest_spans(
    secrets: list[_Span], candidates: list[_Span], max_distance: int
) -> Iterator[_Span | None]:
    """Interval join: for each secret, yield the nearest non-overlapping candidate within `max_distance`, or None."""
    by_start = sorted(candidates, key=_START)
    by_end = sorted(candidates[::-1], key=_END)
    for secret in secrets:
        before, after = bisect_right(by_end, secret.start, key=_END), bisect_left(
            by_start, secret.end, key=_START
        )
        distances = {
            span: secret.start - span.end
            for span in by_end[max(before - 1, 0) : before]
        }
        distances |= {
            span: span.start - secret.end for span in by_start[after : after + 1]
        }
        yield min(
            (span for span in distances if distances[span] <= max_distance),
            key=distances.get,
            default=None,
        )


def _link_credentials(
    rule: CredentialRule, spans: list[_Span]
) -> Iterator[_Credential]:
    """Yield the credentials that match `rule` among the spans of a single scope."""
    secrets, identifiers, endpoints = (
        [span for span in spans if span.kind in kinds]
        for kinds in (rule.secrets, rule.identifiers, rule.endpoints)
    )
    nearest = (
        _find_nearest_spans(secrets, candidates, rule.reach)
        for candidates in (identifiers, endpoints)
    )
    for secret, identifier, endpoint in zip(secrets, *nearest):
        if identifier or (endpoint and not rule.needs_identifier):
            yield _Credential(rule.name, secret, identifier, endpoint)


@dataclass(frozen=True)
class SecretScanner:
    """Detects credential components with `detectors` and links them using the rules in `shapes`.

    Each secret is linked to the nearest identifier and endpoint that match its rule and start in its scope;
    ties go to the earlier one. Scopes are delimited by matches of `scope_break`. A weak secret is skipped
    if it fully matches `placeholder` or if a strong detector matched the same range.

    A span covers only the component, such as the value after `token=`. For the kinds in `whole_matches`, it
    covers the full match, including the key name. Credentials always link and report the component spans.

    Each row is scanned in full and independently, so duplicate rows, empty tables and extra columns need
    no special handling.
    """

    detectors: Sequence[Detector] = DETECTORS
    shapes: Sequence[CredentialRule] = CREDENTIAL_RULES
    scope_break: str = SCOPE_BOUNDARY_PATTERN
    placeholder: str = PLACEHOLDER_PATTERN
    whole_matches: Sequence[str] = ()

    def _suspects(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Detector]]]:
        """Prefilter with RE2, yielding the index, content and matching detectors of each text that has a match."""

        def match_regex(values: pa.Array, pattern: str) -> np.ndarray:
            return pc.match_substring_regex(values, pattern).to_numpy(
                zero_copy_only=False
            )

        patterns = [
            detector.pattern.replace("(?P<part>", "(?:") for detector in self.detectors
        ]
        indexes = np.flatnonzero(
            match_regex(texts, "|".join(f"(?:{pattern})" for pattern in patterns))
        )
        candidates = texts.take(indexes)
        match_flags = zip(
            *(match_regex(candidates, pattern).tolist() for pattern in patterns)
        )
        for index, data, matched in zip(
            indexes.tolist(), candidates.to_pylist(), match_flags
        ):
            yield index, data.decode(errors="replace"), [
                d for d, hit in zip(self.detectors, matched) if hit
            ]

    def _findings(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, str, list[_Span], list[_Credential]]]:
        ranks = {detector.kind: rank for rank, detector in enumerate(self.detectors)}
        weak_kinds = {detector.kind for detector in self.detectors if detector.is_weak}
        weak_secret_kinds = weak_kinds.intersection(
            kind for rule in self.shapes for kind in rule.secrets
        )
        sort_spans = partial(sorted, key=lambda span: (span.start, ranks[span.kind]))
        for index, text, detectors in self._suspects(texts):
            spans, full_matches = [], {}
            for span, match in chain.from_iterable(
                _detect_spans(detector, text) for detector in detectors
            ):
                spans.append(span)
                if span.kind in self.whole_matches:
                    full_matches[span] = match
            strong_ranges = {span[1:] for span in spans if span.kind not in weak_kinds}
            spans = [
                span
                for span in sort_spans(spans)
                if span.kind not in weak_secret_kinds
                or not (
                    span[1:] in strong_ranges
                    or re.fullmatch(self.placeholder, text[span.start : span.end])
                )
            ]
            credentials = list(self._credentials(text, spans))
            linked_spans = {
                span for credential in credentials for span in credential[1:]
            }
            reported_spans = (
                full_matches.get(span, span)
                for span in spans
                if span.kind not in weak_kinds or span in linked_spans
            )
            yield index, text, sort_spans(reported_spans), credentials

    def _credentials(self, text: str, spans: list[_Span]) -> Iterator[_Credential]:
        """Link spans within each scope. Searches only for the end boundaries of scopes that contain a span."""
        boundary_pattern, start = re.compile(self.scope_break), 0
        while start < len(spans) - 1:
            boundary = boundary_pattern.search(text, spans[start].start + 1)
            end = (
                bisect_left(spans, boundary.start(), start + 1, key=_START)
                if boundary
                else len(spans)
            )
            if end - start > 1:
                yield from (
                    credential
                    for rule in self.shapes
                    for credential in _link_credentials(rule, spans[start:end])
                )
            start = end

    def scan(self, text: Column | str) -> Column:
        """Return a struct of the `spans` and `credentials` in a text. Both are empty for null or empty text.

        Each span has a `kind`, a `start` and an exclusive `end`, measured in code points. All strong matches
        are included, plus weak matches that belong to a credential, sorted by start and then detector order.
        Each credential has a `shape` (the rule name) and the spans of its `secret`, `identifier` and `endpoint`.
        """

        def scan_batch(texts: pa.Array) -> pa.Array:
            results = [([], [])]
            result_indexes = np.zeros(len(texts), np.int64)
            for index, _, spans, credentials in self._findings(texts):
                result_indexes[index] = len(results)
                results.append((spans, credentials))
            return pa.array(results, _FINDINGS_TYPE).take(result_indexes)

        return map_texts(
            text, scan_batch, from_arrow_type(_FINDINGS_TYPE).simpleString()
        )

    def redact(self, text: Column | str) -> Column:
        """Replace each span with `[kind]`, merging overlaps under the first span's kind. Nulls are preserved."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            results = texts.to_pylist()
            for index, content, spans, _ in self._findings(texts):
                pieces, cursor = [], 0
                for span in spans:
                    if span.start >= cursor:
                        pieces.append(f"{content[cursor : span.start]}[{span.kind}]")
                    cursor = max(cursor, span.end)
                if spans:
                    results[index] = "".join([*pieces, content[cursor:]]).encode()
            return pa.array(results, pa.binary())

        return F.when(
            F.isnotnull(text), map_texts(text, redact_batch, "BINARY").cast("string")
        )
