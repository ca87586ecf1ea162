"""License text and notice detection: winnowing fingerprints select candidates and banded alignment verifies them.

The template index is broadcast, so documents are scanned without a shuffle.
(Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003.)
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort, size

from tripflow.llm.license_templates import Template, common_templates
from tripflow.llm.workers import apply_row_udf, encode_utf8

# Each hash covers GRAM characters and the minimum of every WINDOW hashes is kept, so any common
# substring of GUARANTEED_MATCH_LENGTH characters produces a shared fingerprint.
GRAM, WINDOW = 10, 5
GUARANTEED_MATCH_LENGTH = GRAM + WINDOW - 1

MAX_TEMPLATE_CHARS = 2_000_000

# Templates with fewer words require full coverage, since any one word (e.g. a version number) can be decisive.
_SHORT_TEMPLATE_WORDS = 12

# A candidate needs this fraction of the fingerprints that an unedited match at the minimum coverage would have.
_CANDIDATE_SHARE = 0.4

_WORD = re.compile(r"[^\W_]+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Alignment(NamedTuple):
    """A local alignment with ``matched`` template words in the document word range ``[first, stop)``."""

    score: int = 0
    matched: int = 0
    first: int = 0
    stop: int = 0


def winnow(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints (minimum hashes per window) and their character offsets in the concatenated words."""
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    num_windows = max(len(code_points) - GUARANTEED_MATCH_LENGTH + 1, 0)
    hashes = np.zeros(num_windows and num_windows + WINDOW - 1, np.uint64)
    for shift in range(GRAM):
        hashes += code_points[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    min_hashes = hashes[:num_windows].copy()
    is_selected = np.zeros(len(hashes), bool)
    for shift in range(1, WINDOW):
        np.minimum(min_hashes, hashes[shift : shift + num_windows], out=min_hashes)
    for shift in range(WINDOW):
        is_selected[shift : shift + num_windows] |= (
            hashes[shift : shift + num_windows] == min_hashes
        )
    offsets = np.flatnonzero(is_selected)
    return hashes[offsets], offsets


def _offsets_to_word_indices(words: Sequence[str], offsets: np.ndarray) -> list[int]:
    return np.searchsorted(
        np.cumsum(list(map(len, words))), offsets, side="right"
    ).tolist()


def _lower_preserving_offsets(text: str) -> str:
    """Lowercase ``text`` without shifting offsets. Dotted capital I is the only character that would expand."""
    return text.replace("İ", "i").lower()


def align(
    template: Sequence[str], words: Sequence[str], diagonal: int, band: int
) -> Alignment:
    """Return the best local alignment with template word ``i`` within ``band`` of document word ``i + diagonal``.

    A matching word scores 2; a substitution, deletion or insertion costs 1.
    """
    best = empty = Alignment()
    prev_row: dict[int, Alignment] = {}
    for i, expected in enumerate(template):
        row: dict[int, Alignment] = {}
        for j in range(
            max(i + diagonal - band, 0), min(i + diagonal + band + 1, len(words))
        ):
            prev = prev_row.get(j - 1, empty)
            if words[j] == expected:
                row[j] = Alignment(
                    prev.score + 2,
                    prev.matched + 1,
                    prev.first if prev.score else j,
                    j + 1,
                )
                best = max(best, row[j])
            elif (
                best_prev := max(prev, prev_row.get(j, empty), row.get(j - 1, empty))
            ).score > 1:
                row[j] = Alignment(best_prev.score - 1, *best_prev[1:])
        prev_row = row
    return best


class TemplateIndex:
    """An inverted index from each fingerprint to the templates and word positions where it occurs."""

    def __init__(self, templates: Sequence[Template], min_coverage: float, band: int):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"the templates are broadcast, and may have {MAX_TEMPLATE_CHARS} characters in all"
            )
        self._templates = templates
        self._min_coverage = min_coverage
        self._words = [
            _WORD.findall(_lower_preserving_offsets(template.text))
            for template in templates
        ]
        self._bands = [min(band, len(words) // 3) for words in self._words]
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._needed: list[float] = []
        for template_id, words in enumerate(self._words):
            hashes, offsets = winnow(words)
            if not len(hashes):
                raise ValueError(
                    f"a template needs {GUARANTEED_MATCH_LENGTH} letters and digits: {templates[template_id].text!r}"
                )
            self._needed.append(_CANDIDATE_SHARE * min_coverage * len(hashes))
            for fingerprint, word_idx in zip(
                hashes.tolist(), _offsets_to_word_indices(words, offsets)
            ):
                self._postings[fingerprint].append((template_id, word_idx))

    def _candidates(self, words: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(template_id, diagonal, band)`` wherever the document shares enough fingerprints with a template.

        Long licenses repeat phrases, so a single occurrence yields many nearby diagonals. Diagonals too
        close to come from separate occurrences are merged into one band that covers all of their bands.
        """
        hashes, offsets = winnow(words)
        shared = np.flatnonzero(
            np.fromiter(
                map(self._postings.__contains__, hashes.tolist()), bool, len(hashes)
            )
        )
        if not len(shared):
            return
        diagonals = defaultdict(list)
        for fingerprint, word_idx in zip(
            hashes[shared].tolist(), _offsets_to_word_indices(words, offsets[shared])
        ):
            for template_id, template_word_idx in self._postings[fingerprint]:
                diagonals[template_id].append(word_idx - template_word_idx)
        for template_id, hits in diagonals.items():
            hits, distinct, band = (
                np.sort(hits),
                np.unique(hits),
                self._bands[template_id],
            )
            support = hits.searchsorted(distinct + band, "right") - hits.searchsorted(
                distinct - band
            )
            pending = distinct[support >= self._needed[template_id]]
            max_span = min(2 * band, len(self._words[template_id]) // 4)
            while len(pending):
                cluster, pending = np.split(
                    pending, [pending.searchsorted(pending[0] + max_span, "right")]
                )
                midpoint = int(cluster[0] + cluster[-1]) // 2
                yield template_id, midpoint, band + int(cluster[-1]) - midpoint

    def scan(self, text: bytes) -> list[tuple[str, str, float, int, int]]:
        """Return ``(license, kind, coverage, start, end)`` for each match, sorted by position."""
        lowered = _lower_preserving_offsets(text.decode(errors="replace"))
        words, confirmed = _WORD.findall(lowered), []
        for template_id, diagonal, band in self._candidates(words):
            template = self._words[template_id]
            alignment = align(template, words, diagonal, band)
            coverage = alignment.matched / len(template)
            if coverage >= (
                1 if len(template) < _SHORT_TEMPLATE_WORDS else self._min_coverage
            ):
                confirmed.append((-alignment.score, -coverage, template_id, alignment))
        if not confirmed:
            return []
        spans = [word.span() for word in _WORD.finditer(lowered)]
        is_matched = np.zeros(len(words), bool)
        matches = []
        for _, coverage, template_id, (_, _, first, stop) in sorted(confirmed):
            if is_matched[first:stop].mean() < 0.5:
                is_matched[first:stop] = True
                matches.append(
                    (
                        *self._templates[template_id][:2],
                        -coverage,
                        spans[first][0],
                        spans[stop - 1][1],
                    )
                )
        return sorted(matches, key=lambda match: match[3:])


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.8,
    band: int = 16,
) -> DataFrame:
    """Return ``doc_id``, ``has_license``, ``licenses`` (sorted names) and all ``matches`` for each row.

    Each match has a ``license``, a ``kind``, the ``coverage`` of the template's words, and ``start``
    and exclusive ``end`` offsets in code points. Matching ignores case, punctuation and line breaks,
    and allows the alignment to shift by ``band`` words. When matches mostly overlap, the one with the
    highest alignment score is kept, with ties broken by higher coverage and then template order. Null
    and empty texts have no matches, and duplicate rows get the same result.
    """
    active_templates = common_templates() if templates is None else templates
    index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(active_templates, min_coverage, band)
    )
    match_schema = (
        "struct<license: string, kind: string, coverage: double, start: int, end: int>"
    )
    matches = apply_row_udf(
        lambda text: index.value.scan(text), f"array<{match_schema}>", encode_utf8()
    )
    return docs.select("doc_id", matches.alias("matches")).select(
        "doc_id",
        (size("matches") > 0).alias("has_license"),
        array_sort(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )
