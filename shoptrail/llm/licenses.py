"""Licence detection using the Dice coefficient over word bigrams.

A licence is usually a small part of a document, so each template is scored against its best-matching passage.
Bigrams are compared as multisets. Two multisets can reach a Dice coefficient ``t`` only if the smaller is at least
``t / (2 - t)`` times the size of the larger. This bound prunes templates that overlap too little with a document, and
limits the passage length.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.license_templates import TEMPLATES, Template
from shoptrail.llm.tables import text_or_empty
from shoptrail.llm.tasks import Batches, Columns, split_batches, map_batches
from shoptrail.llm.text import split_words

THRESHOLD = 0.85
_CHUNK_BYTES = 4 << 20
_EPSILON = 1e-9

Bigram = tuple[bytes, bytes]


class Match(NamedTuple):
    """A passage that matches a template. ``evidence`` is the number of shared bigrams minus the unshared ones."""

    evidence: int
    dice: float
    license: str
    family: str
    first_word: int
    end_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``license``, ``family`` and ``dice`` of its best match, and all ``matches``.

    Matching ignores case, punctuation, line breaks and the spelling of "licence". Matches are sorted by descending
    evidence, then by name; if several overlap or have the same licence, only the first is kept.

    Texts with no licence, including null and empty ones, get a null licence and no matches. Long texts are not
    truncated. Rows with a null or duplicate id are scanned normally, other columns are ignored, and empty input
    returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    scanned = map_batches(
        docs.select(F.col("doc_id").cast("long"), text_or_empty()),
        partial(_scan, templates=list(templates), threshold=threshold),
        "doc_id long, matches array<struct<"
        "evidence: int, dice: double, license: string, family: string, first_word: long, end_word: long>>",
    )
    best = F.get("matches", 0)
    return scanned.select(
        "doc_id",
        *(best[name].alias(name) for name in ("license", "family", "dice")),
        "matches",
    )


def _bigrams(text: str) -> list[Bigram]:
    return list(pairwise(split_words(text.lower().replace("licence", "license"))))


def _scan(batches: Batches, templates: list[Template], threshold: float) -> Columns:
    index = sorted(
        ((Counter(_bigrams(entry.text)), entry) for entry in templates),
        key=lambda pair: pair[0].total(),
    )
    sizes = [counts.total() for counts, _ in index]
    vocabulary = frozenset().union(*(counts for counts, _ in index))
    max_ratio = (2 - threshold) / threshold + _EPSILON

    def find_matches(text: str) -> list[Match]:
        bigrams = _bigrams(text)
        doc_counts = Counter(filter(vocabulary.__contains__, bigrams))
        candidates = [
            _find_best_passage(bigrams, counts, template, int(max_ratio * size))
            for size, (counts, template) in zip(
                sizes[: bisect_right(sizes, max_ratio * doc_counts.total())], index
            )
            if 0
            < size
            <= max_ratio * sum(map(counts.get, counts.keys() & doc_counts.keys()))
        ]
        return _deduplicate_matches(
            [match for match in candidates if match.dice >= threshold]
        )

    for batch in split_batches(batches, "text", _CHUNK_BYTES):
        yield batch["doc_id"], [
            find_matches(text) for text in batch["text"].to_pylist()
        ]


def _find_best_passage(
    bigrams: list[Bigram],
    template_bag: Counter[Bigram],
    template: Template,
    max_len: int,
) -> Match:
    """Return the first passage with the highest Dice coefficient. It must start and end on a template bigram."""
    best = Match(0, 0.0, template.license, template.family, 0, 0)
    size = template_bag.total()
    for start in (
        position for position, bigram in enumerate(bigrams) if bigram in template_bag
    ):
        unmatched, shared = dict(template_bag), 0
        for length, bigram in enumerate(bigrams[start : start + max_len], 1):
            if unmatched.get(bigram):
                unmatched[bigram] -= 1
                shared += 1
                if (dice := 2 * shared / (length + size)) > best.dice:
                    evidence = shared - (length - shared) - (size - shared)
                    best = best._replace(
                        evidence=evidence,
                        dice=dice,
                        first_word=start,
                        end_word=start + length + 1,
                    )
        if best.dice == 1:
            break
    return best


def _deduplicate_matches(matches: list[Match]) -> list[Match]:
    def has_conflict(a: Match, b: Match) -> bool:
        return a.license == b.license or (
            a.first_word < b.end_word and b.first_word < a.end_word
        )

    deduplicated = []
    for match in sorted(matches, key=lambda match: (-match.evidence, match.license)):
        if not any(has_conflict(match, existing) for existing in deduplicated):
            deduplicated.append(match)
    return deduplicated
