"""Union-free regular expressions over the tokens of web pages (Crescenzi, Mecca and Merialdo, 2001).

Each page is itself such an expression. Aligning two expressions and resolving their mismatches gives one
that matches both: differing texts become a data slot, a recurring subsequence becomes a repeated group, and a
subsequence found in only one becomes optional. Generalizing over all pages of a site yields its *wrapper*.
"""

from __future__ import annotations

import json
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

MAX_ITEMS = 64

_MAX_GROUP_LENGTH = 4
_UNORDERED_GROUP_LABEL = "(*)"


@dataclass(eq=False)
class Term:
    """An expression tree node: an element containing ``items``, a group of ``items``, or a text node.

    A text node has a ``digest`` if it is identical on all its ``pages``; otherwise it is a data slot.
    ``places`` counts the positions where a term appears, possibly several per page in an unordered group.
    ``firsts`` counts the pages on which it is the first term with its label path. For a single page,
    ``blocks`` holds the indices of the text blocks that the term represents.
    """

    label: str
    items: list[Term] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    occurrences: int = 1
    pages: int = 0
    places: int = 0
    firsts: int = 0
    chars: int = 0
    digest: int | None = None
    blocks: list[int] = field(default_factory=list)

    @property
    def is_group(self) -> bool:
        """Whether this term is a group rather than an element or text node."""
        return self.label.startswith("(")

    @property
    def is_mix(self) -> bool:
        """Whether this is an unordered group: a repeated group of optional items, one per label."""
        return self.label == _UNORDERED_GROUP_LABEL

    def walk(self) -> Iterator[Term]:
        """Yield this term and its descendants in breadth-first order."""
        queue = deque([self])
        while queue:
            term = queue.popleft()
            yield term
            queue.extend(term.items)

    def pattern(self) -> str:
        """Format the expression without its text content, such as ``ul[li[#text]+]``."""
        inner = " ".join(item.pattern() for item in self.items)
        body = (
            f"({inner})"
            if self.is_group
            else f"{self.label}[{inner}]" if inner else self.label
        )
        return body + "+" * self.repeated + "?" * self.optional


def dumps(wrapper: Term) -> str:
    """Serialize a wrapper to JSON."""

    def encode_term(term: Term) -> list:
        counts = term.occurrences, term.pages, term.places, term.firsts, term.chars
        return [
            term.label,
            term.items,
            term.optional,
            term.repeated,
            *counts,
            term.digest,
        ]

    return json.dumps(wrapper, default=encode_term, separators=(",", ":"))


def loads(serialized: str) -> Term:
    """Deserialize a wrapper from the JSON produced by :func:`dumps`."""

    def decode_term(label: str, items: list, *field_values: object) -> Term:
        return Term(label, [decode_term(*item) for item in items], *field_values)

    return decode_term(*json.loads(serialized))


def collapse_repeats(items: list[Term]) -> list[Term]:
    """Collapse consecutive similar subsequences into repeated terms, shortest subsequences first."""
    for size in range(1, _MAX_GROUP_LENGTH + 1):
        if len(items) < 2 * size:
            break
        collapsed, start = [], 0
        while start < len(items):
            unit = items[start : start + size]
            end = start + size
            while end + size <= len(items) and all(
                map(_is_similar, unit, items[end : end + size])
            ):
                for term, repeat in zip(unit, items[end : end + size]):
                    generalize(term, repeat)
                end += size
            if end == start + size:
                collapsed.append(items[start])
                start += 1
            else:
                collapsed.append(unit[0] if size == 1 else _build_group(unit))
                collapsed[-1].repeated, start = True, end
        items = collapsed
    return items


def generalize(term: Term, other: Term, same_pages: bool = False) -> Term:
    """Generalize ``term`` in place to match everything ``other`` does. ``other`` must not be reused.

    Set ``same_pages`` when both terms may occur on the same page, to avoid counting that page twice.
    """
    term.optional |= other.optional
    term.repeated |= other.repeated
    term.occurrences += other.occurrences
    term.places += other.places
    term.firsts += other.firsts
    term.pages = (
        max(term.pages, other.pages, term.firsts)
        if same_pages
        else term.pages + other.pages
    )
    term.chars += other.chars
    term.blocks += other.blocks
    if term.digest != other.digest:
        term.digest = None
    if term.is_mix:
        term.items = _merge_by_label(term.items + other.items, same_pages)
        return term
    unordered = _get_unordered_labels(term.items + other.items)
    pairs, term.items = (
        align(
            _merge_unordered_runs(term.items, unordered),
            _merge_unordered_runs(other.items, unordered),
        ),
        [],
    )
    for left, right in pairs:
        item = generalize(left, right, same_pages) if left and right else left or right
        item.optional |= not (left and right)
        term.items.append(item)
    return term


def limit_sequence_lengths(wrapper: Term) -> Term:
    """Merge runs into unordered groups until no sequence exceeds ``MAX_ITEMS``, preserving labels and counts.

    Labels with many rarely used positions are merged first, so the surrounding template keeps its order.
    """
    for term in wrapper.walk():
        if len(term.items) <= MAX_ITEMS or term.is_mix:
            continue
        position_counts, usage_counts = Counter(), Counter()
        for item in _flatten_groups(term.items):
            position_counts[item.label] += 1
            usage_counts[item.label] += item.places
        sparsity = {
            label: count * count / usage_counts[label]
            for label, count in position_counts.items()
        }
        threshold, unordered = max(sparsity.values()), _get_unordered_labels(term.items)
        while len(term.items) > MAX_ITEMS:
            threshold /= 2
            term.items = _merge_unordered_runs(
                term.items,
                unordered
                | {label for label in sparsity if sparsity[label] > threshold},
            )
    return wrapper


def prune_singletons(wrapper: Term) -> Term:
    """Drop items seen only once from a final wrapper's unordered groups; their page has the same statistics."""
    for term in wrapper.walk():
        if term.is_mix:
            term.items = [item for item in term.items if item.places > 1]
    return wrapper


def match_to_wrapper(
    items: list[Term], wrapper_items: list[Term]
) -> list[tuple[Term, Term]]:
    """Pair each of a page's ``items``, in order, with its match in ``wrapper_items``, or itself if unmatched."""
    if any(item.is_mix for item in wrapper_items):
        unknown_labels = set(_get_labels(_flatten_groups(items))).difference(
            _get_labels(_flatten_groups(wrapper_items))
        )
        items = _wrap_unordered_runs(
            items, _get_unordered_labels(wrapper_items) | unknown_labels
        )
    pairs = []
    for page_term, wrapper_term in align(items, wrapper_items):
        if page_term and page_term.is_mix:
            by_label = (
                {item.label: item for item in wrapper_term.items}
                if wrapper_term
                else {}
            )
            pairs += [
                (item, by_label.get(item.label, item)) for item in page_term.items
            ]
        elif page_term:
            pairs.append((page_term, wrapper_term or page_term))
    return pairs


def align(left: list[Term], right: list[Term]) -> list[tuple[Term | None, Term | None]]:
    """Align two sequences, maximizing match count plus similarity. Unmatched terms are paired with ``None``."""
    if _get_labels(left) == _get_labels(right):
        return list(zip(left, right))
    left, right = _group_single_repetitions(left, right), _group_single_repetitions(
        right, left
    )
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for row, one in enumerate(left):
        prev_row, curr_row = scores[row], scores[row + 1]
        for column, other in enumerate(right):
            match_score = (
                prev_row[column] + 1 + _overlap_ratio(one, other)
                if one.label == other.label
                else 0
            )
            curr_row[column + 1] = max(
                match_score, prev_row[column + 1], curr_row[column]
            )
    pairs, row, column = [], len(left), len(right)
    while row or column:
        left_gap = column > 0 and scores[row][column] == scores[row][column - 1]
        right_gap = not left_gap and scores[row][column] == scores[row - 1][column]
        row = row - (not left_gap)
        column = column - (not right_gap)
        pairs.append(
            (None if left_gap else left[row], None if right_gap else right[column])
        )
    return pairs[::-1]


def _group_single_repetitions(items: list[Term], other_items: list[Term]) -> list[Term]:
    """Group the subsequences of ``items`` that match a single repetition of a group in ``other_items``."""
    for group in other_items:
        if group.is_group:
            labels, start = group.label[1:-1].split(), 0
            while start < len(items):
                if _get_labels(items[start : start + len(labels)]) == labels:
                    items = [
                        *items[:start],
                        _build_group(items[start : start + len(labels)]),
                        *items[start + len(labels) :],
                    ]
                start += 1
    return items


def _wrap_unordered_runs(items: list[Term], labels: set[str]) -> list[Term]:
    """Wrap each run of items that use only ``labels`` in an unordered group, without merging or reordering."""
    wrapped = []
    for is_unordered, run in groupby(
        items, lambda item: labels.issuperset(_get_labels(_flatten_groups([item])))
    ):
        wrapped += (
            [
                Term(
                    _UNORDERED_GROUP_LABEL,
                    _flatten_groups(run),
                    repeated=True,
                    occurrences=0,
                )
            ]
            if is_unordered
            else run
        )
    return wrapped


def _merge_unordered_runs(items: list[Term], labels: set[str]) -> list[Term]:
    """Merge each run of items that use only ``labels`` into an unordered group."""
    if labels:
        items = _wrap_unordered_runs(items, labels)
        for item in items:
            if item.is_mix:
                item.items = _merge_by_label(item.items, same_pages=True)
    return items


def _merge_by_label(items: list[Term], same_pages: bool) -> list[Term]:
    """Merge items into one optional item per label, sorted by label."""
    merged = {}
    for item in items:
        item.optional = True
        merged[item.label] = (
            generalize(merged[item.label], item, same_pages)
            if item.label in merged
            else item
        )
    return [merged[label] for label in sorted(merged)]


def _get_unordered_labels(items: list[Term]) -> set[str]:
    return {child.label for item in items if item.is_mix for child in item.items}


def _flatten_groups(items: Iterable[Term]) -> list[Term]:
    return [
        term
        for item in items
        for term in (_flatten_groups(item.items) if item.is_group else [item])
    ]


def _build_group(items: list[Term]) -> Term:
    return Term(
        f"({' '.join(_get_labels(items))})",
        items,
        occurrences=items[0].occurrences,
        pages=items[0].pages,
    )


def _get_labels(items: list[Term]) -> list[str]:
    return [item.label for item in items]


def _overlap_ratio(one: Term, other: Term) -> float:
    """Return the Jaccard similarity of two terms' child labels."""
    labels = set(_get_labels(one.items))
    other_labels = set(_get_labels(other.items))
    return (
        1.0
        if labels == other_labels
        else len(labels & other_labels) / len(labels | other_labels)
    )


def _is_similar(one: Term, other: Term) -> bool:
    return (
        one.label == other.label
        and len(one.items) + len(other.items) <= MAX_ITEMS
        and _overlap_ratio(one, other) > 0.5
    )
