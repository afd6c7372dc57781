"""Wrapper induction: union-free regular expressions matching all pages of a site (Crescenzi, Mecca and Merialdo, 2001).

The initial wrapper matches only the first page. Each subsequent page is aligned with the wrapper, and every
mismatch generalises it. Differing texts become a variable slot. Unmatched tags that repeat their neighbours
become a repeated group, and all others become optional. Two wrappers are aligned in the same way, so a site's
pages can be merged across any number of tasks.

Wrapper size is limited only through generalisation. A boilerplate block is a single term regardless of its
content, and in a large wrapper the rarest terms are collapsed into wildcards. Terms shared by many pages are
retained regardless of wrapper size.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import takewhile
from operator import eq, itemgetter

from zonepulse.llm.html_tree import TEXT, Block

GROUP = "()"
ANY = "*"

_MAX_GROUP_LENGTH = 4
# A wrapper that exceeds these limits is generalised, so its size scales with page size rather than page count.
_MAX_TERMS = 48
_MAX_NODES = 600
# A term is rare if it occurs less than once per this many pages.
_RARE_TERM_DIVISOR = 20


class DigestSet(frozenset[int]):
    """A set of text digests. Many terms share one instance, so it is compared by identity in constant time."""

    __hash__ = object.__hash__

    def __eq__(self, other: object) -> bool:
        return self is other


@dataclass(slots=True)
class Term:
    """A wrapper node (element, text or group of terms) with its occurrence statistics.

    ``digest`` identifies a text that is identical in every occurrence, and is None for a variable slot. A repeated
    group whose terms are all optional matches them in any order. The label ``ANY`` matches any block and its subtree.
    """

    label: str
    children: list["Term"] = field(default_factory=list)
    digest: int | None = None
    optional: bool = False
    repeated: bool = False
    seen: int = 1
    plain_chars: int = 0
    # Number of pages containing this fixed text. Within a page, only the first occurrence per parent label counts.
    pages: int = 0
    # Digests of the texts that always co-occur with this fixed text, or None if unknown.
    beside: DigestSet | None = None
    # The wrapper's page count when this term was added. Those pages are excluded from the rarity check.
    since: int = 0

    @classmethod
    def of(cls, page: Block) -> "Term":
        """Build a wrapper that matches only the given page."""
        text_terms: list[Term] = []
        seen_texts: set[tuple[str, int]] = set()

        def build_term(block: Block, parent_label: str) -> Term:
            if block.tag == TEXT:
                digest = text_digest(block.text)
                is_first = (parent_label, digest) not in seen_texts
                seen_texts.add((parent_label, digest))
                text_terms.append(
                    cls(
                        TEXT,
                        digest=digest,
                        plain_chars=block.plain_chars,
                        pages=int(is_first),
                    )
                )
                return text_terms[-1]
            if block.furniture:
                return cls(block.label)
            return cls(
                block.label,
                [build_term(child, block.label) for child in block.children],
            )

        wrapper = build_term(page, "")
        digests = DigestSet(digest for _, digest in seen_texts)
        for term in text_terms:
            term.beside = digests
        return wrapper

    @classmethod
    def from_json(cls, text: str) -> "Term":
        digest_sets: list[DigestSet | None] = [None]

        def deserialize_term(label: str, children: list, *values: object) -> Term:
            term = cls(
                label, [deserialize_term(*child) for child in children], *values[:5]
            )
            if term.digest:
                # Stay backward compatible with wrappers serialised without these two fields.
                term.pages, cooccurring = values[5:] or (term.seen, 0)
                if isinstance(cooccurring, list):
                    digest_sets.append(DigestSet(cooccurring))
                    cooccurring = -1
                term.beside = digest_sets[cooccurring]
            return term

        return deserialize_term(*json.loads(text))

    def to_json(self) -> str:
        """Serialise the wrapper to JSON. An oversized wrapper is first compacted in place."""
        for term in self.walk():
            term.since = 0
        self._compact()
        # Many texts share a co-occurrence set, so each set is written once and then referenced by ID.
        set_ids: dict[DigestSet | None, int] = {None: 0}

        def serialize_term(term: Term) -> list:
            children = [serialize_term(child) for child in term.children]
            values = [
                term.label,
                children,
                term.digest,
                term.optional,
                term.repeated,
                term.seen,
                term.plain_chars,
            ]
            if term.digest:
                cooccurring = None if term._is_rare(self.seen) else term.beside
                values += [
                    term.pages,
                    (
                        set_ids[cooccurring]
                        if cooccurring in set_ids
                        else sorted(cooccurring)
                    ),
                ]
                set_ids.setdefault(cooccurring, len(set_ids))
            return values

        return json.dumps(serialize_term(self), separators=(",", ":"))

    def walk(self) -> Iterator["Term"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def __str__(self) -> str:
        """Render the regular expression, using ``#text`` for variable slots and ``#fixed`` for template text."""
        pattern = "".join(map(str, self.children))
        if self.label == TEXT:
            pattern = TEXT if self.digest is None else "#fixed"
        elif self.label != GROUP:
            pattern = f"<{self.label}>{pattern}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({pattern}){quantifier}" if quantifier else pattern

    def absorb(self, other: "Term") -> None:
        """Generalise this wrapper to also match everything ``other`` does. Mutates ``other``; do not reuse it."""
        prev_page_count = self.seen
        for term in other.walk():
            term.since = prev_page_count
        self._merge(other)
        if self.seen // _RARE_TERM_DIVISOR > prev_page_count // _RARE_TERM_DIVISOR:
            self._compact()

    def _merge(self, other: "Term") -> None:
        self.since = min(self.since, other.since)
        self.seen += other.seen
        self.plain_chars += other.plain_chars
        self.optional |= other.optional
        self.repeated |= other.repeated
        if self.digest != other.digest:
            self.digest = self.beside = None
        elif self.digest:
            self.pages += other.pages
            self.beside = beside_both(self.beside, other.beside)
        if self.children or other.children:
            aligned = _align(self.children, other.children)
            self.children = aligned if self.label == GROUP else _limit_terms(aligned)

    def _compact(self) -> None:
        """Collapse rare terms into wildcards, rarest first. They keep a node budget even in a large template."""
        max_occurrences = 1
        while len(terms := list(self.walk())) > _MAX_NODES:
            if (
                sum(term.label != ANY and term._is_rare(self.seen) for term in terms)
                <= _MAX_NODES // 2
            ):
                break
            self._fold_rare(max_occurrences, self.seen)
            max_occurrences *= 2

    def _is_rare(self, page_count: int) -> bool:
        return self.seen * _RARE_TERM_DIVISOR < page_count - self.since

    def _fold_rare(self, max_occurrences: int, page_count: int) -> None:
        children = []
        wildcard = None
        is_unordered = _is_unordered([self])
        for child in self.children:
            if child.label == ANY or (
                child.seen <= max_occurrences and child._is_rare(page_count)
            ):
                if wildcard is None:
                    children.append(
                        wildcard := Term(
                            ANY, optional=True, repeated=True, seen=0, since=child.since
                        )
                    )
                wildcard.seen += child.seen
                wildcard.plain_chars += sum(term.plain_chars for term in child.walk())
            else:
                child._fold_rare(max_occurrences, page_count)
                children.append(child)
                wildcard = wildcard if is_unordered else None
        self.children = children

    def match(self, blocks: list[Block]) -> list["Term | None"]:
        """Return the matching child term for each block, or None where no non-wildcard term matches."""
        labels = [block.label for block in blocks]
        if labels == [term.label for term in self.children]:
            return self.children
        if len(self.children) == 1 and len(_get_members(self.children[0])) > _MAX_TERMS:
            # A group this large is always unordered and has unique labels.
            return _match_loosely(self.children, blocks)
        if matched := _match(self.children, labels):
            return [None if term.label == ANY else term for term in matched]
        return _match_loosely(self.children, blocks)


def text_digest(text: str) -> int:
    return len(text) << 32 | zlib.crc32(text.encode(errors="replace"))


@lru_cache(64)
def beside_both(ours: DigestSet | None, theirs: DigestSet | None) -> DigestSet | None:
    """Intersect two ``Term.beside`` sets, ignoring None. Cached because all texts in a template use the same pair."""
    if ours is None or theirs is None:
        return ours or theirs
    return ours if ours <= theirs else DigestSet(ours & theirs)


def _term_key(term: Term) -> str:
    return (
        f"({' '.join(child.label for child in term.children)})"
        if term.label == GROUP
        else term.label
    )


def _get_members(term: Term) -> list[Term]:
    return term.children if term.label == GROUP else [term]


def _is_unordered(terms: list[Term]) -> bool:
    return any(
        term.label == GROUP and all(child.optional for child in term.children)
        for term in terms
    )


def _align(ours: list[Term], theirs: list[Term]) -> list[Term]:
    """Merge two term sequences into one that matches everything either input matches."""
    if list(map(_term_key, ours)) != list(map(_term_key, theirs)):
        if _is_unordered(ours) or _is_unordered(theirs):
            return [_make_unordered_group(ours + theirs)]
        for pattern in dict.fromkeys(
            _member_labels(term) for term in ours + theirs if term.repeated
        ):
            ours, theirs = _collapse_repeats(ours, pattern), _collapse_repeats(
                theirs, pattern
            )
    while pattern := _find_tandem_repeat(pairs := _pair_terms(ours, theirs)):
        if (
            sum(not (our_term and their_term) for our_term, their_term in pairs)
            > 2 * _MAX_TERMS
        ):
            return [_make_unordered_group(ours + theirs)]
        ours, theirs = _collapse_repeats(ours, pattern), _collapse_repeats(
            theirs, pattern
        )
    for our_term, their_term in pairs:
        if our_term and their_term:
            our_term._merge(their_term)
        else:
            (our_term or their_term).optional = True
    return [our_term or their_term for our_term, their_term in pairs]


def _pair_terms(
    ours: list[Term], theirs: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Return the pairwise alignment of two sequences, pairing unmatched terms with None."""
    our_keys = list(map(_term_key, ours))
    their_keys = list(map(_term_key, theirs))
    if our_keys == their_keys:
        return list(zip(ours, theirs))
    if max(len(ours), len(theirs)) > _MAX_TERMS:
        # SequenceMatcher misses long runs of a single label, so pair the common prefix and suffix directly.
        prefix_len = _common_prefix_length(our_keys, their_keys)
        suffix_len = _common_prefix_length(
            our_keys[prefix_len:][::-1], their_keys[prefix_len:][::-1]
        )
        if prefix_len or suffix_len:
            our_end, their_end = len(ours) - suffix_len, len(theirs) - suffix_len
            middle = _pair_terms(ours[prefix_len:our_end], theirs[prefix_len:their_end])
            return [
                *zip(ours[:prefix_len], theirs),
                *middle,
                *zip(ours[our_end:], theirs[their_end:]),
            ]
    pairs = []
    for opcode, our_start, our_end, their_start, their_end in SequenceMatcher(
        None, our_keys, their_keys
    ).get_opcodes():
        if opcode == "equal":
            pairs += zip(ours[our_start:our_end], theirs[their_start:their_end])
        else:
            pairs += [(term, None) for term in ours[our_start:our_end]]
            pairs += [(None, term) for term in theirs[their_start:their_end]]
    return pairs


def _common_prefix_length(ours: list[str], theirs: list[str]) -> int:
    return sum(takewhile(bool, map(eq, ours, theirs)))


def _find_tandem_repeat(
    pairs: list[tuple[Term | None, Term | None]],
) -> tuple[str, ...] | None:
    """Return the label pattern of the shortest tandem repeat, on either side, that contains an unmatched term."""
    if all(our_term and their_term for our_term, their_term in pairs):
        return None
    for length in range(1, _MAX_GROUP_LENGTH + 1):
        for side in (0, 1):
            labels = [pair[side].label for pair in pairs if pair[side]]
            is_unmatched = [not pair[1 - side] for pair in pairs if pair[side]]
            for start in range(len(labels) - 2 * length + 1):
                middle, end = start + length, start + 2 * length
                pattern = labels[start:middle]
                if (
                    pattern == labels[middle:end]
                    and GROUP not in pattern
                    and any(is_unmatched[start:end])
                ):
                    return tuple(pattern)
    return None


def _member_labels(term: Term) -> tuple[str, ...]:
    return tuple(member.label for member in _get_members(term))


def _collapse_repeats(terms: list[Term], pattern: tuple[str, ...]) -> list[Term]:
    """Collapse consecutive occurrences of the label pattern into a single repeated term."""
    collapsed = []
    position = 0
    labels = tuple(term.label for term in terms)
    while position < len(terms):
        term, consumed = terms[position], 1
        if labels[position : position + len(pattern)] == pattern:
            members = terms[position : position + len(pattern)]
            consumed = len(pattern)
            term = _make_repeated_group(members) if consumed > 1 else term
            term.repeated = True
        if (
            collapsed
            and term.repeated
            and _member_labels(collapsed[-1]) == _member_labels(term) == pattern
        ):
            collapsed[-1]._merge(term)
        else:
            collapsed.append(term)
        position += consumed
    return collapsed


def _limit_terms(terms: list[Term]) -> list[Term]:
    """Fall back to an unordered group if too many terms are optional. Required terms are bounded by page size."""
    return (
        terms
        if sum(term.optional for term in terms) <= _MAX_TERMS
        else [_make_unordered_group(terms)]
    )


def _make_unordered_group(terms: list[Term]) -> Term:
    """Build the group ``(a? b? ...)+`` with one member per distinct label."""
    by_label: dict[str, Term] = {}
    for member in (member for term in terms for member in _get_members(term)):
        member.optional = True
        if (existing := by_label.setdefault(member.label, member)) is not member:
            existing._merge(member)
    return _make_repeated_group(
        sorted(by_label.values(), key=lambda member: -member.seen)
    )


def _make_repeated_group(members: list[Term]) -> Term:
    seen = max(member.seen for member in members)
    since = max(member.since for member in members)
    return Term(GROUP, members, repeated=True, seen=seen, since=since)


def _match(terms: list[Term], labels: list[str]) -> list[Term] | None:
    """Match the labels by NFA simulation. Return the term for each label, or None if there is no match."""
    members = [member for term in terms for member in _get_members(term)]
    # A state is the index of the next candidate member. Epsilon transitions advance without consuming a label.
    epsilon_transitions: list[list[int]] = [
        [i + 1] if member.optional else [] for i, member in enumerate(members)
    ] + [[]]
    transitions = [
        [i, i + 1] if member.repeated else [i + 1] for i, member in enumerate(members)
    ]
    start = 0
    for term in terms:
        end = start + len(_get_members(term))
        if term.label == GROUP and term.children:
            epsilon_transitions[start] += [end] * term.optional
            last_required = max(
                (i for i in range(start, end) if not members[i].optional), default=start
            )
            for i in range(last_required, end):
                transitions[i].append(start)
        start = end

    def add_epsilon_closure(
        states: list[int], path: tuple, reachable: dict[int, tuple]
    ) -> dict[int, tuple]:
        for state in states:
            if state not in reachable:
                reachable[state] = path
                add_epsilon_closure(epsilon_transitions[state], path, reachable)
        return reachable

    # For each state, keep the path with the fewest wildcard matches.
    active_states = add_epsilon_closure([0], (0, None), {})
    for label in labels:
        candidates = [
            (wildcard_count + (members[state].label == ANY), state, path)
            for state, (wildcard_count, path) in active_states.items()
            if state < len(members) and members[state].label in (label, ANY)
        ]
        active_states = {}
        for wildcard_count, state, path in sorted(candidates, key=itemgetter(0)):
            add_epsilon_closure(
                transitions[state],
                (wildcard_count, (members[state], path)),
                active_states,
            )
    matched, (_, path) = [], active_states.get(len(members), (0, None))
    while path:
        member, path = path
        matched.append(member)
    return matched[::-1] or None


def _match_loosely(terms: list[Term], blocks: list[Block]) -> list[Term | None]:
    members = sorted(
        (member for term in terms for member in _get_members(term)),
        key=lambda member: member.seen,
    )
    most_frequent = {member.label: member for member in members}
    return [most_frequent.get(block.label) for block in blocks]
