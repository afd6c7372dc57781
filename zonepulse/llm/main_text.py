"""Extract the article from a page aligned with its site's wrapper.

The wrapper identifies template text and records the average text length of each slot across the site. The
article is the smallest region containing most of that slot text, so a short article is still found next to a
long advert or comment thread.

Static text is not necessarily template text, because duplicates of an article also repeat their text. It must
also appear on a large share of the site's pages, co-occur with different articles, and make up less of the
article than the slots do.
"""

from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass

from zonepulse.llm.html_tree import HEADINGS, PROSE_TAGS, TEXT, Block
from zonepulse.llm.wrappers import GROUP, Term, beside_both, text_digest

# Minimum number and share of a site's pages on which a text must be identical to be a template candidate.
MIN_TEMPLATE_SUPPORT = 3
MIN_TEMPLATE_SHARE = 0.3

_DOMINANT_SHARE = 0.6
_LANDMARK_BONUS = 4


@dataclass(slots=True)
class _Part:
    """A block that is neither boilerplate nor template. ``weight`` is its expected amount of slot text."""

    block: Block
    term: Term | None
    parts: list["_Part"]
    weight: float
    one_of_many: bool = False
    has_headline: bool = False


def extract_main_text(page: Block, wrapper: Term) -> str:
    """Return the article's text blocks in document order, one per line."""
    root = _score_block(page, wrapper, ())
    if root is None:
        return ""
    return "\n".join(
        text
        for part in _strip_template(root) or _extract_article(root)
        for text in _iter_texts(part)
    )


def _strip_template(root: _Part) -> list[_Part] | None:
    """Return the article, or None if no template is detected (too few pages, or all have the same article)."""
    common = _find_common_texts(root.term)
    fixed = {
        id(leaf.block): common[leaf.term.digest]
        for leaf in (_get_text_leaves(root) if common else ())
        if leaf.term
        and leaf.term.digest in common
        and leaf.term.digest == text_digest(leaf.block.text)
    }
    slot_tree = _score_block(root.block, root.term, fixed) if fixed else None
    if slot_tree is None or not slot_tree.weight:
        return None
    article = _extract_article(slot_tree)

    # Text that always co-occurs with most of this article, or with its headline, is article content.
    sizes = {
        text_digest(leaf.block.text): leaf.block.plain_chars
        for leaf in _get_text_leaves(article[-1], but=fixed)
    }
    title = {
        text_digest(leaf.block.text)
        for h1 in _iter_headlines(article[0])
        for leaf in _get_text_leaves(h1, but=fixed)
    }
    duplicate_contexts = {
        context
        for context in set(fixed.values())
        if (title and title <= context)
        or 2 * sum(sizes[digest] for digest in sizes.keys() & context)
        > sum(sizes.values())
    }
    template_ids = {
        block_id
        for block_id, context in fixed.items()
        if context not in duplicate_contexts
    }
    if duplicate_contexts:
        article = _extract_article(_score_block(root.block, root.term, template_ids))

    with_fixed = _with_fixed_texts(article, root, template_ids)
    return (
        with_fixed if _is_near_duplicate(with_fixed, template_ids, common) else article
    )


def _find_common_texts(wrapper: Term) -> dict[int, frozenset[int]]:
    """Map the digest of each sufficiently frequent fixed text to the digests that always co-occur with it."""
    occurrences: dict[tuple[str, int], list[Term]] = {}
    stack = [(wrapper, "")]
    while stack:
        term, parent_label = stack.pop()
        if term.digest:
            occurrences.setdefault((parent_label, term.digest), []).append(term)
        stack += [
            (child, parent_label if term.label == GROUP else term.label)
            for child in term.children
        ]
    common = {}
    min_support = max(MIN_TEMPLATE_SUPPORT, MIN_TEMPLATE_SHARE * wrapper.seen)
    for (_, digest), terms in occurrences.items():
        if sum(term.pages for term in terms) >= min_support:
            for term in terms:
                common[digest] = (
                    beside_both(common[digest], term.beside)
                    if digest in common
                    else term.beside
                )
    return {digest: context or frozenset() for digest, context in common.items()}


def _with_fixed_texts(
    article: list[_Part], root: _Part, fixed_ids: Container[int]
) -> list[_Part]:
    """Return the article with fixed texts restored, treating slots as the differences between near-duplicates."""
    region = next(part for part in _walk(root) if part.block is article[-1].block)
    if region.block.tag != "article" and not _has_page_specific_heading(
        article, fixed_ids
    ):
        # Without a page-specific heading, the slots may be a fragment of the article or an advert outside it.
        *_, body = expanded = _extract_article(root)
        if (
            body.block.tag in ("article", "main")
            or body.has_headline
            or any(part is region for part in _walk(body))
        ):
            return expanded
    return [*article[:-1], region]


def _is_near_duplicate(
    article: list[_Part], fixed_ids: Container[int], common_digests: Container[int]
) -> bool:
    """Check whether the article has more fixed text than slot text, both on this page and on the site average.

    If the headline is also fixed, the fixed text only has to exceed a short notice: half the average slot length.
    """
    region = article[-1]
    slot_chars = sum(
        leaf.block.plain_chars for leaf in _get_text_leaves(region, but=fixed_ids)
    )
    fixed_chars = region.block.plain_chars - slot_chars
    if not fixed_chars or region.term is None:
        return False
    slots = [
        term
        for term in region.term.walk()
        if term.plain_chars and term.digest not in common_digests
    ]
    total_slot_chars = sum(term.plain_chars for term in slots)
    if fixed_chars > max(slot_chars, total_slot_chars / region.term.seen):
        return True
    if not article[0].has_headline or _has_page_specific_heading(article, fixed_ids):
        return False
    fixed_chars -= sum(
        headline.block.plain_chars for headline in _iter_headlines(region)
    )
    return 2 * fixed_chars * sum(term.seen for term in slots) > total_slot_chars


def _has_page_specific_heading(article: list[_Part], fixed_ids: Container[int]) -> bool:
    return any(
        _get_text_leaves(part, but=fixed_ids)
        for root in article
        for part in _walk(root)
        if part.block.tag in HEADINGS
    )


def _score_block(
    block: Block,
    term: Term | None,
    template_ids: Container[int],
    tag_path: tuple[str, ...] = (),
) -> _Part | None:
    """Build a weighted tree, skipping text blocks whose ``id`` is in ``template_ids``. ``tag_path`` holds ancestor tags."""
    if block.furniture:
        return None
    if block.tag == TEXT:
        if id(block) in template_ids:
            # Keep the article's headline even if it is identical across the site.
            return (
                _Part(block, term, [], 0)
                if "article" in tag_path and "h1" in tag_path
                else None
            )
        return _Part(
            block, term, [], term.plain_chars / term.seen if term else block.plain_chars
        )

    child_terms = term.match(block.children) if term else [None] * len(block.children)
    parts, tag_path = [], (*tag_path, block.tag)
    for child, child_term in zip(block.children, child_terms):
        if part := _score_block(child, child_term, template_ids, tag_path):
            part.one_of_many = bool(child_term and child_term.repeated)
            parts.append(part)
    if not parts:
        return None
    # Normalize weights so that a list of records, such as comments, counts as a single record.
    if records := [
        part for part in parts if part.one_of_many and _is_record(part.block)
    ]:
        counts = Counter(part.block.label for part in records)
        for part in records:
            part.weight /= counts[part.block.label]
    has_headline = block.tag == "h1" or any(part.has_headline for part in parts)
    return _Part(
        block,
        term,
        parts,
        sum(part.weight for part in parts),
        has_headline=has_headline,
    )


def _walk(part: _Part) -> Iterator[_Part]:
    yield part
    for child in part.parts:
        yield from _walk(child)


def _get_text_leaves(part: _Part, but: Container[int] = ()) -> list[_Part]:
    return [
        leaf
        for leaf in _walk(part)
        if leaf.block.tag == TEXT and id(leaf.block) not in but
    ]


def _is_record(block: Block) -> bool:
    return block.tag in ("div", "li") and len(block.children) > 1


def _is_prose(part: _Part) -> bool:
    return part.block.tag in PROSE_TAGS or part.block.tag == TEXT


def _extract_article(region: _Part) -> list[_Part]:
    """Descend while one child container dominates the region's score, keeping a headline that precedes it."""

    def score(part: _Part) -> float:
        is_landmark = part.block.tag in ("article", "main") or (
            part.has_headline and len(part.parts) > 1
        )
        return part.weight * (_LANDMARK_BONUS if is_landmark else 1)

    headlines = []
    while region.block.tag != "article":
        best_index, best = max(
            enumerate(region.parts), key=lambda entry: score(entry[1])
        )
        if (
            _is_prose(best)
            or best.one_of_many
            or score(best) < _DOMINANT_SHARE * sum(map(score, region.parts))
        ):
            break
        if not best.has_headline:
            if {"h1", "p"} <= {part.block.tag for part in region.parts}:
                break
            headlines = [
                h1 for part in region.parts[:best_index] for h1 in _iter_headlines(part)
            ] or headlines
        region = best
    return [region] if region.has_headline else [*headlines[-1:], region]


def _iter_headlines(part: _Part) -> Iterator[_Part]:
    if part.block.tag == "h1":
        yield part
    elif part.has_headline:
        for child in part.parts:
            yield from _iter_headlines(child)


def _iter_texts(part: _Part) -> Iterator[str]:
    """Yield the part's texts, skipping lists and containers that hold only links on every page."""
    if part.block.tag == TEXT:
        yield part.block.text
    elif part.weight or part.block.tag not in ("div", "ol", "section", "ul"):
        for child in part.parts:
            yield from _iter_texts(child)
