"""Extract article text from web pages using the text and punctuation ratios of their tag paths.

An article's paragraphs share a tag path, which holds long, well-punctuated text in a single container. Menus
spread little text over many nodes, and comments spread theirs over many containers. Text length and punctuation
are therefore aggregated per path: in total, per node and per container. The path following the headline gets
extra weight. These features are smoothed over the path tree, so that headings and lists benefit from neighbouring
paragraphs, and then fused into one score. Nodes on paths that meet a threshold are classified as content. Links,
and regions that the markup or a heading identifies as menus, adverts or comments, contribute nothing to a path.

Each page is processed independently, so no shuffle is needed.
"""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.llm.columns import text_or_empty
from finclose.llm.html_blocks import (
    HEADING_TAGS,
    PROSE_TAGS,
    SUBDIVISION_TAGS,
    Block,
    Node,
    parse_page,
)

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")
# Decay factor applied when a path's features propagate into or out of a page region.
_CROSS_REGION_DECAY = 0.2
_LEAD_WEIGHT = 2.5
# A shorter block with no trailing punctuation is treated as a byline or date rather than a lead paragraph.
_MIN_LEAD_CHARS = 100
_MAX_LINK_DENSITY = 0.5
_SEPARATOR_CHARS = len(" | ")
# Headings of comment or teaser sections, and advert labels, in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ )?((readers?'? )?comments?|(leser)?kommentare?|commentaires?|comentarios?)( \(\d+\))?:?"
    r"|\d+ (repl(y|ies)|responses?)|leave a (comment|reply)"
    r"|related (articles|posts|stories)|ähnliche artikel|articles similaires|artículos relacionados",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile("advertisement|anzeige|publicité|publicidad", re.IGNORECASE)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``text``, the article extracted from ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with blank lines
    in document order. A path is content if it scores at least ``threshold`` times the page's highest score.

    Null, empty and boilerplate-only pages produce an empty string. Pages are never truncated, and malformed markup
    is parsed on a best-effort basis. Tied paths both count as content. All rows are returned, including duplicates,
    and empty input produces empty output. Existing ``text`` and ``n_chars`` columns are overwritten, and all other
    columns are preserved.
    """

    @F.arrow_udf("string")
    def extract_article_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article(page.as_py(), threshold) for page in html), pa.string()
        )

    extracted = pages.withColumn("text", extract_article_udf(text_or_empty("html")))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_article(html: str, threshold: float) -> str:
    """Return the main text of a single page."""
    elements, blocks = parse_page(html)
    blocks = _remove_navigation(
        _remove_labelled_boilerplate(blocks, elements), elements
    )
    if not blocks:
        return ""
    headline_indices = [
        idx for idx, block in enumerate(blocks) if block.may_be_headline
    ]
    paths, element_path_ids = _build_tag_paths(
        elements, [blocks[idx].element for idx in headline_indices]
    )
    block_path_ids = [element_path_ids[block.element] for block in blocks]
    features = _compute_path_features(len(paths), block_path_ids, blocks, elements)
    if headline_indices:
        _boost_headline_and_lead(
            features, paths, block_path_ids, blocks, headline_indices
        )
    scores = _fuse_features(_smooth_features(features, paths))[block_path_ids]
    content_mask = (scores > 0) & (scores >= threshold * scores.max())
    return "\n\n".join(
        block.text
        for block, is_content in zip(blocks, content_mask.tolist(), strict=True)
        if is_content
    )


def _remove_labelled_boilerplate(
    blocks: list[Block], elements: list[Node]
) -> list[Block]:
    """Drop advert labels and sections with a boilerplate heading such as "3 Comments".

    A section ends at the next sibling heading of equal or higher rank, or at the end of the heading's container.
    """
    last_descendant = list(range(len(elements)))
    for idx, element in reversed(list(enumerate(elements))):
        last_descendant[element.parent] = max(
            last_descendant[element.parent], last_descendant[idx]
        )

    def is_in_section(heading: Node, block: Block) -> bool:
        is_sibling = elements[block.element].parent == heading.parent
        ends_section = (
            is_sibling and block.tag in HEADING_TAGS and block.tag <= heading.tag
        )
        return (
            heading.parent <= block.element <= last_descendant[heading.parent]
            and not ends_section
        )

    content_blocks, boilerplate_heading = [], None
    for block in blocks:
        if block.may_be_headline or not (
            boilerplate_heading and is_in_section(boilerplate_heading, block)
        ):
            starts_boilerplate = (
                block.tag in HEADING_TAGS
                and not block.may_be_headline
                and _BOILERPLATE_HEADING.fullmatch(block.text)
            )
            boilerplate_heading = (
                elements[block.element] if starts_boilerplate else None
            )
        if block.may_be_headline or not (
            boilerplate_heading or _ADVERT_LABEL.fullmatch(block.text)
        ):
            content_blocks.append(block)
    return content_blocks


def _remove_navigation(blocks: list[Block], elements: list[Node]) -> list[Block]:
    """Drop navigation blocks, identified by high link density.

    Linked headings are kept because they may belong to the article. So are paragraphs, unless they are just a row
    of links, and linked items whose list or in-article table row is mostly plain text.
    """

    def excess_link_chars(block: Block) -> float:
        return block.link_chars - _MAX_LINK_DENSITY * len(block.text)

    excess_by_container = Counter()
    for block in blocks:
        excess_by_container[elements[block.element].parent] += excess_link_chars(block)

    def is_navigation(block: Block) -> bool:
        element = elements[block.element]
        if excess_link_chars(block) <= 0 or block.tag in HEADING_TAGS:
            return False
        if block.tag == "p":
            return (
                block.link_count > 1
                and len(block.text) - block.link_chars
                < _SEPARATOR_CHARS * block.link_count
            )
        is_item = block.tag in ("li", "dt", "dd") or (
            block.tag in ("td", "th") and element.in_article
        )
        return not is_item or excess_by_container[element.parent] > 0

    return [block for block in blocks if not is_navigation(block)]


def _build_tag_paths(
    elements: list[Node], headline_elements: list[int]
) -> tuple[list[Node], list[int]]:
    """Return the tag path tree and each element's path ID. Unnamed containers around a headline get separate paths."""
    headline_ancestors = set()
    for idx in headline_elements:
        while (idx := elements[idx].parent) not in headline_ancestors:
            headline_ancestors.add(idx)
    paths = [elements[0]]
    element_path_ids = [0]
    path_id_by_key = {}
    for idx, (parent, tag, name, in_article) in enumerate(elements[1:], start=1):
        wraps_headline = not name and tag in ("div", "td") and idx in headline_ancestors
        element_path_ids.append(
            path_id_by_key.setdefault(
                (element_path_ids[parent], tag, name, wraps_headline), len(paths)
            )
        )
        if element_path_ids[-1] == len(paths):
            paths.append(Node(element_path_ids[parent], tag, name, in_article))
    return paths, element_path_ids


def _compute_path_features(
    path_count: int,
    block_path_ids: list[int],
    blocks: list[Block],
    elements: list[Node],
) -> np.ndarray:
    """Return each path's non-link text length and punctuation count: in total, per node and per container.

    The end of a block counts as one punctuation mark.
    """
    text_lengths = np.bincount(
        block_path_ids,
        [len(block.text) - block.link_chars for block in blocks],
        path_count,
    )
    punct_counts = np.bincount(
        block_path_ids,
        [len(_PUNCTUATION.findall(block.text)) + 1 for block in blocks],
        path_count,
    )
    path_containers = {
        (path_id, elements[block.element].parent)
        for path_id, block in zip(block_path_ids, blocks, strict=True)
    }
    node_counts = np.maximum(np.bincount(block_path_ids, minlength=path_count), 1)
    container_counts = np.maximum(
        np.bincount([path_id for path_id, _ in path_containers], minlength=path_count),
        1,
    )
    return np.array(
        [
            total / count
            for count in (1, node_counts, container_counts)
            for total in (text_lengths, punct_counts)
        ]
    ).T


def _boost_headline_and_lead(
    features: np.ndarray,
    paths: list[Node],
    block_path_ids: list[int],
    blocks: list[Block],
    headline_indices: list[int],
) -> None:
    """Boost the path features of the headline and the lead paragraph that follows it, in place.

    The headline is the last candidate at or before the top-scoring block, falling back to the first candidate.
    It takes the features of the top-scoring path, with extra weight if it opens an ``article`` element.
    """
    best_block_idx = _fuse_features(features)[block_path_ids].argmax()
    headline_idx = max(
        (idx for idx in headline_indices if idx <= best_block_idx),
        default=headline_indices[0],
    )
    lead_idx = next(
        (
            idx
            for idx in range(headline_idx + 1, len(blocks))
            if _is_lead_candidate(blocks[idx])
        ),
        headline_idx,
    )
    features[block_path_ids[lead_idx]] *= _LEAD_WEIGHT
    opens_article = lead_idx != headline_idx and all(
        paths[block_path_ids[idx]].in_article for idx in (headline_idx, lead_idx)
    )
    features[block_path_ids[headline_idx]] = features[
        _fuse_features(features).argmax()
    ] * (_LEAD_WEIGHT if opens_article else 1)


def _is_lead_candidate(block: Block) -> bool:
    is_prose = len(block.text) >= _MIN_LEAD_CHARS or bool(
        _PUNCTUATION.match(block.text[-1])
    )
    return is_prose and block.tag not in HEADING_TAGS


def _smooth_features(features: np.ndarray, paths: list[Node]) -> np.ndarray:
    """Propagate feature maxima up and down the path tree, decaying at region boundaries except within an article."""
    smoothed = features.copy()
    edges = [
        (path_id, path, path.tag in PROSE_TAGS or paths[path.parent].in_article)
        for path_id, path in enumerate(paths)
    ]
    for path_id, path, skip_decay in reversed(edges[1:]):
        propagated = (
            smoothed[path_id] if skip_decay else _CROSS_REGION_DECAY * smoothed[path_id]
        )
        np.maximum(smoothed[path.parent], propagated, out=smoothed[path.parent])
    for path_id, path, skip_decay in edges[1:]:
        decay = (
            1.0 if skip_decay or path.tag in SUBDIVISION_TAGS else _CROSS_REGION_DECAY
        )
        np.maximum(
            smoothed[path_id], decay * smoothed[path.parent], out=smoothed[path_id]
        )
    return smoothed


def _fuse_features(features: np.ndarray) -> np.ndarray:
    """Score each path by the geometric mean of its features, so it must do well on all of them regardless of scale."""
    return features.prod(axis=1) ** (1 / features.shape[1])
