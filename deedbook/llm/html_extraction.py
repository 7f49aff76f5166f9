"""Main text extraction by wrapper induction.

Every page of a host is aligned with one exemplar page by simple tree matching, which assigns its elements to the
host's *slots*. Spark then counts the texts in each slot across all pages. Text that appears in the same slot on nearly
every page is template text. The slot with the most page-unique text is the main content container, and its variable
sibling slots are the article's other sections. Class tokens such as ``ad`` or ``social`` are only boilerplate hints:
they lower an element's weight, and are overridden when the host's pages show that it holds the article or its headline.
"""

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.dom import HEADINGS, Element, parse
from deedbook.llm.frames import (
    Columns,
    prepare_join_side,
    map_chunks,
    whole_text,
    with_computed_columns,
)
from deedbook.llm.tree_matching import TreeMatcher, slot_key, serialize_tree
from deedbook.llm.urls import extract_host
from deedbook.operators.joins import lookup
from deedbook.sources.scratch import materialize

# Template text appears in the same slot on at least this fraction of a host's distinct pages, and on more than one.
TEMPLATE_SHARE = 0.8
# A slot is boilerplate if all of its texts recur on other pages and it averages at least this many texts per page.
BOILERPLATE_SHARE = 0.1
# Tags that can be part of an article but never contain a whole one.
_ARTICLE_PART_TAGS = {
    "p",
    "pre",
    "li",
    "ul",
    "ol",
    "dd",
    "dt",
    "dl",
    "blockquote",
    "header",
    *HEADINGS,
}
# Factors that upweight text beside the headline or in a semantic container, and downweight text with a boilerplate hint.
_LANDMARK_WEIGHT, _HINT_WEIGHT = 3, 8
_OBSERVATION_COLUMNS = ("host", "version", "key", "holder", "slot", "weight", "votes")
_LETTER = re.compile(r"[^\W\d_]")
_DIGITS = re.compile("[0-9]+")

Block = tuple[Element, str]


class _Wrapper(NamedTuple):
    """Extraction rules learned for a page's host. See :func:`induce_wrappers`."""

    template: set[int]
    content_slot: int | None
    stock_slots: list[int] | None

    def is_template(self, element: Element, text: str) -> bool:
        return bool(self.template) and slot_key(element.slot, text) in self.template

    def varies(self, element: Element, text: str) -> bool:
        return element.slot not in (self.stock_slots or ()) and not self.is_template(
            element, text
        )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with the article extracted from each page's full ``html``, one block per line.

    ``wrappers`` is the output of :func:`induce_wrappers` and is learned from ``pages`` by default. The article consists
    of the element in the host's content slot and its variable siblings from the headline onward, in document order.
    Template text is removed. So are flagged boilerplate and repeated records, because ads and comments vary between
    pages just as content does. If a page has no host or lacks the content slot, extraction starts from the element
    with the most text, with ties going to the first.

    Null or empty HTML yields ``''``. Duplicate rows get identical results and do not turn their text into template
    text. An existing ``text`` column is replaced, and empty input yields empty output. Each page is parsed by a single
    task regardless of length or depth, using about 1 KB of memory per element.
    """

    def extract(
        documents: pa.Array, exemplars: pa.Array, *wrapper_arrays: pa.Array
    ) -> Columns:
        rows = zip(
            _parse_and_align(documents, exemplars),
            *(values.to_pylist() for values in wrapper_arrays)
        )
        return {
            "text": [
                _extract_page_text(root, _Wrapper(set(template or ()), *slots))
                for root, template, *slots in rows
            ]
        }

    host_wrappers = prepare_join_side(
        induce_wrappers(pages) if wrappers is None else wrappers
    )
    joined = pages.select(
        F.struct("*").alias("page"), extract_host(F.col("url")).alias("host")
    ).join(host_wrappers, "host", "left")
    wrapper_cols = map(F.col, ("exemplar", "template", "content_slot", "stock_slots"))
    with_html = joined.withColumn("html", F.col("page.html"))
    extracted = with_computed_columns(
        with_html, "text string", extract, whole_text("html"), *wrapper_cols
    )
    return extracted.select(
        F.col("page").withField("text", F.col("text")).alias("page")
    ).select("page.*")


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Learn the ``exemplar`` tree, ``template`` keys, ``content_slot`` and ``stock_slots`` of each ``host``.

    ``stock_slots`` lists the boilerplate slots, which never hold page-unique text, and is null for a single-page host.
    All other slots count as variable, so a section is kept even if its label appears on no other page.

    Pages whose articles differ only in digits count as one page. If most blocks in a host's content slot are constant
    (headings count triple), its pages are treated as copies of one article and the host gets no template.

    A host's pages are never collected into one task. They are aligned within their partitions, and only hashes are
    shuffled, on keys that spread a large host across all tasks.
    """
    pages = pages.select(
        whole_text("html").alias("html"), extract_host(F.col("url")).alias("host")
    ).where("host <> ''")
    exemplars = prepare_join_side(_select_exemplars(pages))
    with_exemplars = pages.join(exemplars, "host").select("html", "exemplar", "host")
    schema = "host string, version long, key long, holder long, slot long, weight long, votes long"
    observations = materialize(
        map_chunks(with_exemplars, schema, _extract_observations)
    )

    version_counts = materialize(
        observations.groupBy("host").agg(F.count_distinct("version").alias("versions"))
    )
    max_aggs = (
        F.max(name).alias(name) for name in ("holder", "slot", "weight", "votes")
    )
    text_counts = observations.groupBy("host", "key").agg(
        F.count_distinct("version").alias("n"), *max_aggs
    )
    is_constant = (F.col("n") > 1) & (F.col("n") >= TEMPLATE_SHARE * F.col("versions"))
    text_stats = materialize(
        lookup(text_counts, version_counts, ["host"], "inner").withColumn(
            "is_constant", is_constant
        )
    )

    # Each template text is on most pages, so the collected list is not much longer than one page's list of blocks.
    templates = (
        text_stats.where("is_constant")
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("key")).alias("template"))
    )
    slot_stats = text_stats.groupBy("host", "slot").agg(
        F.expr("sum(weight) FILTER (WHERE n = 1) AS weight"),
        F.expr("sum(if(is_constant, -n, n) * votes) >= 0 AS has_articles"),
    )
    content_slots = (
        slot_stats.dropna()
        .groupBy("host")
        .agg(F.max(F.struct("weight", "slot", "has_articles")).alias("content"))
    )
    wrappers = (
        content_slots.join(templates, "host", "left")
        .join(_find_boilerplate_slots(text_stats), "host", "left")
        .join(exemplars, "host")
    )
    template = F.when(F.col("content.has_articles"), F.col("template")).alias(
        "template"
    )
    return wrappers.select(
        "host",
        F.col("content.slot").alias("content_slot"),
        template,
        "stock_slots",
        "exemplar",
    )


def _find_boilerplate_slots(text_stats: DataFrame) -> DataFrame:
    grouped = text_stats.where("versions > 1").groupBy("host", "versions", "holder")
    slot_stats = grouped.agg(F.min("n").alias("fewest"), F.sum("n").alias("uses"))
    boilerplate_slot = F.when(
        (F.col("fewest") > 1)
        & (F.col("uses") >= BOILERPLATE_SHARE * F.col("versions")),
        F.col("holder"),
    )
    return slot_stats.groupBy("host").agg(
        F.sort_array(F.collect_list(boilerplate_slot)).alias("stock_slots")
    )


def _select_exemplars(pages: DataFrame) -> DataFrame:
    """Return the serialized tree of one page per host, chosen by hash from the pages that contain markup."""

    def serialize_pages(documents: pa.Array) -> Columns:
        return {
            "exemplar": [serialize_tree(parse(page)) for page in documents.to_pylist()]
        }

    ranked = pages.where(F.col("html").contains("<")).withColumn(
        "rank", F.xxhash64("html")
    )
    min_ranks = prepare_join_side(
        ranked.groupBy("host").agg(F.min("rank").alias("rank"))
    )
    selected = (
        ranked.join(min_ranks, ["host", "rank"], "left_semi")
        .groupBy("host")
        .agg(F.min("html").alias("html"))
    )
    return with_computed_columns(
        selected, "exemplar string", serialize_pages, F.col("html")
    ).drop("html")


def _parse_and_align(documents: pa.Array, exemplars: pa.Array) -> Iterator[Element]:
    matcher = TreeMatcher()
    exemplar_ids = {
        exemplar: matcher.load(exemplar)
        for exemplar in exemplars.drop_null().unique().to_pylist()
    }
    for page, exemplar in zip(documents.to_pylist(), exemplars.to_pylist()):
        root = parse(page)
        matcher.assign_slots(root, exemplar_ids.get(exemplar))
        yield root


def _extract_observations(
    documents: pa.Array, exemplars: pa.Array, hosts: pa.Array
) -> Columns:
    """Return one row per block with its container's slot. Containers sharing a slot (e.g. comments) split the weight."""
    rows = []
    for root, host in zip(_parse_and_align(documents, exemplars), hosts.to_pylist()):
        blocks = _get_weighted_blocks(root)
        version = slot_key(
            0,
            _DIGITS.sub("", "\n".join(text for _, text, _, weight in blocks if weight)),
        )
        containers_per_slot = Counter(
            container.slot for container in {container for _, _, container, _ in blocks}
        )
        for element, text, container, weight in blocks:
            votes = bool(_LETTER.search(text)) * (
                _LANDMARK_WEIGHT if element.tag in HEADINGS else 1
            )
            split_weight = -(-weight // containers_per_slot[container.slot])
            rows.append(
                (
                    host,
                    version,
                    slot_key(element.slot, text),
                    element.slot,
                    container.slot,
                    split_weight,
                    votes,
                )
            )
    return {
        name: [row[i] for row in rows] for i, name in enumerate(_OBSERVATION_COLUMNS)
    }


def _get_weighted_blocks(root: Element) -> list[tuple[Element, str, Element, int]]:
    """Return ``(element, text, container, weight)`` for each block outside explicit boilerplate.

    A text-only element labeled by its tag alone is treated as a paragraph. Headings get minimal weight so that body
    text dominates. If the page has an ``<article>`` with no boilerplate hint, text under a hint gets zero weight.
    """
    containers, flagged, has_article = {root: root}, set(), False
    for element in root.subtree()[1:]:
        is_part = (
            element.tag in _ARTICLE_PART_TAGS
            or not element.elements
            and element.label == element.tag
        )
        containers[element] = (
            containers[element.parent]
            if is_part and not _is_semantic_container(element)
            else element
        )
        if element.is_marked() or element.parent in flagged:
            flagged.add(element)
        else:
            has_article |= (
                element.tag == "article"
                and "h1" in element.landmarks
                and _has_paragraph(element)
            )

    def compute_weight(element: Element, text: str) -> int:
        container = containers[element]
        size = 1 if element.tag in HEADINGS else len(text)
        if element in flagged:
            return 0 if has_article else size
        return (
            size
            * _HINT_WEIGHT
            * (_LANDMARK_WEIGHT if container.landmarks and container.parent else 1)
        )

    blocks = root.blocks(lambda element: element.is_furniture)
    return [
        (element, text, containers[element], compute_weight(element, text))
        for element, text in blocks
    ]


def _is_semantic_container(element: Element) -> bool:
    return element.tag in ("article", "main")


def _has_paragraph(element: Element) -> bool:
    return any(child.tag == "p" for child in element.elements)


def _extract_page_text(root: Element, wrapper: _Wrapper) -> str:
    weights: Counter[Element] = Counter()
    for element, text, container, weight in _get_weighted_blocks(root):
        weights[container] += 0 if wrapper.is_template(element, text) else weight
    # Overriding a boilerplate hint requires evidence from multiple pages.
    unflagged = set(root.subtree(skip=Element.is_marked))
    is_multi_page = wrapper.stock_slots is not None
    candidates = [
        node
        for node in weights
        if node in unflagged or is_multi_page and node.slot == wrapper.content_slot
    ]
    if not candidates:
        return ""
    content = max(
        candidates,
        key=lambda container: (
            container.slot == wrapper.content_slot,
            weights[container],
        ),
    )
    _clear_boilerplate_hints(content, wrapper)
    return "\n".join(
        text
        for element, text in _find_article_blocks(content, wrapper)
        if not wrapper.is_template(element, text)
    )


def _clear_boilerplate_hints(content: Element, wrapper: _Wrapper) -> None:
    """Clear the hints on ``content``, a variable headline and their ancestors, and on link lists within ``content``."""
    for element in content.lineage():
        element.is_suspect = element.is_link_list = False
    if not content.parent:
        return
    for element in content.subtree():
        element.is_link_list = False
    if wrapper.stock_slots is not None and "h1" not in content.landmarks:
        ancestor = next(
            (element for element in content.lineage() if "h1" in element.landmarks),
            content,
        )
        for block_element, text in ancestor.blocks(
            lambda element: element.is_furniture or "h1" not in element.landmarks
        ):
            if block_element.tag == "h1" and wrapper.varies(block_element, text):
                for element in block_element.lineage():
                    element.is_suspect = False
                break


def _find_article_blocks(content: Element, wrapper: _Wrapper) -> list[Block]:
    """Expand the main content container to the full article, including its headline and other sections."""
    article = next(
        (element for element in content.lineage() if element.tag == "article"), None
    )
    if article or content.tag == "main":
        return _drop_trailing_records(article or content, content)
    # With only one page, a section after the headline's container cannot be distinguished from the page footer.
    if not content.parent or wrapper.stock_slots is None and "h1" in content.landmarks:
        return list(content.blocks())
    if content.parent.tag == "main" and "h1" not in content.landmarks:
        return _drop_trailing_records(content.parent, content)

    # An article that its host has republished many times has no variable sections, so fall back to markup alone.
    if wrapper.stock_slots is not None and not any(
        wrapper.varies(*block) for block in content.blocks()
    ):
        return _find_article_blocks(content, _Wrapper(set(), None, None))

    content = _expand_to_headline_sibling(content)
    headline = _find_headline(content)
    match_by_label = (
        content.label not in ("div", "td") and "h1" not in content.landmarks
    )
    blocks, in_article = [], headline is None
    for child in content.parent.children:
        in_article |= child is headline
        if isinstance(child, str):
            if in_article and wrapper.varies(content.parent, child):
                blocks.append((content.parent, child))
        elif not child.is_marked():
            always_include = (
                child in (content, headline)
                or match_by_label
                and child.label == content.label
            )
            if (
                always_include
                or in_article
                and any(
                    wrapper.varies(*block) for block in _blocks_outside_records(child)
                )
            ):
                blocks.extend(child.blocks())
    return blocks


def _find_headline(element: Element) -> Element | None:
    """Return the element if it contains a headline, otherwise the nearest preceding sibling that does."""
    siblings = element.parent.elements
    candidates = reversed(siblings[: siblings.index(element) + 1])
    return next(
        (
            sibling
            for sibling in candidates
            if "h1" in sibling.landmarks and not sibling.is_marked()
        ),
        None,
    )


def _expand_to_headline_sibling(content: Element) -> Element:
    """Walk up to the headline's level through parents whose children share a label, or fall back to ``content``."""
    current = content
    while current.parent:
        if _find_headline(current):
            return current
        siblings_match = all(
            sibling.label == current.label or sibling.is_marked()
            for sibling in current.parent.elements
        )
        if not siblings_match or "h1" in current.parent.landmarks:
            break
        current = current.parent
    return content


def _find_records(region: Element) -> set[Element]:
    """Find records such as teasers and comments under ``region``: nested articles and sibling divs sharing a label."""
    records = set()
    for element in region.subtree():
        label_counts = Counter(
            child.label for child in element.elements if child.label.startswith("div ")
        )
        records.update(
            child
            for child in element.elements
            if child.tag == "article" or label_counts[child.label] > 1
        )
    return records


def _blocks_outside_records(element: Element) -> Iterator[Block]:
    records = {
        record
        for record in _find_records(element)
        if record.elements or record.tag == "article"
    }
    return (
        iter(())
        if element.tag == "article"
        else element.blocks(lambda node: node.is_marked() or node in records)
    )


def _drop_trailing_records(region: Element, content: Element) -> list[Block]:
    """Return the blocks of a semantic container, excluding records that follow a multi-paragraph body.

    Containers that are labeled like ``content`` or have a subheading are treated as sections rather than records.
    """
    section_labels = {
        element.label for element in content.lineage() if element.tag != "article"
    }
    records = {
        record
        for record in _find_records(region)
        if record.label not in section_labels
        and not any(child.tag in ("h2", "h3") for child in record.elements)
    }
    records.update(element for element in region.subtree() if element.parent in records)
    blocks = list(region.blocks())
    body_elements = {
        content,
        *(
            element
            for element in content.elements
            if element not in records and element.tag not in HEADINGS
        ),
    }
    body_indices = [
        i for i, (element, _) in enumerate(blocks) if element in body_elements
    ]
    body_end = body_indices[-1] if len(body_indices) > 1 else len(blocks)
    return [
        block
        for i, block in enumerate(blocks)
        if i <= body_end or block[0] not in records
    ]
