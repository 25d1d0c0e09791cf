"""Main text extraction for web pages, using per-host majority voting on DOM paths.

Each page scores its containers and votes for the tag-and-class path of the best one. Votes are
aggregated per host, and a path becomes a template path if it ranks first on most of the pages where
it is a candidate. Each page is then parsed again and its text is extracted from the most-voted
template path it contains, falling back to its own best path. This way, a short article next to a
long unmarked column is still extracted correctly, based on the layout of the host's other pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, posexplode, struct

from starfold.llm.batches import map_batches, map_slices
from starfold.llm.columns import row_key, unique_column_name, sanitize_text
from starfold.llm.html_outline import TextBlock, Element, Outline, tokenize_name
from starfold.llm.keys import LookupTable
from starfold.llm.urls import extract_host
from starfold.plans.joins import lookup_join
from starfold.plans.staging import materialize

# Tags that can contain an article, and keywords in classes, ids and roles that indicate one.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Text has full weight in its own container and decays by this factor for each enclosing container.
ANCESTOR_SCORE_DECAY = 0.6
# Score multipliers for a container's tag, a content keyword in its names, and containing a headline.
TAG_BONUS = {"article": 2.5, "main": 1.5}
NAME_BONUS = 1.5
HEADLINE_BONUS = 2.0

# Outside an article element, a list item or bare text with at least this link density is a menu.
MENU_LINK_DENSITY = 0.7
_MENU_CONTAINER_TAGS = CONTAINER_TAGS | {"li"}

_SERIAL_NUMBER = re.compile(r"[0-9]{2,}")

# "paths" lists a page's distinct paths by descending score. "offered" is the number of candidates
# for the vote, i.e. the paths with a positive score.
_PATH_VOTES_ARROW_TYPE = pa.struct(
    {"paths": pa.list_(pa.int64()), "offered": pa.int32()}
)
_PATH_VOTES_SCHEMA = "struct<paths:array<long>,offered:int>"


class _Container(NamedTuple):
    score: float
    path: int
    element: Element


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Add ``text``: the article blocks from each full page, space-separated in document order.

    Menus, site headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments
    are excluded. A null or empty page, or one without an article, yields an empty string. A page
    without a host uses only its own scores. Duplicate pages each cast a vote and get identical
    text. Ties between containers are broken by document order.
    """
    key = row_key(url_col, html_col)
    html = sanitize_text(html_col)
    host = extract_host(sanitize_text(url_col))
    path_votes = map_slices(_compute_path_votes, html, _PATH_VOTES_SCHEMA).alias(
        "ballot"
    )
    pages_with_votes = pages.filter(host != "").select(
        key.alias("key"), host.alias("host"), path_votes
    )
    page_paths = _explode_page_paths(materialize(pages_with_votes))
    path_col = unique_column_name("path", pages)
    overrides = _find_path_overrides(
        page_paths, materialize(_select_template_paths(page_paths, min_votes))
    ).toDF("key", path_col)

    def extract_texts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for sources, paths in batches:
            texts = (
                _extract_page_text(source.as_py(), path.as_py())
                for source, path in zip(sources, paths)
            )
            yield pa.array(texts, pa.string())

    text = map_batches(extract_texts, "string", html, path_col)
    return (
        LookupTable(overrides)
        .attach_to(pages, key)
        .withColumn("text", text)
        .drop(path_col)
    )


def _explode_page_paths(pages_with_votes: DataFrame) -> DataFrame:
    """Return one row per page and ``path``, flagging candidate paths and the page's vote."""
    ranked_paths = posexplode("ballot.paths").alias("place", "path")
    is_candidate = col("place") < col("offered")
    flags = {"is_offer": is_candidate, "is_vote": is_candidate & (col("place") == 0)}
    return pages_with_votes.select(
        "key", "host", "ballot.offered", ranked_paths
    ).withColumns(flags)


def _select_template_paths(page_paths: DataFrame, min_votes: int) -> DataFrame:
    """Return ``host``, ``path`` and ``votes`` for majority paths with at least ``min_votes``."""
    return (
        page_paths.filter("is_offer")
        .groupBy("host", "path")
        .agg(count_if("is_vote").alias("votes"), count("*").alias("offers"))
        .filter((col("votes") >= min_votes) & (2 * col("votes") > col("offers")))
        .drop("offers")
    )


def _find_path_overrides(page_paths: DataFrame, template_paths: DataFrame) -> DataFrame:
    """Return each page's ``key`` and most-voted template ``path``, unless it voted for that path."""
    sort_key = struct(-col("votes"), "path", "is_vote")
    matches = lookup_join(page_paths, template_paths, ["host", "path"], "inner")
    best_matches = matches.groupBy("key").agg(F.min(sort_key).alias("best"))
    return best_matches.filter(~col("best.is_vote")).select("key", "best.path")


def _compute_path_votes(sources: pa.Array) -> pa.Array:
    def rank_paths(html: str) -> tuple[list[int], int]:
        containers = _rank_containers(Outline(html))
        paths = list(dict.fromkeys(container.path for container in containers))
        candidate_paths = {
            container.path for container in containers if container.score > 0
        }
        return paths, len(candidate_paths)

    return pa.array(map(rank_paths, sources.to_pylist()), _PATH_VOTES_ARROW_TYPE)


def _extract_page_text(html: str, path: int | None) -> str:
    outline = Outline(html)
    containers = _rank_containers(outline)
    if path is None and containers and containers[0].score > 0:
        path = containers[0].path
    roots = [container.element for container in containers if container.path == path]
    subtree_indices = {
        i for element in roots for i in range(element.number, element.last + 1)
    }
    blocks = (
        block for block in outline.blocks if block.element.number in subtree_indices
    )
    has_article_tag = any(element.tag == "article" for element in roots)
    return " ".join(
        block.text for block in blocks if has_article_tag or not _is_menu(block)
    )


def _is_menu(block: TextBlock) -> bool:
    return (
        block.element.tag in _MENU_CONTAINER_TAGS
        and block.linked >= MENU_LINK_DENSITY * len(block.text)
    )


def _rank_containers(outline: Outline) -> list[_Container]:
    """Return the containers that have text, by descending score. Link text is penalized."""
    weights: dict[Element, float] = {}
    for block in outline.blocks:
        weights[block.element] = (
            weights.get(block.element, 0) + len(block.text) - 2 * block.linked
        )
    paths = _hash_dom_paths(outline.elements)
    h1_ancestors = set()
    containers = []
    for element in reversed(outline.elements):
        if element not in weights:
            continue
        weight = weights[element]
        if element.tag in CONTAINER_TAGS:
            score = weight * _score_multiplier(element, element in h1_ancestors)
            containers.append(_Container(score, paths[element.number], element))
            weight *= ANCESTOR_SCORE_DECAY
        elif element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
        weights[element.parent] = weights.get(element.parent, 0) + weight
    return sorted(reversed(containers), key=lambda container: -container.score)


def _score_multiplier(container: Element, has_headline: bool) -> float:
    multiplier = TAG_BONUS.get(container.tag, 1.0)
    if any(CONTENT_WORDS.intersection(tokenize_name(name)) for name in container.names):
        multiplier *= NAME_BONUS
    return (
        multiplier * HEADLINE_BONUS if has_headline and container.parent else multiplier
    )


def _hash_dom_paths(elements: Sequence[Element]) -> list[int]:
    """Hash the tags and names on the path from the body to each element.

    Serial numbers in names are masked, so ``post-17`` and ``post-204`` give the same path segment.
    An unnamed ``div`` or ``td`` is distinguished by its position among such siblings.
    """
    paths, unnamed_counts = [0], {}
    for element in elements[1:]:
        segment = element.tag
        if element.names:
            segment = _SERIAL_NUMBER.sub("#", ".".join((segment, *element.names)))
        elif segment in ("div", "td"):
            unnamed_counts[element.parent] = unnamed_counts.get(element.parent, 0) + 1
            segment += f":{unnamed_counts[element.parent]}"
        paths.append(
            xxhash.xxh3_64_intdigest(segment.encode(), paths[element.parent.number])
            >> 1
        )
    return paths
