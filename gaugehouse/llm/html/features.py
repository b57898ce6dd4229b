"""Per-block features for the labeller: tag path, words and numeric shape features."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import log1p
from zlib import crc32

import numpy as np

from gaugehouse.llm.arrays.ragged import Ragged
from gaugehouse.llm.arrays.words import hash_words
from gaugehouse.llm.html.blocks import HEADINGS, Block, Element, Page

PATH_BUCKETS = 2**15
WORD_BUCKETS = 2**8
SHAPE_SIZE = 18
# Text in these tags is attributed to the enclosing element, along with the text of their siblings.
TEXT_TAGS = HEADINGS | {"blockquote", "dd", "dl", "dt", "li", "ol", "p", "pre", "ul"}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as `no-sidebar` or `ad-free` describe an element's state, not its role.
_STATE_NAME = re.compile(
    r"^(has|no|with|without)[-_]|[-_](free|enabled|disabled)$", re.IGNORECASE
)
_MAX_DISTANCE = 4


@dataclass(frozen=True)
class BlockVectors:
    """Concatenated block features for a batch of pages, with the block count of each page."""

    paths: Ragged
    words: Ragged
    shapes: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(pages: Sequence[Page]) -> "BlockVectors":
        """Extract features for every block in `pages`."""
        outlines = [_PageOutline(page) for page in pages if page.blocks]
        texts = [block.text.encode().lower() for page in pages for block in page.blocks]
        words = hash_words(Ragged.of_strings(texts))
        shapes = [shape for outline in outlines for shape in outline.shapes()]
        return BlockVectors(
            Ragged.of_lists(
                [path for outline in outlines for path in outline.paths()], np.int32
            ),
            words.holding((words.values % WORD_BUCKETS).astype(np.uint8)),
            np.array(shapes, np.float32).reshape(-1, SHAPE_SIZE),
            np.array([len(page.blocks) for page in pages], np.int64),
        )


def name_words(element: Element) -> tuple[str, ...]:
    """Return the lowercase tokens in an element's class, id and role attributes."""
    get_attr = element.attributes.get
    return _tokenize_names(
        f"{get_attr('class', '')} {get_attr('id', '')} {get_attr('role', '')}"
    )


def container_of(block: Block) -> Element:
    """Return the block's nearest enclosing element whose tag is not in `TEXT_TAGS`."""
    element = block.path[-1]
    while element.tag in TEXT_TAGS:
        element = element.parent
    return element


def prose_size(block: Block) -> float:
    """Return the number of non-link characters in a block."""
    return len(block.text) * (1 - block.link_share)


@lru_cache(maxsize=2**12)
def _tokenize_names(names: str) -> tuple[str, ...]:
    filtered_names = " ".join(
        name for name in names.split() if not _STATE_NAME.search(name)
    )
    return tuple(word.lower() for word in _NAME_WORD.findall(filtered_names))


@lru_cache(maxsize=2**12)
def _buckets(relation: str, tag: str, words: tuple[str, ...] = ()) -> frozenset[int]:
    tokens = (f"<{tag}>", *words)
    return frozenset(
        crc32(f"{relation} {token}".encode()) % PATH_BUCKETS for token in tokens
    )


def _steps(source: list[Element], target: list[Element]) -> tuple[float, float]:
    """Return the upward and downward tree distance between paths, capped and scaled to [0, 1]."""
    common_depth = len(set(source).intersection(target))
    return (
        min(len(source) - common_depth, _MAX_DISTANCE) / _MAX_DISTANCE,
        min(len(target) - common_depth, _MAX_DISTANCE) / _MAX_DISTANCE,
    )


class _PageOutline:
    """Distribution of non-link text across a page's elements. Requires at least one block."""

    def __init__(self, page: Page):
        self._page = page
        self._own, self._below, self._text_below = (
            defaultdict(float) for _ in range(3)
        )
        for block in page.blocks:
            size = prose_size(block)
            self._own[container_of(block)] += size
            for element in block.path:
                self._below[element] += size
                self._text_below[element] += len(block.text)
        self._total = sum(self._own.values()) + 1
        self._fullest = max(self._own, key=self._own.get).path()
        headings = [block for block in page.blocks if block.path[-1].tag in HEADINGS]
        headlines = [*filter(self._repeats_title, headings)] or [
            block for block in headings if block.path[-1].tag == "h1"
        ]
        self._headline = (
            container_of(max(headlines, key=prose_size)).path() if headlines else []
        )

    def paths(self) -> list[list[int]]:
        """Return the hashed tags and names of each block's ancestors.

        Ancestors of both the headline and the container with the most prose are hashed separately,
        since a name such as `sidebar-layout` on them describes the page rather than the block.
        """
        page_wrappers = {
            element
            for element in self._fullest
            if element in self._headline or element.tag == "body"
        }
        element_buckets = {
            element: _buckets(
                "frame" if element in page_wrappers else "in",
                element.tag,
                name_words(element),
            )
            for element in self._below
        }
        return [
            sorted(
                _buckets("own", block.path[-1].tag).union(
                    _buckets("container", container_of(block).tag),
                    *map(element_buckets.get, block.path),
                )
            )
            for block in self._page.blocks
        ]

    def shapes(self) -> list[tuple[float, ...]]:
        """Return features, roughly in [0, 1], of each block's text, container and neighbours."""
        paths = [[], *(block.path for block in self._page.blocks), []]
        return [
            self._shape(block, paths[index], paths[index + 2])
            for index, block in enumerate(self._page.blocks)
        ]

    def _shape(
        self, block: Block, prev_path: list[Element], next_path: list[Element]
    ) -> tuple:
        container = container_of(block)
        parent = container.parent or container
        container_path = block.path[: container.depth + 1]
        return (
            min(log1p(len(block.text)), 7) / 6,
            block.link_share,
            block.text[-1] in ".!?",
            self._repeats_title(block),
            "class" in block.path[-1].attributes,
            self._own[container] / self._total,
            self._below[container] / self._total,
            self._below[parent] / self._total,
            1 - self._below[container] / self._text_below[container],
            bool(self._headline),
            *_steps(block.path, prev_path),
            *_steps(block.path, next_path),
            *_steps(container_path, self._fullest),
            *(_steps(container_path, self._headline) if self._headline else (0, 0)),
        )

    def _repeats_title(self, block: Block) -> bool:
        title = self._page.title
        return 3 * len(block.text) >= len(title) and block.text in title
