"""Markup conventions for page regions, and heuristics that infer block labels from them."""

from collections import Counter
from dataclasses import dataclass

from gaugehouse.llm.html.blocks import Block, Element, Page
from gaugehouse.llm.html.features import TEXT_TAGS, name_words, prose_size
from gaugehouse.llm.html.labeller import UNLABELLED


@dataclass(frozen=True)
class Region:
    """A page region type, with its semantic HTML tag and common class or role names."""

    tag: str
    names: tuple[str, ...]


def _region(tag: str, names: str) -> Region:
    return Region(tag, tuple(names.split()))


ARTICLE = _region("article", "article body content entry main post story text")
MENU = _region(
    "nav", "breadcrumb breadcrumbs links menu nav navbar navigation pager pagination"
)
HEADER = _region("header", "banner brand head header logo masthead top topbar")
FOOTER = _region("footer", "bottom colophon contentinfo copyright foot footer legal")
SIDEBAR = _region(
    "aside",
    "aside complementary more popular rail recommended related side sidebar teaser widget",
)
NOTICE = _region(
    "dialog", "alert consent cookie cookies dialog gdpr modal notice overlay popup"
)
ADVERT = _region("aside", "ad ads advert advertisement promo sponsor sponsored")
FORM = _region("form", "form login newsletter search signup subscribe")
COMMENTS = _region(
    "section", "comment comments discussion replies reply responses thread"
)
TOOLS = _region("footer", "author byline meta share sharing social tags toolbar")
BOILERPLATE_REGIONS = (
    MENU,
    HEADER,
    FOOTER,
    SIDEBAR,
    NOTICE,
    ADVERT,
    FORM,
    COMMENTS,
    TOOLS,
)

_BOILERPLATE_TAGS = {region.tag for region in BOILERPLATE_REGIONS} - {"section"}
_BOILERPLATE_NAMES = {name for region in BOILERPLATE_REGIONS for name in region.names}


def labels_from_markup(page: Page) -> list[int]:
    """Label the blocks of a real page where the markup is unambiguous.

    Requires an `article` element outside any boilerplate region. Its own paragraphs are labelled
    as main text, and boilerplate regions inside or outside it as boilerplate.
    """
    prose_sizes = Counter()
    for block in page.blocks:
        if not any(map(_is_boilerplate, block.path)):
            for element in block.path:
                prose_sizes[element] += (
                    prose_size(block) if element.tag == "article" else 0
                )
    if not +prose_sizes:
        return [UNLABELLED] * len(page.blocks)
    article_path = max(prose_sizes, key=prose_sizes.get).path()
    return [_label_block(block, article_path) for block in page.blocks]


def _is_boilerplate(element: Element) -> bool:
    name_matches = element.tag != "body" and not _BOILERPLATE_NAMES.isdisjoint(
        name_words(element)
    )
    return name_matches or element.tag in _BOILERPLATE_TAGS


def _label_block(block: Block, article_path: list[Element]) -> int:
    relative_path = [element for element in block.path if element not in article_path]
    if any(map(_is_boilerplate, relative_path)):
        # A headline is often wrapped in its own header element, so leave it unlabelled.
        return UNLABELLED if block.path[-1].tag in ("h1", "h2") else 0
    is_plain_text = all(
        element.tag in TEXT_TAGS and not name_words(element)
        for element in relative_path
    )
    return (
        1
        if article_path[-1] in block.path and is_plain_text and block.link_share < 0.5
        else UNLABELLED
    )
