"""Extract the main text of web pages by scoring the DOM tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors
with a weight that decays at each level. Container scores are penalized by link density. The
top-scoring container is selected, along with any siblings that appear to continue its content.
"""

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from stitchplan.llm.tasks import derive, to_strings
from stitchplan.llm.web.page_tree import HEADING_TAGS, Element, Page
from stitchplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_AD_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup related
    replies share sharing sidebar social subscribe toolbar widget""".split()
)
# Keywords that indicate main content, and class prefixes that denote a state or topic, not a role.
_CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())

_PARAGRAPH_TAGS = HEADING_TAGS | frozenset("address dd dt figcaption li p pre".split())
_TEXT_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure ol table ul".split()
)
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 4, 1 / 8, 1 / 16)
_SHORT_PARAGRAPH, _LONG_PARAGRAPH = 25, 80
_CONTENT_BONUS = 2
_SIBLING_SCORE_RATIO = 0.2
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text``, the main content of each page.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined in document order with a blank line between them.

    Null HTML and boilerplate-only pages produce an empty string. Pages are parsed in full,
    regardless of length or nesting depth. Ties go to the first container. Rows are processed
    independently with no shuffle. Other columns pass through, except an existing ``text`` column.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[extract_article_text(html) for html in to_strings(html_batch)]]

    return derive(pages, "html", extract_batch, "text string")


def extract_article_text(html: str) -> str:
    """Return a page's article text. If it is empty, retry ignoring ambiguous class names."""
    page = Page(html)
    return "\n\n".join(
        _ScoredPage(page).article() or _ScoredPage(page, lenient=True).article()
    )


class _ScoredPage:
    def __init__(self, page: Page, lenient: bool = False):
        self._page, self._marked = page, set()
        self._measure(without=set())
        boilerplate = self._find_furniture(
            spared=self._content_wrappers() if lenient else set()
        )
        self._measure(without=boilerplate)
        self._paragraphs = [
            (block[0][0].block, text)
            for block in page.blocks
            if (
                text := " ".join(
                    "".join(run for el, run in block if el not in boilerplate).split()
                )
            )
        ]
        self._scores = self._score_containers()

    def article(self) -> list[str]:
        """Return the paragraphs of the best container and related siblings, except link lists."""
        best = max(self._scores, key=self._scores.get, default=None)
        if best is None or self._scores[best] == 0:
            return []
        root, selected = self._widened(best), set()
        for element in self._page.elements:
            if element.parent is root.parent:
                include = element is root or self._continues(
                    element, root, self._scores[best]
                )
            else:
                include = element.parent in selected and not self._is_link_list(element)
            if include:
                selected.add(element)
        return [text for element, text in self._paragraphs if element in selected]

    def _measure(self, without: set[Element]) -> None:
        """Count the total and link-text characters in each element's subtree."""
        self._characters, self._linked = Counter(), Counter()
        for block in self._page.blocks:
            for element, run in block:
                if element not in without:
                    self._characters[element] += len(run.strip())
        for element in reversed(self._page.elements):
            if element.tag == "a" and "href" in element.markup.lower():
                self._linked[element] = self._characters[element]
            self._characters[element.parent] += self._characters[element]
            self._linked[element.parent] += self._linked[element]

    def _find_furniture(self, spared: set[Element]) -> set[Element]:
        """Find boilerplate elements, exempting forms and misleading classes that wrap the page.

        Headings in a header within ``<article>`` or ``<main>`` are treated as content.
        """
        wrappers = self._holding(self._tagged("main")) | spared
        title_containers = self._holding(self._tagged("h1"))
        half_page_chars = self._characters[self._page.elements[0]] / 2
        boilerplate, article_headers = set(), set()
        in_article = self._within(self._tagged("article", "main"))
        for element in self._page.elements:
            attributes = element.attributes()
            tokens = set().union(*_tokenize_class_and_id(element, attributes))
            signals = tokens & _get_boilerplate_keywords(element) | {element.tag} & {
                "form",
                "header",
            }
            wraps_page = (
                element.tag in ("html", "body")
                or element in wrappers
                or (
                    element in title_containers
                    and self._characters[element] > half_page_chars
                )
            )
            if signals == {"header"} and element in in_article:
                article_headers.add(element)
            elif (signals and not wraps_page) or _is_explicit_boilerplate(
                element, attributes
            ):
                boilerplate.add(element)
            if element.tag in ("article", "main") or tokens & _CONTENT_KEYWORDS:
                self._marked.add(element)
        in_headers = self._within(article_headers)
        headings = self._within(
            {element for element in in_headers if element.tag in HEADING_TAGS}
        )
        return self._within(boilerplate) | in_headers - headings

    def _content_wrappers(self) -> set[Element]:
        """Find content wrappers with a non-boilerplate class or id, e.g. ``layout sidebar-left``."""
        names = {
            element: _tokenize_class_and_id(element, element.attributes())
            for element in self._page.elements
        }
        content_elements = {
            e for e in names if any(name <= _CONTENT_KEYWORDS for name in names[e])
        }
        candidates = {
            e for e in names if any(map(_BOILERPLATE_KEYWORDS.isdisjoint, names[e]))
        }
        return self._holding(content_elements) & candidates

    def _tagged(self, *tags: str) -> set[Element]:
        return {element for element in self._page.elements if element.tag in tags}

    def _within(self, roots: set[Element]) -> set[Element]:
        """Return the given elements and all their descendants."""
        descendants = set(roots)
        for element in self._page.elements if roots else ():
            if element.parent in descendants:
                descendants.add(element)
        return descendants

    def _holding(self, elements: set[Element]) -> set[Element]:
        """Return the given elements and all their ancestors."""
        ancestors = set(elements)
        for element in reversed(self._page.elements) if elements else ():
            if element in ancestors:
                ancestors.add(element.parent)
        return ancestors

    def _score_containers(self) -> Counter:
        scores = Counter()
        for element, text in self._paragraphs:
            commas = text.count(",") + text.count("，") + text.count("、")
            score = (1 + commas + min(len(text) / 100, 3)) * min(
                len(text) / _SHORT_PARAGRAPH, 1
            )
            container = (
                element.parent.block if element.tag in _PARAGRAPH_TAGS else element
            )
            for weight in _ANCESTOR_SCORE_WEIGHTS:
                scores[container] += score * weight
                if container.parent is None:
                    break
                container = container.parent.block
        for container in scores:
            bonus = _CONTENT_BONUS if container in self._marked else 1
            scores[container] *= bonus * (1 - self._link_density(container))
        return scores

    def _widened(self, element: Element) -> Element:
        """Return the enclosing ``<article>``, or else the outermost wrapper that adds no text."""
        ancestor = element
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        if ancestor:
            return ancestor
        while (
            element.parent
            and self._characters[element.parent] == self._characters[element]
        ):
            element = element.parent
        return element

    def _continues(self, sibling: Element, root: Element, best_score: float) -> bool:
        """Check if a sibling is content. Stricter for ``<article>``, whose boundary is explicit."""
        meets_threshold = self._scores[sibling] >= best_score * _SIBLING_SCORE_RATIO
        if root.tag == "article":
            return meets_threshold and sibling in self._marked
        same_markup = (sibling.tag, sibling.markup) == (root.tag, root.markup)
        is_long = self._characters[sibling] >= _LONG_PARAGRAPH
        is_prose = self._link_density(sibling) < _PROSE_LINK_DENSITY and (
            sibling.tag in HEADING_TAGS
            or (same_markup and (root.markup != "" or root.tag == "section"))
            or (
                sibling.tag in _TEXT_BLOCK_TAGS
                and (is_long or sibling.parent in self._marked)
            )
        )
        return is_prose or (meets_threshold and not self._is_link_list(sibling))

    def _is_link_list(self, element: Element) -> bool:
        is_list = element.tag in ("div", "ol", "section", "table", "ul")
        return is_list and self._link_density(element) > _MENU_LINK_DENSITY

    def _link_density(self, element: Element) -> float:
        return self._linked[element] / max(self._characters[element], 1)


def _tokenize_class_and_id(
    element: Element, attributes: dict[str, str]
) -> list[set[str]]:
    """Tokenize each class and the id. Heading ids are skipped, as they only repeat the text."""
    token_sets = []
    element_id = "" if element.tag in HEADING_TAGS else attributes.get("id", "")
    for name in [*attributes.get("class", "").split(), element_id]:
        tokens = [token.lower() for token in _WORD_PATTERN.findall(name)]
        if tokens and tokens[0] not in _MODIFIER_KEYWORDS:
            token_sets.append(set(tokens))
    return token_sets


def _get_boilerplate_keywords(element: Element) -> frozenset[str]:
    """Return the boilerplate keywords that apply to an element.

    In inline text, code and table headers, classes like ``comment`` or ``header`` are just styling.
    """
    in_paragraph = element.block is not element and element.block.tag in ("p", "pre")
    if in_paragraph or element.tag in ("code", "th", "thead"):
        return _AD_KEYWORDS
    return (
        _BOILERPLATE_KEYWORDS - {"header"}
        if element.tag == "tr"
        else _BOILERPLATE_KEYWORDS
    )


def _is_explicit_boilerplate(element: Element, attributes: dict[str, str]) -> bool:
    return (
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
