"""Per-node features for the HTML extraction model. Their weights are learned in training."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from tillhouse.llm.html_tree import BLOCK_TAGS, TEXT_TAG, Node
from tillhouse.llm.tree_model import Forest, FeaturizedForest

# Common keywords in class, id and role attributes, grouped by the page section they indicate.
SECTION_KEYWORDS = {
    "article": "article blog body content entry main post story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination toc",
    "header": "brand hdr header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle adv advert advertisement banner promo sponsor sponsored",
    "form": "login newsletter search signup subscribe",
    "comments": "cmt comment comments discussion disqus replies reply respond responses",
    "teasers": "more popular recommended related teaser teasers trending",
    "tools": "byline meta share sharing social tags toolbar",
}
# Semantic HTML tags and the page section each one indicates.
SECTION_TAGS = {
    "article": "article",
    "main": "article",
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
}
# Edges are typed by child: an element, the parent's only text block, or one of several text blocks.
NUM_EDGE_TYPES = 3

_TAG_CODES = {tag: code for code, tag in enumerate([TEXT_TAG, "body", *BLOCK_TAGS])}
_SECTION_BITS = {section: 1 << i for i, section in enumerate(SECTION_KEYWORDS)}
_KEYWORD_BITS = {
    word: _SECTION_BITS[section]
    for section in SECTION_KEYWORDS
    for word in SECTION_KEYWORDS[section].split()
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_BOILERPLATE_PATTERN = re.compile(
    "©|all rights reserved|advertisement|cookies|newsletter|privacy policy|sponsored|subscribe"
)
_TRAILING_SECTION_PATTERN = re.compile(
    r"(\d+ |reader'?s?'? )?(comments?|replies|responses|kommentare|commentaires|comentarios)"
    r"\W*+\d*+\W*+$"
    r"|leave a (comment|reply)|related (articles|posts|stories)|most read|you m\w+ also like"
)
_SENTENCE_ENDS = tuple('.!?…。"”')
_SHORT_BLOCK_THRESHOLD = 300

# Weights for the initial estimate of the article body. They scale prose inside boilerplate, next
# to a headline, and in an element marked up as the article.
_IN_FURNITURE = 0.01
_BESIDE_HEADLINE = 8
_IN_ARTICLE = 2
# A node's position relative to an anchor node.
_HOLDS, _IS, _INSIDE, _BEFORE, _AFTER = range(5)


class PageForest:
    """A batch of parsed pages stored as one forest, with arrays indexed by node."""

    def __init__(self, pages: Sequence[Sequence[Node]]) -> None:
        self.nodes = [node for page in pages for node in page]
        sizes = [len(page) for page in pages]
        self.roots = np.cumsum(sizes) - sizes
        self.page = np.repeat(np.arange(len(pages)), sizes)
        parents = self._column("parent")
        parents = np.where(parents < 0, -1, parents + self.roots[self.page])
        self.forest = Forest(parents, self._column("depth"))
        self.tags = np.array([_TAG_CODES[node.tag] for node in self.nodes])
        self.is_text = self.has_tag(TEXT_TAG)

    def has_tag(self, tag: str) -> np.ndarray:
        return self.tags == _TAG_CODES[tag]

    @cached_property
    def parts(self) -> np.ndarray:
        """Bitmask of the page sections indicated by each node's tag and attributes."""
        return np.array([_get_section_bits(node) for node in self.nodes])

    @cached_property
    def is_furniture(self) -> np.ndarray:
        """Mask of nodes marked up as boilerplate, meaning any section other than the article."""
        return self.parts & ~_SECTION_BITS["article"] != 0

    def texts(self, mask: np.ndarray) -> list[str]:
        """Return each page's text blocks selected by ``mask``, joined by blank lines."""
        blocks: list[list[str]] = [[] for _ in self.roots]
        for i in np.flatnonzero(mask & self.is_text):
            blocks[self.page[i]].append(self.nodes[i].text)
        return ["\n\n".join(page) for page in blocks]

    def observe(self) -> FeaturizedForest:
        subtree_sums = self.forest.subtree_sums
        parents = self.forest.parents
        texts = [node.text for node in self.nodes]
        short_texts = [
            text.lower() if len(text) < _SHORT_BLOCK_THRESHOLD else "" for text in texts
        ]
        lengths = np.array([len(text) for text in texts])
        link_chars = lengths * self._column("link_share")
        is_boilerplate = self.is_furniture & ~self._may_wrap_article(
            lengths - link_chars
        )
        prose = (lengths - link_chars) * np.where(
            self.forest.within(is_boilerplate), _IN_FURNITURE, 1.0
        )
        is_trailing = self._after(
            np.array(
                [bool(_TRAILING_SECTION_PATTERN.match(text)) for text in short_texts]
            )
        )
        prose[is_trailing] *= _IN_FURNITURE

        n_chars = subtree_sums(lengths)
        n_blocks = subtree_sums(self.is_text)
        per_char = 1 / np.maximum(n_chars, 1)
        per_block = 1 / np.maximum(n_blocks, 1)
        n_sentence_ends = subtree_sums(
            np.array([text.endswith(_SENTENCE_ENDS) for text in texts])
        )
        n_boilerplate = subtree_sums(
            np.array([bool(_BOILERPLATE_PATTERN.search(text)) for text in short_texts])
        )
        body, headline = self._body_and_headline(prose, n_blocks)
        body_rel = self._relation(body)
        headline_rel = self._relation(headline)
        is_non_article = (
            is_boilerplate & ~body_rel[:, _HOLDS] & ~headline_rel[:, _HOLDS]
        )
        columns = [
            np.eye(len(_TAG_CODES), dtype=bool)[self.tags],
            self.parts[:, None] & np.array(list(_SECTION_BITS.values())) != 0,
            is_non_article,
            is_trailing,
            subtree_sums(self.has_tag("article") | self.has_tag("main")) > 0,
            subtree_sums(self._column("controls")) * per_block > 0.3,
            n_boilerplate * per_block > 0.3,
            _one_hot_bins(n_chars, [1, 25, 100, 400]),
            _one_hot_bins(n_blocks, [2, 4, 10]),
            _one_hot_bins(n_chars * per_block, [25, 80]),
            _one_hot_bins(subtree_sums(link_chars) * per_char, [0.1, 0.4, 0.7]),
            _one_hot_bins(n_sentence_ends * per_block, [0.3, 0.7]),
            _one_hot_bins(self._share(prose), [0.02, 0.2, 0.5, 0.9]),
            body_rel,
            headline_rel,
            body_rel & body_rel[headline, _INSIDE, None],
            self._follows_sibling(headline)
            & (body_rel[:, _BEFORE] | body_rel[:, _INSIDE]),
            self._resembles(body),
        ]
        # A parent's only text block would duplicate the parent's features, so it is masked out.
        # Nodes inside boilerplate get only their parent's block count. Otherwise the prose in a
        # long comment thread would outweigh the markup that identifies it as comments.
        is_sole_text = self.is_text & (n_blocks[parents] == 1)
        in_boilerplate = (self.forest.within(is_non_article)[parents] & (parents >= 0))[
            :, None
        ]
        masked = np.column_stack(columns) & ~in_boilerplate & ~is_sole_text[:, None]
        features = np.column_stack(
            [masked, _one_hot_bins(n_blocks[parents], [2, 10, 50]) & in_boilerplate]
        )
        edge_types = np.where(self.is_text, np.where(is_sole_text, 1, 2), 0)
        return FeaturizedForest(self.forest, features.astype(np.float32), edge_types)

    def _column(self, name: str) -> np.ndarray:
        return np.array([getattr(node, name) for node in self.nodes])

    @cached_property
    def _ends(self) -> np.ndarray:
        """Exclusive end index of each node's subtree."""
        sizes = self.forest.subtree_sums(np.ones(len(self.nodes))).astype(int)
        return np.arange(len(self.nodes)) + sizes

    @cached_property
    def _is_article(self) -> np.ndarray:
        return self.parts == _SECTION_BITS["article"]

    def _may_wrap_article(self, lengths: np.ndarray) -> np.ndarray:
        """Flag nodes that contain most of a page's text when nothing else is marked as article."""
        within = self.forest.within
        subtree_sums = self.forest.subtree_sums
        in_article = within(self._is_article | self.has_tag("h1")) & ~within(
            self.is_furniture
        )
        page_has_article = (
            subtree_sums(in_article & self.is_text)[self.roots][self.page] > 0
        )
        is_thread = (self.parts & _SECTION_BITS["comments"] != 0) & (
            subtree_sums(self.has_tag("h1")) == 0
        )
        is_landmark = (
            self.has_tag("aside") | self.has_tag("footer") | self.has_tag("nav")
        )
        return (
            (self._share(lengths) > 0.5) & ~page_has_article & ~is_thread & ~is_landmark
        )

    def _share(self, values: np.ndarray) -> np.ndarray:
        """Return each subtree's sum as a fraction of its page's total."""
        totals = self.forest.subtree_sums(values)
        return totals / np.maximum(totals[self.roots][self.page], 1e-9)

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Return the per-page argmax of ``scores`` for each node. Ties go to the first node."""
        return np.lexsort((-scores, self.page))[self.roots][self.page]

    def _body_and_headline(
        self, prose: np.ndarray, n_blocks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the element whose direct paragraphs have the most prose, and its nearest ``h1``."""
        parents = self.forest.parents
        nodes = np.arange(len(self.nodes))
        is_paragraph = (n_blocks[parents] == 1) & (parents[parents] >= 0)
        containers = np.where(is_paragraph, parents[parents], parents)[self.is_text]
        scores = np.bincount(containers, prose[self.is_text], len(nodes)).astype(float)
        in_boilerplate = self.forest.within(
            self.is_furniture & (self._share(prose) < 0.5)
        )
        is_site_name = in_boilerplate & ~self.forest.within(self._is_article)
        is_h1 = self.has_tag("h1") & (n_blocks > 0) & ~is_site_name
        scores[parents[is_h1 & (self.forest.depths > 1)]] *= _BESIDE_HEADLINE
        scores[self._is_article] *= _IN_ARTICLE
        body = self._best(scores)
        proximity = np.where(
            is_h1 & (nodes < self._ends[body]), -np.abs(nodes - body), -np.inf
        )
        headline = self._best(proximity)
        return body, np.where(is_h1[headline], headline, body)

    def _relation(self, anchor: np.ndarray) -> np.ndarray:
        """Flag whether each node contains, is, is inside, precedes or follows its page's anchor."""
        nodes = np.arange(len(self.nodes))
        relation = np.empty((len(nodes), 5), bool)
        relation[:, _HOLDS] = (nodes <= anchor) & (anchor < self._ends)
        relation[:, _IS] = nodes == anchor
        relation[:, _INSIDE] = (anchor < nodes) & (nodes < self._ends[anchor])
        relation[:, _BEFORE] = self._ends <= anchor
        relation[:, _AFTER] = self._ends[anchor] <= nodes
        return relation

    def _follows_sibling(self, anchor: np.ndarray) -> np.ndarray:
        parents = self.forest.parents
        return (parents == parents[anchor]) & (np.arange(len(parents)) > anchor)

    def _resembles(self, anchor: np.ndarray) -> np.ndarray:
        """Flag the anchor's siblings with matching markup, such as the sections of an article."""
        parents = self.forest.parents
        names = np.array([node.names for node in self.nodes], object)
        has_same_markup = (self.tags == self.tags[anchor]) & (names == names[anchor])
        is_distinctive = (names != "") | self.has_tag("section")
        return (parents == parents[anchor]) & has_same_markup & is_distinctive

    def _after(self, is_title: np.ndarray) -> np.ndarray:
        """Flag the nodes from each title to the end of its enclosing element."""
        parents = self.forest.parents
        deltas = np.zeros(len(self.nodes) + 1, int)
        headings = parents[is_title]
        containers = np.where(parents[headings] < 0, headings, parents[headings])
        np.add.at(deltas, np.where(headings == containers + 1, containers, headings), 1)
        np.add.at(deltas, self._ends[containers], -1)
        return np.cumsum(deltas)[:-1] > 0


def _get_section_bits(node: Node) -> int:
    bits = _SECTION_BITS[SECTION_TAGS[node.tag]] if node.tag in SECTION_TAGS else 0
    if node.names:
        for word in _NAME_TOKEN_PATTERN.findall(node.names):
            bits |= _KEYWORD_BITS.get(word.lower(), 0)
    return bits


def _one_hot_bins(values: np.ndarray, bin_edges: Sequence[float]) -> np.ndarray:
    """Bin the values by ``bin_edges`` and one-hot encode the result."""
    return np.eye(len(bin_edges) + 1, dtype=bool)[np.digitize(values, bin_edges)]
