"""Per-node DOM features for the main text extraction model."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

from cohort_catalog.llm.dom import ROOT, TEXT, parse
from cohort_catalog.llm.quality import BOILERPLATE_PHRASES
from cohort_catalog.llm.tree_model import Forest

# HTML tags grouped by function. Unlisted tags default to "box".
TAG_GROUPS = {
    "box": "div section center",
    "text": TEXT,
    "page": f"{ROOT} body",
    "article": "article",
    "main": "main",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "display": "blockquote pre figure figcaption caption details summary hgroup",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "header": "header",
    "aside": "nav menu aside footer dialog address",
    "form": "form fieldset",
    "control": "input button select option label legend",
}
# Keywords in class names, ids and roles that indicate an element's purpose. Later entries take precedence.
PURPOSE_KEYWORDS = {
    "unnamed": "",
    "content": "article blog body content entry main post prose story text",
    "header": "head header masthead top topbar",
    "furniture": (
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pager pagination toolbar skip links tags "
        "foot footer contentinfo copyright legal colophon bottom side sidebar aside complementary rail widget widgets "
        "related recommended popular trending teaser share sharing social login search signup subscribe newsletter form"
    ),
    "intrusion": (
        "ad ads adv advert adverts advertisement advertising adsense adsbygoogle adbox adslot banner promo promoted "
        "promotion sponsor sponsored cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay "
        "paywall disclaimer"
    ),
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback",
    "hidden": "",
}
FEATURE_VALUES = 128
N_FEATURES = 14 * FEATURE_VALUES
N_EDGE_FEATURES = 2

_GROUP_INDEX_BY_TAG = {
    tag: index for index, tags in enumerate(TAG_GROUPS.values()) for tag in tags.split()
}
_PURPOSE_INDEX_BY_KEYWORD = {
    word: index
    for index, words in enumerate(PURPOSE_KEYWORDS.values())
    for word in words.split()
}
_SEMANTIC_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(
    r"""(?<!\S)hidden(?![^\s=])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I
)
_BOILERPLATE_PATTERN = re.compile(
    "|".join(
        map(
            re.escape,
            (*BOILERPLATE_PHRASES, "advertisement", "sponsored", "newsletter"),
        )
    )
)
_MAX_BOILERPLATE_CHARS = 250
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? |user |leave a )?"
    r"(?:comments?|repl(?:y|ies)|responses|kommentare|commentaires|comentarios)[\W\d]*",
    re.I,
)
_TERMINAL_PUNCTUATION = tuple('.!?…。！？"”»:')


class PageBatch:
    """A bounded batch of parsed pages, stored as a single forest. Arrays hold one value per node."""

    def __init__(self, htmls: Sequence[str | None]):
        trees = [parse(html or "", _is_intrusion) for html in htmls]
        sizes = np.array([len(tree) for tree in trees])
        parents, depths, tags, attributes, self.texts, n_link_chars = zip(
            *chain.from_iterable(trees)
        )
        self.roots = np.cumsum(sizes) - sizes
        self.page = np.repeat(np.arange(len(trees)), sizes)
        self.forest = Forest(
            np.where(np.array(parents) < 0, -1, self.roots[self.page] + parents),
            np.array(depths),
        )
        self.kinds = np.array([_GROUP_INDEX_BY_TAG.get(tag, 0) for tag in tags])
        self.purposes = np.array(
            [_infer_purpose(attrs) if attrs else 0 for attrs in attributes]
        )
        self._n_linked = np.array(n_link_chars)
        self.purposes[self._headed_as_comments()] = list(PURPOSE_KEYWORDS).index(
            "comments"
        )

    def of_kind(self, *kinds: str) -> np.ndarray:
        return np.isin(self.kinds, [list(TAG_GROUPS).index(kind) for kind in kinds])

    def of_page(self, subtree_sums: np.ndarray) -> np.ndarray:
        """Return the value at each node's page root."""
        return subtree_sums[self.roots][self.page]

    def link_share(self) -> np.ndarray:
        n_chars = self.forest.subtree_sums(np.array([len(text) for text in self.texts]))
        return self.forest.subtree_sums(self._n_linked) / np.maximum(n_chars, 1)

    def features(self) -> np.ndarray:
        """Return one row of feature indices per feature type. Types that also score edges come first."""
        sums = self.forest.subtree_sums
        parents = self.forest.parents
        is_text = self.of_kind("text")
        node_prose_chars = np.array([len(text) for text in self.texts]) - self._n_linked
        prose_chars = sums(node_prose_chars)
        n_blocks = sums(is_text)
        prose_share_bin = np.digitize(
            prose_chars / np.maximum(self.of_page(prose_chars), 1),
            (0.02, 0.1, 0.3, 0.55, 0.8, 0.97),
        )
        link_density_bin = np.digitize(self.link_share(), (0.01, 0.15, 0.35, 0.6, 0.85))
        block_bin = np.where(is_text, 0, 1 + np.digitize(n_blocks, (1, 2, 4, 9)))
        punctuated_share = sums(
            np.array([text.endswith(_TERMINAL_PUNCTUATION) for text in self.texts])
        ) / np.maximum(n_blocks, 1)
        has_boilerplate = [
            0 < len(text) <= _MAX_BOILERPLATE_CHARS
            and bool(_BOILERPLATE_PATTERN.search(text.lower()))
            for text in self.texts
        ]
        n_boilerplate = sums(np.array(has_boilerplate))
        has_controls = sums(self.of_kind("control")) > 0
        pos_vs_title = self._place_of(self._title())
        pos_vs_prose = self._place_of(self._richest(node_prose_chars))
        contains_article = sums(self.of_kind("article", "main")) > self.of_kind(
            "article", "main"
        )
        content_flags = (pos_vs_title == 0) + 2 * (pos_vs_prose == 0)
        overlaps_article = self.forest.inherited(self.of_kind("article")) | (
            sums(self.of_kind("article")) > 0
        )
        outside_article = ~overlaps_article & (
            self.of_page(sums(self.of_kind("article") & (pos_vs_title == 0))) > 0
        )
        # Each value encodes a feature cross of a few low-cardinality categories.
        feature_values = {
            "kind": self.kinds,
            "purpose, and whether it holds the title or the prose": self.purposes * 4
            + content_flags,
            "kind, and the same": self.kinds * 4 + content_flags,
            "purpose and size": (self.purposes * 2 + contains_article) * 7
            + prose_share_bin,
            "links": block_bin * 6 + link_density_bin,
            "length": block_bin * 8
            + np.digitize(prose_chars, (1, 12, 30, 80, 200, 600, 2000)),
            "share of the parent and the page": (
                block_bin * 2 + (prose_chars == prose_chars[parents])
            )
            * 7
            + prose_share_bin,
            "position": (pos_vs_title * 4 + pos_vs_prose) * 6 + block_bin,
            "position within the parent": (content_flags * 4 + content_flags[parents])
            * 6
            + block_bin,
            "final stops": block_bin * 3 + np.digitize(punctuated_share, (0.01, 0.6)),
            "stock phrases": block_bin * 3
            + np.digitize(n_boilerplate / np.maximum(n_blocks, 1), (0.001, 0.3)),
            "form controls": (has_controls * 4 + content_flags) * 6 + block_bin,
            "kind and number of blocks": self.kinds * 6 + block_bin,
            "beside a marked article": outside_article * 6 + block_bin,
        }
        return (
            np.array(list(feature_values.values()))
            + FEATURE_VALUES * np.arange(len(feature_values))[:, None]
        )

    def _headed_as_comments(self) -> list[int]:
        """Return the elements whose first child is a comment section heading."""
        node_ids = np.arange(len(self.page))
        parents = self.forest.parents
        is_leading_heading = (
            self.of_kind("heading")
            & (parents == node_ids - 1)
            & ~self.of_kind("page")[parents]
        )
        return [
            node - 1
            for node in np.flatnonzero(is_leading_heading[:-1])
            if _COMMENTS_HEADING.fullmatch(self.texts[node + 1])
        ]

    def _title(self) -> np.ndarray:
        """Score title candidates. The first `h1` in an article ranks highest, falling back to the page's last `h1`."""
        node_ids = np.arange(len(self.page))
        in_article = self.forest.inherited(self.of_kind("article", "main"))
        return self.of_kind("title") * np.where(
            in_article, 2 * len(node_ids) - node_ids, node_ids
        )

    def _richest(self, node_prose_chars: np.ndarray) -> np.ndarray:
        """Count the non-link characters in each element's own paragraphs, excluding reader comments."""
        parents = self.forest.parents
        in_paragraph = (
            self.of_kind("paragraph")
            | (self.forest.subtree_sums(self.of_kind("text")) == 1)
        )[parents]
        containers = np.where(
            in_paragraph & (parents[parents] >= 0), parents[parents], parents
        )
        in_comments = self.forest.inherited(
            (self.purposes >= list(PURPOSE_KEYWORDS).index("comments"))
            & ~self.of_kind("page")
        )
        prose_mask = (node_prose_chars > 0) & ~in_comments
        return np.bincount(
            containers[prose_mask], node_prose_chars[prose_mask], len(parents)
        )

    def _place_of(self, scores: np.ndarray) -> np.ndarray:
        """Return whether each node contains (0), precedes (1) or follows (2) its page's top-scoring node; 3 if none."""
        node_ids = np.arange(len(scores))
        is_best = (scores > 0) & (
            scores == np.maximum.reduceat(scores, self.roots)[self.page]
        )
        best_node = np.minimum.reduceat(
            np.where(is_best, node_ids, len(scores)), self.roots
        )[self.page]
        contains_best = self.forest.subtree_sums(node_ids == best_node) > 0
        return np.select(
            [best_node == len(scores), contains_best, node_ids < best_node],
            [3, 0, 1],
            2,
        )


@lru_cache(maxsize=2048)
def _infer_purpose(attributes: str) -> int:
    if _HIDDEN.search(attributes):
        return list(PURPOSE_KEYWORDS).index("hidden")
    words = _NAME_WORD.findall(
        " ".join(_SEMANTIC_ATTRIBUTE_PATTERN.findall(attributes))
    )
    return max(
        (_PURPOSE_INDEX_BY_KEYWORD.get(word.lower(), 0) for word in words), default=0
    )


def _is_intrusion(attributes: str) -> bool:
    return _infer_purpose(attributes) == list(PURPOSE_KEYWORDS).index("intrusion")
