"""DOM node features for the boosted-tree model: subtree density, attribute tokens, depth and sibling statistics."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from ridelens.llm.arrays import lengths_to_offsets, run_offsets
from ridelens.llm.dom import TEXT, Node

TAG_GROUPS = {
    "text": TEXT,
    "paragraph": "p blockquote pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table tbody tr td th",
    "main": "article main",
    "header": "header",
    "periphery": "nav aside footer dialog menu",
    "form": "form search fieldset",
}

# Class, id and role tokens, grouped by the page region they usually indicate.
NAME_GROUPS = {
    "article": "article content post entry story main body text prose blog hentry",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar tabs toc skip links",
    "header": "header masthead topbar head hdr logo brand",
    "footer": "footer foot ftr copyright legal colophon contentinfo imprint disclaimer bottom",
    "sidebar": "sidebar side aside widget rail related recommended popular trending teaser complementary more",
    "notice": "cookie cookies consent gdpr notice banner alert popup modal overlay dialog paywall announcement",
    "advert": "ad ads adv advert adverts advertisement advertising adslot adbox sponsor sponsored promo promotion",
    "form": "form newsletter subscribe subscription signup login search",
    "comments": "comment comments reply replies respond responses discussion thread reviews feedback",
    "extras": "share sharing social tags byline meta author bio",
}

# The id of a heading or titled section is often a slug of its title, such as "related-work". In those ids, only these
# tokens reliably indicate a page region.
WEB_JARGON_TOKENS = """comment comments respond replies sidebar widget footer nav navbar toc ad ads advert adslot adbox sponsored
    promo newsletter subscribe signup paywall popup""".split()

_TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(TAG_GROUPS.values()) for tag in tags.split()
}
_NAME_TO_GROUP = {
    token: group
    for group, tokens in enumerate(NAME_GROUPS.values())
    for token in tokens.split()
}
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_TOKEN_PATTERN = re.compile(
    "|".join(
        sorted(
            (token for token in _NAME_TO_GROUP if len(token) > 5), key=len, reverse=True
        )
    )
)


@dataclass(frozen=True)
class Forest:
    """The concatenated DOM nodes of several pages. Each root is its own parent; ``levels`` groups the rest by depth."""

    nodes: list[Node]
    roots: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of_pages(cls, pages: list[list[Node]]) -> "Forest":
        offsets = lengths_to_offsets([len(page) for page in pages])
        parent = []
        depth = []
        for offset, page in zip(offsets.tolist(), pages):
            for node in page:
                parent.append(offset + max(node.parent, 0))
                depth.append(depth[parent[-1]] + 1 if node.parent >= 0 else 0)
        depth = np.array(depth, np.int64)
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, run_offsets(depth[order])[1:-1])[1:]
        return cls(
            [node for page in pages for node in page],
            offsets[:-1],
            np.array(parent, np.int64),
            depth,
            levels,
        )

    def root_of(self) -> np.ndarray:
        return np.repeat(self.roots, np.diff(self.roots, append=len(self.nodes)))

    def over_subtrees(
        self, values: np.ndarray, combine: np.ufunc = np.add
    ) -> np.ndarray:
        values = values.copy()
        for level in reversed(self.levels):
            combine.at(values, self.parent[level], values[level])
        return values

    def over_paths(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Combine each node's value with the values of all its ancestors."""
        values = values.copy()
        for level in self.levels:
            values[level] = combine(values[level], values[self.parent[level]])
        return values


def extract_node_features(forest: Forest) -> np.ndarray:
    """Build a feature matrix with one row per node."""
    nodes = forest.nodes
    parent = forest.parent
    root = forest.root_of()
    tag_features = np.array([_TAG_TO_GROUP.get(node.tag, -1) for node in nodes])[
        :, None
    ] == np.arange(len(TAG_GROUPS))
    tag_masks = dict(zip(TAG_GROUPS, tag_features.T))
    name_features, has_ambiguous_id = _name_group_features(forest, tag_masks)
    is_hidden = np.array([node.is_hidden for node in nodes], bool)

    node_stats = np.array(
        [
            (
                len(node.text),
                node.link_chars,
                node.controls,
                *_sentence_and_footer_flags(node.text),
            )
            for node in nodes
        ],
        float,
    )
    node_chars, node_link_chars = node_stats.T[:2]
    node_stats = np.column_stack(
        [
            node_stats,
            tag_masks["text"],
            tag_masks["title"],
            tag_masks["main"],
            np.ones(len(nodes)),
        ]
    )
    (
        chars,
        link_chars,
        n_controls,
        n_sentence_ends,
        n_footer_hints,
        n_texts,
        n_titles,
        n_mains,
        n_nodes,
    ) = forest.over_subtrees(node_stats).T
    page_fraction = _safe_divide(chars, chars[root])
    link_density = _safe_divide(link_chars, chars)
    subtree_features = np.column_stack(
        [
            chars,
            n_texts,
            page_fraction,
            link_density,
            _safe_divide(chars, n_texts),
            _safe_divide(chars, n_nodes),
            n_controls,
            n_titles,
        ]
    )

    # A flag on a page-wide wrapper is a weak signal, so encode each as the page fraction of the smallest flagged ancestor.
    is_non_content = (
        name_features[:, 1:].any(axis=1)
        | tag_masks["periphery"]
        | tag_masks["form"]
        | tag_masks["header"]
    )
    is_boilerplate = is_non_content & (n_titles + n_mains == 0)
    flags = np.column_stack(
        [
            tag_features[:, 2:],
            name_features,
            has_ambiguous_id,
            is_hidden,
            is_non_content,
            is_boilerplate,
            n_titles,
            n_controls,
        ]
    )
    flagged_fraction = forest.over_paths(
        np.where(flags > 0, page_fraction[:, None], 2.0), np.minimum
    )

    prose_chars = (node_chars - node_link_chars) * np.where(
        forest.over_paths(is_boilerplate, np.logical_or), 0.01, 1
    )
    columns = [
        tag_features,
        tag_features[parent],
        name_features,
        _starts_with_heading(forest, tag_masks),
        flagged_fraction,
    ]
    columns += [
        subtree_features,
        subtree_features[parent],
        subtree_features[parent[parent], :4],
    ]
    columns += [
        _safe_divide(n_sentence_ends, n_texts),
        n_footer_hints,
        n_mains,
        n_mains[root],
        n_titles[root],
        forest.depth,
    ]
    columns += [
        _safe_divide(_exclusive_prefix_sum(node_chars, root), chars[root]),
        _exclusive_prefix_sum(tag_masks["title"], root),
    ]
    columns += [
        *_sibling_statistics(forest, chars, link_density),
        *_prose_proximity_features(forest, prose_chars, n_texts),
    ]
    return np.column_stack(columns).astype(np.float32)


def _starts_with_heading(
    forest: Forest, tag_masks: dict[str, np.ndarray]
) -> np.ndarray:
    """Return a mask of the nodes whose first child is a heading."""
    is_first_child = forest.parent == np.arange(len(forest.nodes)) - 1
    return np.roll(tag_masks["heading"] & is_first_child, -1)


def _name_group_features(
    forest: Forest, tag_masks: dict[str, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a multi-hot encoding of each node's name groups, and whether its id ambiguously matches another group."""
    is_section = np.array([node.tag == "section" for node in forest.nodes])
    in_article = forest.over_paths(
        np.array([node.tag == "article" for node in forest.nodes]), np.logical_or
    )
    id_may_be_slug = (
        tag_masks["heading"]
        | tag_masks["title"]
        | _starts_with_heading(forest, tag_masks) & (is_section | in_article)
    )

    def compute_bitmasks(names: str, node_id: str) -> tuple[int, int, int]:
        jargon_tokens = (
            token for token in _tokenize_names(node_id) if token in WEB_JARGON_TOKENS
        )
        return (
            _name_group_bitmask(_tokenize_names(names)),
            _name_group_bitmask(_tokenize_names(node_id)),
            _name_group_bitmask(jargon_tokens),
        )

    bitmask_cache = {
        key: compute_bitmasks(*key)
        for key in {(node.names, node.id) for node in forest.nodes}
    }
    name_bits, id_bits, jargon_bits = np.array(
        [bitmask_cache[node.names, node.id] for node in forest.nodes], np.int64
    ).T
    trusted_bits = name_bits | np.where(
        id_may_be_slug, jargon_bits * _starts_with_heading(forest, tag_masks), id_bits
    )
    return (
        trusted_bits[:, None] >> np.arange(len(NAME_GROUPS)) & 1,
        id_bits & ~trusted_bits > 1,
    )


def _sibling_statistics(
    forest: Forest, chars: np.ndarray, link_density: np.ndarray
) -> list[np.ndarray]:
    """Compute sibling counts (total and similar), fraction of the parent's text, and adjacent siblings' density."""
    parent = np.where(forest.depth > 0, forest.parent, -1 - np.arange(len(chars)))
    signature_to_id: dict[tuple, int] = {}
    signature_ids = [
        signature_to_id.setdefault(
            (parent_idx, node.tag, node.names), len(signature_to_id)
        )
        for parent_idx, node in zip(parent.tolist(), forest.nodes)
    ]
    signature_ids = np.array(signature_ids, np.int64)
    order = np.argsort(parent, kind="stable")
    n_siblings = np.bincount(forest.parent, forest.depth > 0, len(chars))[forest.parent]
    columns = [
        n_siblings,
        np.bincount(signature_ids)[signature_ids],
        _safe_divide(chars, chars[forest.parent]),
    ]
    has_same_parent = parent[order[1:]] == parent[order[:-1]]
    left_siblings = order[:-1][has_same_parent]
    right_siblings = order[1:][has_same_parent]
    for values in (chars, link_density):
        for node_indices, neighbour_indices in (
            (left_siblings, right_siblings),
            (right_siblings, left_siblings),
        ):
            columns.append(np.full(len(chars), -1.0))
            columns[-1][node_indices] = values[neighbour_indices]
    return [*columns, *(column[forest.parent] for column in columns[:3])]


def _prose_proximity_features(
    forest: Forest, prose_chars: np.ndarray, n_texts: np.ndarray
) -> list[np.ndarray]:
    """Compute each node's position relative to the main container, the element with the most prose in its direct blocks."""
    root = forest.root_of()
    node_indices = np.arange(len(prose_chars))
    container = forest.over_paths(
        np.where((n_texts > 1) | (forest.depth == 0), node_indices, -1), np.maximum
    )
    container_chars = np.bincount(container, prose_chars, len(prose_chars)).astype(
        float
    )
    prose_score = _safe_divide(
        container_chars, forest.over_subtrees(container_chars, np.maximum)[root]
    )
    has_main_container = forest.over_subtrees(prose_score == 1, np.logical_or)
    common_ancestor = forest.over_paths(
        np.where(has_main_container | (forest.depth == 0), node_indices, -1), np.maximum
    )
    main_container_depth = forest.over_subtrees(
        forest.depth * (prose_score == 1), np.maximum
    )[root]
    relative_depths = [
        depth - forest.depth[common_ancestor]
        for depth in (forest.depth, forest.depth[container], main_container_depth)
    ]
    return [
        prose_score[container],
        has_main_container,
        _exclusive_prefix_sum(prose_score == 1, root),
        *relative_depths,
    ]


def _tokenize_names(names: str) -> list[str]:
    return [
        *map(str.lower, _NAME_TOKEN_PATTERN.findall(names)),
        *_LONG_TOKEN_PATTERN.findall(names.lower()),
    ]


def _name_group_bitmask(tokens: Iterable[str]) -> int:
    return sum(
        {1 << _NAME_TO_GROUP[token] for token in tokens if token in _NAME_TO_GROUP}
    )


def _sentence_and_footer_flags(text: str) -> tuple[bool, bool]:
    """Return whether the text ends with sentence punctuation and whether it contains typical footer symbols."""
    return text.endswith((".", "!", "?", "。")), "©" in text or "·" in text


def _exclusive_prefix_sum(values: np.ndarray, root: np.ndarray) -> np.ndarray:
    """For each node, sum the values of the preceding nodes on the same page."""
    sums = np.cumsum(values) - values
    return sums - sums[root]


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, 1)
