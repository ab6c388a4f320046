"""Extract the main text of web pages, removing menus, headers, footers, sidebars, notices, ads, forms and comments.

Gradient-boosted trees score each DOM node with the log odds that its subtree contains main text. Classifying nodes
independently could keep a paragraph inside a discarded sidebar, so they are decoded jointly: the result is the most
probable selection in which every selected node has a selected parent and every selected element has a selected child.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ridelens.llm import boosting, dom
from ridelens.llm.arrays import Ragged
from ridelens.llm.batches import text_udf
from ridelens.llm.corpus import text_or_empty
from ridelens.llm.dom_features import Forest, extract_node_features

BLOCK_SEPARATOR = "\n\n"

_CHUNK_BYTES = 1 << 19


def train(
    labelled_df: DataFrame, max_pages: int = 2000, trees: int = 120
) -> boosting.BoostedTrees:
    """Train the model on pages with ``html`` and ground-truth main ``text``, whose blocks are separated by blank lines.

    Samples at most ``max_pages`` distinct pages by hash and collects only node features and labels to the driver.
    Rows with a null in either column are dropped. Raises ``ValueError`` if no pages remain.
    """

    def build_training_examples(pages: pa.Array, texts: pa.Array) -> pa.Array:
        parsed_pages = [dom.parse(html) for html in pages.to_pylist()]
        forest = Forest.of_pages(parsed_pages)
        is_main = np.concatenate(
            [
                _label_main_blocks(*labelled_page)
                for labelled_page in zip(parsed_pages, texts.to_pylist())
            ]
        )
        examples = np.column_stack(
            [
                extract_node_features(forest),
                forest.over_subtrees(is_main, np.logical_or),
            ]
        )
        return Ragged(
            examples.ravel(), np.append(forest.roots, len(examples)) * examples.shape[1]
        ).to_binary()

    sampled_df = (
        labelled_df.select("html", "text")
        .dropna()
        .distinct()
        .orderBy(xxhash64("html", "text"))
        .limit(max_pages)
    )
    packed_examples = (
        sampled_df.select(
            text_udf(build_training_examples, "binary", _CHUNK_BYTES)("html", "text")
        )
        .toArrow()[0]
        .combine_chunks()
    )
    if not len(packed_examples):
        raise ValueError("there is no labelled page to learn from")
    n_columns = extract_node_features(Forest.of_pages([dom.parse("")])).shape[1] + 1
    examples = Ragged.of_records(packed_examples, np.dtype(np.float32)).values.reshape(
        -1, n_columns
    )
    return boosting.fit(examples[:, :-1], examples[:, -1], trees)


def extract_main_text(pages_df: DataFrame, model: boosting.BoostedTrees) -> DataFrame:
    """Add a ``text`` column with the main blocks of each full ``html`` page, in page order and separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed to single spaces. Null pages, empty
    pages and pages without main text produce an empty string. All rows are preserved, including duplicates. An existing
    ``text`` column is overwritten, and empty input returns an empty DataFrame.
    """
    extract_udf = text_udf(
        lambda chunk: pa.array(extract_main_text_batch(chunk.to_pylist(), model)),
        "string",
        _CHUNK_BYTES,
    )
    return pages_df.withColumn("text", extract_udf(text_or_empty("html")))


def extract_main_text_batch(
    pages: list[str], model: boosting.BoostedTrees
) -> list[str]:
    forest = Forest.of_pages([dom.parse(html) for html in pages])
    log_odds = np.where(
        _hidden_node_mask(forest),
        -np.inf,
        model.log_odds(extract_node_features(forest)),
    )
    selected_indices = np.flatnonzero(decode(forest, log_odds))
    indices_by_page = np.split(
        selected_indices, np.searchsorted(selected_indices, forest.roots[1:])
    )
    return [
        BLOCK_SEPARATOR.join(
            filter(None, (forest.nodes[node_idx].text for node_idx in node_indices))
        )
        for node_indices in indices_by_page
    ]


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the consistent node selection that maximizes the total log odds.

    A bottom-up pass computes each subtree's best score, assuming its root is selected. Each element selects all
    children with a positive score, or the first highest-scoring child if there are none. A top-down pass then drops
    nodes that have an unselected ancestor.
    """
    is_text = np.array([node.tag == dom.TEXT for node in forest.nodes])
    child_gains = np.zeros(len(is_text))
    max_child_score = np.where(is_text, 0, -np.inf)

    def score_subtrees(node_indices: np.ndarray | slice) -> np.ndarray:
        return (
            log_odds[node_indices]
            + child_gains[node_indices]
            + np.minimum(max_child_score[node_indices], 0)
        )

    for level in reversed(forest.levels):
        np.add.at(
            child_gains, forest.parent[level], np.maximum(score_subtrees(level), 0)
        )
        np.maximum.at(max_child_score, forest.parent[level], score_subtrees(level))
    scores = score_subtrees(slice(None))
    is_selected = scores > 0
    best_children = np.flatnonzero(
        (forest.depth > 0) & (scores == max_child_score[forest.parent])
    )
    is_selected[
        best_children[np.unique(forest.parent[best_children], return_index=True)[1]]
    ] = True
    return forest.over_paths(is_selected, np.logical_and)


def _hidden_node_mask(forest: Forest) -> np.ndarray:
    """Return a mask of hidden elements, excluding those that wrap most of a page, which a script is likely to reveal."""
    subtree_chars = forest.over_subtrees(
        np.array([len(node.text) for node in forest.nodes])
    )
    return np.array([node.is_hidden for node in forest.nodes]) & (
        2 * subtree_chars < subtree_chars[forest.root_of()]
    )


def _label_main_blocks(page: list[dom.Node], text: str) -> np.ndarray:
    """Label the nodes that match a block of ``text``. If too many match, prefer those with the least link text."""
    remaining_blocks = Counter(text.split(BLOCK_SEPARATOR))
    is_main = np.zeros(len(page), bool)
    for node_idx, node in sorted(
        enumerate(page), key=lambda indexed_node: indexed_node[1].link_chars
    ):
        if node.text and remaining_blocks[node.text] > 0:
            remaining_blocks[node.text] -= 1
            is_main[node_idx] = True
    return is_main
