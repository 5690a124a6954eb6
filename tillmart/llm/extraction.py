"""Main content extraction from web pages using a graphical model over each page's DOM tree.

A labelled page has ``html`` and ``main_blocks`` columns. ``main_blocks`` holds one boolean per text block,
in ``with_blocks`` order, indicating whether the block belongs to the main content.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    split_list_array,
    batch_by_size,
    to_struct_array,
    iter_values,
)
from tillmart.llm.frames import make_arrow_udf, bounded_sample, text_or_empty
from tillmart.llm.html_tree import TEXT, Node, Page, parse_page
from tillmart.llm.page_features import FEATURES, KINDS, PageSet
from tillmart.llm.page_layouts import generate_page
from tillmart.llm.tree_model import CONTENT, TreeModel, fit_tree_model

# Approximate number of nodes per message-passing batch and per training step, respectively.
_NODES_PER_PACK, _NODES_PER_STEP = 50_000, 2_000


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add a ``text`` column with the blocks of the full ``html`` whose content probability exceeds 0.5.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space in document order. Null pages and pages without main content yield an empty string.
    """
    return pages.withColumn(
        "text",
        make_arrow_udf(partial(_extract_main_text_batch, model), "string")(
            text_or_empty("html")
        ),
    )


def train_extractor(
    labelled_pages: DataFrame,
    sample_pages: int = 4000,
    max_nodes: int = 2000,
    steps: int = 800,
) -> TreeModel:
    """Fit the model on up to ``sample_pages`` labelled pages, skipping those with more than ``max_nodes`` nodes."""
    parsed_df = labelled_pages.select(
        make_arrow_udf(_nodes, "array<int>")(text_or_empty("html")).alias("nodes"),
        "main_blocks",
    )
    eligible_df = parsed_df.filter(
        F.col("main_blocks").isNotNull()
        & (F.size("nodes") <= max_nodes * len(Node._fields))
    )
    sample = (
        eligible_df.orderBy(F.xxhash64("nodes", "main_blocks"))
        .limit(sample_pages)
        .toArrow()
    )
    nodes, labels = (
        split_list_array(column.combine_chunks()) for column in sample.columns
    )
    pages = [page.reshape(-1, len(Node._fields)) for page in nodes]
    if any(
        (Node(*page.T).role == TEXT).sum() != len(block_labels)
        for page, block_labels in zip(pages, labels)
    ):
        raise ValueError("a labelled page needs one label for each of its blocks")
    examples = []
    for batch in batch_by_size(
        zip(pages, labels), lambda example: len(example[0]), _NODES_PER_STEP
    ):
        trees = PageSet([page for page, _ in batch])
        examples.append(
            (
                trees.evidence(),
                trees.states(
                    np.concatenate([block_labels for _, block_labels in batch])
                ),
            )
        )
    return fit_tree_model(examples, FEATURES, KINDS, steps)


def with_blocks(pages: DataFrame) -> DataFrame:
    """Add a ``blocks`` column listing each page's text blocks for manual labelling."""

    def extract_blocks(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [parse_page(html).blocks for html in iter_values(htmls)],
            pa.list_(pa.string()),
        )

    return pages.withColumn(
        "blocks", make_arrow_udf(extract_blocks, "array<string>")(text_or_empty("html"))
    )


def label_pages_by_markup(pages: DataFrame, sample_pages: int = 400) -> DataFrame:
    """Sample up to ``sample_pages`` pages and label those whose main content is in a single ``article`` element."""
    sample_df = bounded_sample(
        pages.select(text_or_empty("html").alias("html")), sample_pages
    )
    labelled_df = sample_df.withColumn(
        "main_blocks", make_arrow_udf(_infer_markup_labels, "array<boolean>")("html")
    )
    return labelled_df.filter("main_blocks IS NOT NULL")


def generate_labelled_pages(spark: SparkSession, count: int = 2000) -> DataFrame:
    """Generate synthetic labelled pages in a range of common layouts, with and without semantic markup."""

    def generate_batch(seeds: pa.Array) -> pa.Array:
        htmls, labels = zip(*map(generate_page, iter_values(seeds)))
        return to_struct_array(html=pa.array(htmls), main_blocks=pa.array(labels))

    page_udf = make_arrow_udf(generate_batch, "html string, main_blocks array<boolean>")
    return spark.range(count).select(page_udf("id").alias("page")).select("page.*")


def _parse_page_batches(htmls: pa.Array) -> Iterator[tuple[list[Page], PageSet]]:
    for pages in batch_by_size(
        map(parse_page, iter_values(htmls)),
        lambda page: len(page.nodes),
        _NODES_PER_PACK,
    ):
        yield pages, PageSet([np.array(page.nodes) for page in pages])


def _split_by_page(pages: list[Page], block_values: np.ndarray) -> list[np.ndarray]:
    return np.split(
        block_values, sizes_to_offsets([len(page.blocks) for page in pages])[1:-1]
    )


def _extract_main_text_batch(model: TreeModel, htmls: pa.Array) -> pa.Array:
    texts = []
    for pages, trees in _parse_page_batches(htmls):
        is_main = model.marginals(trees.evidence())[trees.is_block, CONTENT] > 0.5
        texts += [
            " ".join(compress(page.blocks, mask))
            for page, mask in zip(pages, _split_by_page(pages, is_main))
        ]
    return pa.array(texts, pa.string())


def _infer_markup_labels(htmls: pa.Array) -> pa.Array:
    labels = []
    for pages, trees in _parse_page_batches(htmls):
        is_marked, is_main = trees.main_blocks_by_markup()
        labels += [
            mask.tolist() if has_labels else None
            for has_labels, mask in zip(is_marked, _split_by_page(pages, is_main))
        ]
    return pa.array(labels, pa.list_(pa.bool_()))


def _nodes(htmls: pa.Array) -> pa.Array:
    return to_list_array(
        [np.ravel(parse_page(html).nodes) for html in iter_values(htmls)], np.int32
    )
