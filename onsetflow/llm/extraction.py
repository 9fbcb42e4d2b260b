"""Extract the main text of web pages with a tree-structured CRF over their block elements.

Each block is classified as content or boilerplate from its markup and text features. Pairwise
potentials between parents and children propagate that evidence, so a one-word paragraph in an
article is kept and a text-heavy footer surrounded by boilerplate is dropped. The extracted text
consists of the blocks with a content probability above 0.5.

Training labels come from reference main texts when available, and otherwise from article markup.
Each training page is also featurized without its markup cues, so the model generalises to pages
that lack them.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from onsetflow.llm import arrays
from onsetflow.llm.documents import with_arrow_column, text_bytes, flatten_struct
from onsetflow.llm.dom import Page, parse_page
from onsetflow.llm.tree_crf import Potentials, Trees, fit_potentials, marginals

# Block features and their prior weights before training.
PRIOR_WEIGHTS = {
    "has_text": -1.0,
    "length": 2.0,
    "link_share": -3.0,
    "punctuated": 0.5,
    "paragraph": 1.0,
    "heading": 1.0,
    "in_landmark": 3.0,
    "beside_landmark": -6.0,
    "in_furniture": -12.0,
    "in_named_article": 1.0,
    "in_densest": 2.0,
    "beside_densest": -1.0,
}
# There are two edge kinds: within a page region, and across a region boundary.
PRIOR = Potentials(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([np.eye(2), np.zeros((2, 2))])
)

_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
_PARAGRAPH_TAGS = frozenset(("p", "pre", "blockquote"))


def fit_extractor(
    pages: DataFrame,
    main_text: str | None = None,
    max_pages: int = 500,
    max_page_bytes: int = 1 << 18,
    regularisation: float = 0.05,
) -> Potentials:
    """Fit the extractor on up to ``max_pages`` pages whose ``html`` is at most ``max_page_bytes``.

    ``main_text`` names the column of reference main texts; rows where it is null are unlabelled.
    If omitted, labels are derived from pages with an ``article`` or ``main`` element.
    ``regularisation`` is the per-page penalty that shrinks the weights towards ``PRIOR``.
    Returns ``PRIOR`` if there are no labelled pages.
    """
    if main_text is None:
        label = lit(None).cast("string")
        has_label = col("html").rlike(r"(?i)<(article|main)\b")
    else:
        label = col(main_text)
        has_label = col(main_text).isNotNull()
    candidates = pages.filter(
        has_label & (octet_length("html") <= max_page_bytes)
    ).select(xxhash64("html").alias("draw"), text_bytes("html"), label)
    # Sample the hashes first so that unsampled pages are never shuffled.
    sample_keys = candidates.select("draw").distinct().orderBy("draw").limit(max_pages)
    sample = candidates.join(
        broadcast(sample_keys), "draw", "left_semi"
    ).dropDuplicates(["draw"])

    examples, labels = [], []
    for _, html, reference_text in sorted(sample.collect(), key=lambda row: row.draw):
        page = parse_page(html.decode(errors="replace"))
        trees = featurize_page(page)
        examples += [trees, featurize_page(page, use_markup=False)]
        labels += 2 * [
            (
                _labels_from_markup(trees)
                if reference_text is None
                else _labels_from_main_text(page, reference_text)
            )
        ]
    if not examples:
        return PRIOR
    precision = regularisation * len(examples)
    return fit_potentials(
        Trees.concatenate(examples), np.concatenate(labels), PRIOR, precision
    )


def extract_main_text(pages: DataFrame, potentials: Potentials) -> DataFrame:
    """Add the main ``text`` extracted from the full ``html``, and its length ``n_chars``.

    Character references are decoded, and whitespace within and between blocks is collapsed to one
    space. Null or empty HTML and pages without content yield an empty string. Blocks with a content
    probability of exactly 0.5 are dropped. Rows are processed independently, so duplicates get
    identical results. Other columns pass through; existing ``text`` and ``n_chars`` are replaced.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        texts = []
        for row_slice in arrays.slice_texts_by_size(html_batch):
            decoded = [
                html.decode(errors="replace")
                for html in html_batch[row_slice].to_pylist()
            ]
            texts += extract_text_batch(decoded, potentials)
        lengths = pa.array(map(len, texts), pa.int64())
        return arrays.struct_column(text=pa.array(texts, pa.string()), n_chars=lengths)

    result_type = "struct<text: string, n_chars: long>"
    return flatten_struct(
        *with_arrow_column(pages, extract, result_type, text_bytes("html"))
    )


def extract_text_batch(html_docs: list[str], potentials: Potentials) -> list[str]:
    pages = [parse_page(html) for html in html_docs]
    content_probs, _ = marginals(
        Trees.concatenate([featurize_page(page) for page in pages]), potentials
    )
    is_content = (content_probs > 0.5).tolist()
    offsets = arrays.lengths_to_offsets([len(page.blocks) for page in pages]).tolist()
    return [
        " ".join(
            text for block_idx, text in page.runs if is_content[offset + block_idx]
        )
        for page, offset in zip(pages, offsets)
    ]


def featurize_page(page: Page, use_markup: bool = True) -> Trees:
    """Convert a page to a tree of feature vectors, with features in ``PRIOR_WEIGHTS`` order."""
    blocks = page.blocks
    in_boilerplate = _detect_boilerplate(page) if use_markup else [False] * len(blocks)
    landmarks = [
        use_markup and block.landmark and not boilerplate
        for block, boilerplate in zip(blocks, in_boilerplate)
    ]
    in_landmark = _propagate_to_descendants(page, landmarks)
    in_named_article = _propagate_to_descendants(
        page, [use_markup and block.article_name for block in blocks]
    )
    has_landmark = any(
        inside and block.chars for block, inside in zip(blocks, in_landmark)
    )

    # The densest block is the one whose direct children have the most non-link text.
    non_link_chars = [0] * len(blocks)
    for block, boilerplate in zip(blocks, in_boilerplate):
        non_link_chars[max(block.parent, 0)] += (
            0 if boilerplate else block.chars - block.link_chars
        )
    densest_idx = non_link_chars.index(max(non_link_chars))
    in_densest = _propagate_to_descendants(
        page, [i == densest_idx for i in range(len(blocks))]
    )

    regions = list(zip(in_landmark, in_boilerplate, in_named_article, in_densest))
    features = np.zeros((len(blocks), len(PRIOR_WEIGHTS)))
    depths = []
    edge_kinds = []
    for i, (block, (landmark, boilerplate, named_article, dense)) in enumerate(
        zip(blocks, regions)
    ):
        depths.append(depths[block.parent] + 1 if i else 0)
        edge_kinds.append(int(regions[i] != regions[block.parent]))
        if block.chars:
            features[i] = (
                1.0,
                min(math.log(block.chars, 400), 1.0),
                min(block.link_chars / block.chars, 1.0),
                block.stops > 0,
                block.tag in _PARAGRAPH_TAGS,
                block.tag in _HEADING_TAGS,
                landmark and not boilerplate,
                has_landmark and not landmark,
                boilerplate,
                named_article and not boilerplate,
                dense and not boilerplate,
                not dense,
            )
    parents = [block.parent for block in blocks]
    return Trees(features, np.array(parents), np.array(depths), np.array(edge_kinds))


def _propagate_to_descendants(page: Page, flags: list[bool]) -> list[bool]:
    """Return whether each block or any of its ancestors is flagged."""
    flags = list(flags)
    for i, block in enumerate(page.blocks[1:], 1):
        flags[i] = flags[i] or flags[block.parent]
    return flags


def _detect_boilerplate(page: Page) -> list[bool]:
    """Flag blocks whose tag, role, class or id indicates boilerplate, and their descendants.

    Wrappers such as a form or a "has-sidebar" element are exempt if they contain an ``h1`` or
    ``main`` element and most of the page's non-link text.
    """
    blocks = page.blocks
    non_link_chars = [block.chars - block.link_chars for block in blocks]
    has_h1_or_main = [block.tag in ("h1", "main") for block in blocks]
    for i in range(len(blocks) - 1, 0, -1):
        non_link_chars[blocks[i].parent] += non_link_chars[i]
        has_h1_or_main[blocks[i].parent] |= has_h1_or_main[i]
    in_article = _propagate_to_descendants(
        page, [block.landmark or block.article_name for block in blocks]
    )
    flags = [
        (block.furniture or (block.header and not inside))
        and not (has_content_tag and 2 * chars > non_link_chars[0])
        for block, inside, has_content_tag, chars in zip(
            blocks, in_article, has_h1_or_main, non_link_chars
        )
    ]
    return _propagate_to_descendants(page, flags)


def _labels_from_markup(trees: Trees) -> np.ndarray:
    names = list(PRIOR_WEIGHTS)
    has_text, is_content = (
        trees.features[:, names.index(n)] > 0 for n in ("has_text", "in_landmark")
    )
    return _label_containers(trees.parents, has_text, is_content)


def _labels_from_main_text(page: Page, main_text: str) -> np.ndarray:
    """Label blocks by greedily aligning their text runs with ``main_text``.

    A run is content if it matches at the current position, or anywhere if over 40 characters long.
    """
    reference = " ".join(main_text.split()) + " "
    position = 0
    has_text, is_content = np.zeros((2, len(page.blocks)), bool)
    for block_idx, text in page.runs:
        has_text[block_idx] = True
        if reference.startswith(f"{text} ", position) or (
            len(text) > 40 and text in reference
        ):
            is_content[block_idx] = True
            position = max(position, reference.find(text, position) + len(text) + 1)
    return _label_containers(
        [block.parent for block in page.blocks], has_text, is_content
    )


def _label_containers(
    parents: np.ndarray, has_text: np.ndarray, is_content: np.ndarray
) -> np.ndarray:
    """Return labels for all blocks, inferring container labels from their descendants.

    A block without direct text is content if its subtree has content and no boilerplate text.
    """
    has_content = is_content.copy()
    has_boilerplate = has_text & ~is_content
    for i in range(len(parents) - 1, 0, -1):
        has_content[parents[i]] |= has_content[i]
        has_boilerplate[parents[i]] |= has_boilerplate[i]
    return np.where(has_text, is_content, has_content & ~has_boilerplate).astype(
        np.int64
    )
