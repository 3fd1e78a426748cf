"""Main-text extraction: a conditional random field labels each leaf block as article or not."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from caremart.llm.batches import (
    bounded_sample,
    decode_strings,
    as_text,
    as_utf8,
    with_computed_columns,
)
from caremart.llm.crf import ChainModel
from caremart.llm.html_features import extract_block_features
from caremart.llm.html_layouts import starter_page
from caremart.sources.scratch import Scratch

MAX_TRAINING_PAGES = 200
MAX_TRAINING_PAGE_BYTES = 2**19
SYNTHETIC_PAGES = 800

# Training splits longer pages into sequences of this many blocks; decoding uses the whole page.
TRAINING_CHAIN_LENGTH = 100

BLOCK_SEPARATOR = "\n\n"

_AMBIGUOUS_FEATURES = ("in:box_led_by", "odd:div")


def train(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    starter_pages: int = SYNTHETIC_PAGES,
) -> ChainModel:
    """Fit a CRF on labelled pages (`html`, main `text`) plus `starter_pages` synthetic pages.

    A block is labelled as article if it appears in `text` delimited by blank lines. At most
    `max_pages` pages are sampled by hash from those that have a label and are at most 512 KiB.
    If there are none, the synthetic pages alone produce a general-purpose model.
    """
    page_bytes = octet_length("html") + octet_length("text")
    eligible_df = labelled_df.select("html", "text").filter(
        page_bytes <= MAX_TRAINING_PAGE_BYTES
    )
    examples = bounded_sample(eligible_df, "html", max_pages).collect()
    sequences, labels = [], []
    for html, text in [*examples, *map(starter_page, range(starter_pages))]:
        blocks, features = extract_block_features(html)
        block_labels = _align_block_labels(blocks, features, text)
        for start in range(0, len(blocks), TRAINING_CHAIN_LENGTH):
            sequences.append(features[start : start + TRAINING_CHAIN_LENGTH])
            labels.append(block_labels[start : start + TRAINING_CHAIN_LENGTH])
    return ChainModel.fit(sequences, labels)


def label_by_markup(
    pages_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Derive training data (`html`, `text`) from the markup of up to `max_pages` unlabelled pages.

    A page is labelled if an <article> contains its headline or is its only <article>. The label is
    that element's text, excluding menus, adverts, comments and other boilerplate. `text` is null for
    all other pages, and if the article has an unclassified container that may be a comment or advert.
    """

    def extract_article_text(html: str) -> str | None:
        article_blocks = [
            (block, features)
            for block, features in zip(*extract_block_features(html))
            if _is_article_block(features)
        ]
        if article_blocks and not any(
            name.startswith(_AMBIGUOUS_FEATURES)
            for _, features in article_blocks
            for name in features
        ):
            return BLOCK_SEPARATOR.join(block for block, _ in article_blocks)
        return None

    def label_batch(batch: pa.Array) -> dict[str, list]:
        return {"text": [extract_article_text(html) for html in decode_strings(batch)]}

    sample_df = bounded_sample(
        pages_df.select("page_id", as_text("html").alias("html")), "page_id", max_pages
    )
    labelled_df = with_computed_columns(
        sample_df.select("html"), as_utf8("html"), label_batch, "text string"
    )
    return Scratch(pages_df.sparkSession, "labelled-pages").keep(labelled_df)


def extract_text(pages_df: DataFrame, model: ChainModel) -> DataFrame:
    """Add each page's main `text`, along with `n_chars`, `n_blocks` and `n_kept_blocks`.

    The full `html` is parsed. Character references are decoded, whitespace within a block is
    collapsed, and the blocks that Viterbi decoding labels as article are joined by blank lines.
    Null, empty and text-free pages produce an empty string, malformed markup gets browser-style
    error recovery, and duplicate rows get identical results. Other columns pass through, except
    that existing columns with an output column's name are replaced.
    """

    def extract_page(html: str) -> tuple[str, int, int, int]:
        blocks, features = extract_block_features(html)
        article_blocks = [
            block for block, label in zip(blocks, model.viterbi(features)) if label
        ]
        text = BLOCK_SEPARATOR.join(article_blocks)
        return text, len(text), len(blocks), len(article_blocks)

    def extract_batch(batch: pa.Array) -> dict[str, tuple]:
        return dict(
            zip(
                ("text", "n_chars", "n_blocks", "n_kept_blocks"),
                zip(*map(extract_page, decode_strings(batch))),
            )
        )

    output_schema = "text string, n_chars long, n_blocks long, n_kept_blocks long"
    return with_computed_columns(
        pages_df, as_utf8("html"), extract_batch, output_schema
    )


def _is_article_block(features: list[str]) -> bool:
    excluded = {"in:boilerplate", "in:other_article", "links:3"}
    return {"in:lead_article", "nearest:article"}.issubset(
        features
    ) and excluded.isdisjoint(features)


def _align_block_labels(
    blocks: list[str], features: list[list[str]], text: str
) -> list[int]:
    """Label the blocks that make up `text`, preferring non-boilerplate blocks among duplicates."""
    remaining = Counter(
        " ".join(block.split()) for block in text.split(BLOCK_SEPARATOR)
    )
    labels = [0] * len(blocks)
    for idx in sorted(
        range(len(blocks)), key=lambda idx: "in:boilerplate" in features[idx]
    ):
        labels[idx] = int(remaining[blocks[idx]] > 0)
        remaining[blocks[idx]] -= 1
    return labels
