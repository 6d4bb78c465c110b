"""Main-text extraction from web pages using a conditional random field over HTML blocks."""

from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from plumbline.llm.crf import LinearChainCRF, Example, fit_crf
from plumbline.llm.html_blocks import page_blocks
from plumbline.llm.learning import bounded_sample
from plumbline.llm.page_layouts import generate_synthetic_pages
from plumbline.llm.tasks import utf8, with_computed

MAX_TRAINING_PAGES = 200
MAX_TRAINING_PAGE_BYTES = 256 << 10


def label_by_markup(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """Weakly label a sample of pages that have an `<article>`, for use without manual labels.

    Returns `html` and `main_text`, the article's text excluding elements marked as boilerplate.
    """

    def label_batch(html_batch: pa.Array) -> dict[str, pa.Array]:
        articles = [
            "\n".join(
                block.text
                for block in page_blocks(page)
                if "zone:article" in block.features
            )
            for page in _decode_pages(html_batch)
        ]
        return {"main_text": pa.array(articles, pa.string())}

    article_pages = _filter_trainable_pages(pages.select("html")).filter(
        col("html").contains("<article")
    )
    sample = bounded_sample(article_pages, max_pages, "html")
    return with_computed(sample, utf8("html"), label_batch, {"main_text": "string"})


def train_extractor(
    labelled: DataFrame, *, max_pages: int = MAX_TRAINING_PAGES, layout_pages: int = 400
) -> LinearChainCRF:
    """Train the CRF on pages with `html` and `main_text` (one block per line).

    Trains on a sample of at most `max_pages` pages of up to 256 KiB each, plus `layout_pages`
    synthetic pages that render their articles in other layouts. Rows with a null are ignored. If
    there are no rows, only the synthetic pages are used.
    """
    trainable = _filter_trainable_pages(labelled.select("html", "main_text").dropna())
    pages = sorted(map(tuple, bounded_sample(trainable, max_pages, "html").collect()))
    pages += generate_synthetic_pages(
        [text.splitlines() for _, text in pages], layout_pages
    )
    return fit_crf([_build_example(page, text) for page, text in pages])


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add a `text` column with the blocks of `html` that Viterbi labels main text, one per line.

    Character references are decoded, and whitespace in a block is collapsed to single spaces. Each
    page is processed in full and independently, without a shuffle, so ids and duplicates have no
    effect. Null, empty and boilerplate-only pages give an empty string. An existing `text` column
    is replaced and other columns are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> dict[str, pa.Array]:
        texts = [
            "\n".join(block.text for block in compress(blocks, model.viterbi(blocks)))
            for blocks in map(page_blocks, _decode_pages(html_batch))
        ]
        return {"text": pa.array(texts, pa.string())}

    return with_computed(pages, utf8("html"), extract_batch, {"text": "string"})


def _filter_trainable_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(octet_length("html") <= MAX_TRAINING_PAGE_BYTES)


def _decode_pages(html_batch: pa.Array) -> list[str]:
    return [raw_html.decode(errors="replace") for raw_html in html_batch.to_pylist()]


def _build_example(page: str, main_text: str) -> Example:
    """Return the page's blocks, each labelled by whether it matches the next main-text line."""
    blocks, labels = page_blocks(page), []
    block_texts = {block.text for block in blocks}
    lines = (" ".join(line.split()) for line in reversed(main_text.splitlines()))
    remaining_lines = [line for line in lines if line in block_texts]
    for block in blocks:
        labels.append(remaining_lines[-1:] == [block.text])
        if labels[-1]:
            remaining_lines.pop()
    return blocks, labels
