"""Extract the main text of web pages with a conditional random field (CRF) over their text blocks."""

from __future__ import annotations

from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlytally.llm.batches import with_batch_columns
from earlytally.llm.chain_crf import ChainCrf
from earlytally.llm.page_blocks import page_blocks

_CHAIN_SCHEMA = (
    "chain array<struct<features: string, continues: boolean, label: boolean>>"
)


def train_extractor(labelled_pages: DataFrame, max_pages: int = 2_000) -> ChainCrf:
    """Fit the model on up to `max_pages` rows of `html` and ground-truth `main_text` (one block per line).

    Executors parse the pages and align their blocks with the lines; the features are then collected and the model is
    fitted on the driver. With no labelled blocks, the model extracts nothing.
    """

    def label_page(html: str | None, main_text: str | None) -> list[tuple]:
        blocks = page_blocks(html)
        lines = [" ".join(line.split()) for line in (main_text or "").split("\n")]
        matches = SequenceMatcher(
            None, [block.text for block in blocks], lines, autojunk=False
        ).get_matching_blocks()
        content_indices = {
            i for start, _, size in matches for i in range(start, start + size)
        }
        return [
            (" ".join(block.features), block.continues, i in content_indices)
            for i, block in enumerate(blocks)
        ]

    def label_batch(pages: pa.Array, main_texts: pa.Array) -> list[list]:
        return [list(map(label_page, pages.to_pylist(), main_texts.to_pylist()))]

    sample = (
        labelled_pages.select("html", "main_text")
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    chains = (
        with_batch_columns(sample, "html", _CHAIN_SCHEMA, label_batch, "main_text")
        .select("chain")
        .collect()
    )
    return ChainCrf.fit(
        [
            [
                (features.split(), continues, label)
                for features, continues, label in row.chain
            ]
            for row in chains
        ]
    )


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a `text` column with the blocks of the full `html` that Viterbi decoding labels as content, one per line.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null or empty pages, and
    pages without main content, yield an empty string. Each row gets its own result. An existing `text` column is
    replaced; other columns pass through.
    """

    def extract_page_text(html: str | None) -> str:
        blocks = page_blocks(html, model.weights)
        labels = model.decode(
            [block.features for block in blocks], [block.continues for block in blocks]
        )
        return "\n".join(
            block.text for block, is_content in zip(blocks, labels) if is_content
        )

    return with_batch_columns(
        pages,
        "html",
        "text string",
        lambda batch: [list(map(extract_page_text, batch.to_pylist()))],
    )
