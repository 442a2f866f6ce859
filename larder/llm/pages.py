"""Extract the main text of web pages."""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.block_labeller import BlockLabeller, features
from larder.llm.page_blocks import PageBlocks
from larder.llm.page_layouts import random_page


@cache
def trained_labeller(pages: int = 2000, epochs: int = 10) -> BlockLabeller:
    """A labeller trained on so many random layouts; equal arguments give an equal one."""
    rng = random.Random(9)
    layouts = [random_page(rng) for _ in range(pages)]
    model = BlockLabeller()
    model.fit(
        [features([b[:3] for b in page]) for page in layouts],
        [np.array([b[3] for b in page], dtype=np.float32) for page in layouts],
        epochs,
    )
    return model


def extract_main_text(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """The main text of each page: (page_id, url, text, n_chars).

    Takes page_id, url and html. A page's text is its blocks of main text, in
    order, joined by a space; white space in a block is one space and character
    references are decoded. A null or empty page, or one without main text, has
    the empty text. ``n_chars`` counts code points.
    """
    model = model or trained_labeller()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                blocks = [PageBlocks(html or "").blocks for html in part.column("html").to_pylist()]
                found = model.predict([features(b) if b else np.zeros((0, 1)) for b in blocks])
                texts = [
                    " ".join(b[1] for b, main in zip(page, labels, strict=True) if main)
                    for page, labels in zip(blocks, found, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                    names=["page_id", "url", "text"],
                )

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    texts = rows.mapInArrow(run, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
