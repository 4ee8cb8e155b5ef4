"""The main text of web pages by a linear-chain conditional random field over leaf blocks.

Each block is described by its ancestors' tags and names and by its text, and is labelled as main
text or not. The field weighs the features of a block and the labels of neighbours together;
Viterbi decoding finds the best labelling of the page. It is trained on pages whose main text is
known.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.corpus import map_batches
from draftlens.llm.html_blocks import Block, leaf_blocks

TRAINING_PAGES = 2000  # labelled pages, at most
NAME_START = 6  # characters of an ancestor's name, with the dot before a class, id or role


def block_features(block: Block) -> list[str]:
    words = block.text.split()
    size = min(int(math.log2(len(words) + 1)), 8)
    linked = round(4 * block.linked / len(block.text))
    tag = block.element.tag
    return [
        "any", f"words={size}", f"linked={linked}", f"tag={tag}", f"end={block.text[-1] in '.!?:…”\"'}",
        f"sign={block.text[0] in '©®™|»›•'}", f"tag+words={tag},{size}",
        f"place={block.place}", f"place+words={block.place},{size}", f"place+linked={block.place},{linked}",
        # Sites join and vary the words of a name (comments, commentlist), so its start counts.
        *{f"in={name[:NAME_START]}" for name in block.path if name not in ("html", "body")},
    ]


@dataclass
class BlockField:
    """``weights``: per feature, how much more it speaks for main text than against; ``steps``: for each
    pair of neighbouring labels."""

    weights: dict[str, float] = field(default_factory=dict)
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labelling of a page's blocks, by Viterbi decoding."""
        out_out, out_in, in_out, in_in = self.steps.ravel().tolist()
        other = main = 0.0
        back = []
        for i, block in enumerate(blocks):
            own = sum(self.weights.get(name, 0.0) for name in block_features(block))
            if i:
                back.append((main + in_out > other + out_out, main + in_in >= other + out_in))
                other, main = max(other + out_out, main + in_out), max(other + out_in, main + in_in)
            main += own
        out = [main > other] if blocks else []
        for came in reversed(back):
            out.append(came[out[-1]])
        return out[::-1]

    def main_text(self, html: str | None) -> str:
        blocks = leaf_blocks(html)
        return "\n".join(b.text for b, main in zip(blocks, self.labels(blocks)) if main)


def train_block_field(pages: list[tuple[str, str]], epochs: int = 5, rate: float = 0.2, penalty: float = 1e-4) -> BlockField:
    """Fit on (html, main text) pairs by gradient steps on each page's likelihood.

    A block counts as main text if it is the next line of the given text.
    """
    names: dict[str, int] = {}
    data = []
    for html, text in pages:
        lines, at, rows, labels = (text or "").split("\n"), 0, [], []
        for block in leaf_blocks(html):
            main = at < len(lines) and block.text == lines[at]
            at += main
            labels.append(int(main))
            rows.append(np.array([names.setdefault(name, len(names)) for name in block_features(block)]))
        if rows:
            data.append((rows, np.array(labels)))
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    seen, seen_steps = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(epochs):
        for rows, labels in data:
            own = np.array([weights[row].sum() for row in rows])
            belief, pairs = _marginals(own, steps)
            error = belief - labels
            for row, e in zip(rows, error):
                slope = e + penalty * weights[row]
                seen[row] += slope ** 2
                weights[row] -= rate * slope / np.sqrt(seen[row])
            slope = pairs - np.bincount(labels[:-1] * 2 + labels[1:], minlength=4).reshape(2, 2) + penalty * steps
            seen_steps += slope ** 2
            steps -= rate * slope / np.sqrt(seen_steps)
    return BlockField({name: float(weights[i]) for name, i in names.items()}, steps)


def _marginals(own: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of main text for each block, and expected counts of label pairs (forward-backward)."""
    n = len(own)
    local = np.exp(np.stack([-own / 2, own / 2], 1) - np.abs(own)[:, None] / 2)
    move = np.exp(steps - steps.max())
    forward, backward = np.empty((n, 2)), np.ones((n, 2))
    forward[0] = local[0] / local[0].sum()
    for i in range(1, n):
        forward[i] = forward[i - 1] @ move * local[i]
        forward[i] /= forward[i].sum()
    for i in range(n - 2, -1, -1):
        backward[i] = move @ (local[i + 1] * backward[i + 1])
        backward[i] /= backward[i].sum()
    belief = forward * backward
    belief /= belief.sum(1, keepdims=True)
    pairs = forward[:-1, :, None] * move * (local[1:] * backward[1:])[:, None, :]
    return belief[:, 1], (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def fit_main_text(labelled: DataFrame, pages: int = TRAINING_PAGES) -> BlockField:
    """Train on at most ``pages`` rows (html, text) of a table of labelled pages."""
    chosen = labelled.select("html", "text").orderBy(F.xxhash64("html"), "html").limit(pages).toPandas()
    return train_block_field(list(zip(chosen["html"], chosen["text"])))


def extract_main_text(pages: DataFrame, model: BlockField) -> DataFrame:
    """One row per row of ``pages``: page_id, url, text, n_chars.

    The blocks of the article, in page order, joined by line ends. Null and empty pages, and those
    without main text, have an empty text.
    """

    def extract(batches):
        import pyarrow as pa

        for batch in batches:
            texts = [model.main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return map_batches(pages, extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
