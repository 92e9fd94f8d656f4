"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of leaf blocks. Each is main text or not, judged by the elements around it, by its
wording and by its neighbours. The weights are learned from labelled pages by gradient ascent
on their likelihood; the best labelling of a page is found by the Viterbi algorithm.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.llm.page_blocks import Block, example_page, labelled_by_markup, leaf_blocks
from castellan.llm.tables import read_table

# Blocks of a page that training looks at; whole pages are labelled afterwards.
_WINDOW = 48


class Model(NamedTuple):
    """Log-weights in favour of main text: per feature, and for (label before, label)."""

    weights: dict[str, float]
    steps: np.ndarray


def wording(block: Block) -> list[str]:
    """Features of the text itself; none depends on its language."""
    n = len(block.text)
    return ["any", f"length {n.bit_length()}", f"links {min(3, 4 * block.linked // n)}",
            f"commas {min(3, block.text.count(','))}",
            "sentence" if block.text[-1] in ".!?…。！？\"”»" else "no sentence",
            "rights" if "©" in block.text else "no rights"]


def train(pages: list[tuple[list[Block], list[bool]]], rounds: int = 300, decay: float = 1e-5) -> Model:
    """Fit the field to labelled pages by full gradients with Adam steps."""
    names, rows, columns = {}, [], []
    length = np.array([min(_WINDOW, len(blocks)) for blocks, _ in pages])
    # All arrays have the place in the page first and the page second.
    there = np.arange(_WINDOW)[:, None] < length
    labels = np.zeros(there.shape, dtype=np.int64)
    for p, (blocks, own) in enumerate(pages):
        labels[:length[p], p] = own[:_WINDOW]
        for t, block in enumerate(blocks[:_WINDOW]):
            for name in (*block.around, *wording(block)):
                rows.append(t * len(pages) + p)
                columns.append(names.setdefault(name, len(names)))
    rows, columns = np.array(rows), np.array(columns)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (labels[:-1][there[1:]], labels[1:][there[1:]]), 1)
    theta = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        unary = np.zeros((2, *there.shape))
        unary[1] = np.bincount(rows, theta[columns], labels.size).reshape(labels.shape)
        steps = theta[-4:].reshape(2, 2, 1)
        ahead, back = unary.copy(), np.zeros_like(unary)
        for t in range(1, _WINDOW):
            ahead[:, t] += np.logaddexp(ahead[0, t - 1] + steps[0], ahead[1, t - 1] + steps[1])
        for t in range(_WINDOW - 2, -1, -1):
            onward = unary[:, t + 1] + back[:, t + 1]
            back[:, t] = there[t + 1] * np.logaddexp(onward[0] + steps[:, 0], onward[1] + steps[:, 1])
        total = np.logaddexp(*(ahead + back))
        miss = there * (labels - np.exp(ahead[1] + back[1] - total))
        both = [[(there[1:] * np.exp(ahead[i, :-1] + theta[2 * i + j - 4] + unary[j, 1:] + back[j, 1:] - total[1:])).sum()
                 for j in (0, 1)] for i in (0, 1)]
        slope = np.append(np.bincount(columns, miss.ravel()[rows], len(names)), pairs - both)
        slope = slope / max(1, there.sum()) - decay * theta
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        theta += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Model({name: float(theta[i]) for name, i in names.items()}, theta[-4:].reshape(2, 2))


class Labeller:
    """Viterbi labelling of pages; remembers the weight of surroundings that it has seen."""

    def __init__(self, model: Model):
        self.weights, self.steps = model.weights, model.steps.tolist()
        self.seen = {}

    def _weight(self, block: Block) -> float:
        if block.around not in self.seen:
            if len(self.seen) >= 1 << 14:
                self.seen.clear()
            self.seen[block.around] = sum(self.weights.get(name, 0.0) for name in sorted(block.around))
        return self.seen[block.around] + sum(self.weights.get(name, 0.0) for name in wording(block))

    def main_blocks(self, blocks: list[Block]) -> list[Block]:
        if not blocks:
            return []
        (stay, enter), (leave, go_on) = self.steps
        other, main, origins = 0.0, self._weight(blocks[0]), []
        for block in blocks[1:]:
            from_main = main + leave > other + stay, main + go_on > other + enter
            other, main = (max(other + stay, main + leave),
                           max(other + enter, main + go_on) + self._weight(block))
            origins.append(from_main)
        label, kept = main > other, []
        for block, origin in zip(reversed(blocks), [*reversed(origins), None]):
            if label:
                kept.append(block)
            label = origin and origin[label]
        return kept[::-1]


def learn_from(pages: DataFrame, sample: int = 200, examples: int = 1000, longest: int = 1 << 18) -> Model:
    """A model from pages that mark their one article, and from made-up pages of many layouts.

    At most ``sample`` pages of up to ``longest`` bytes are read for it, chosen by a hash of page_id and url.
    The examples are the same in every run.
    """
    share = min(1.0, 2 * sample / max(1, pages.count()))
    chosen = (pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 30)) < int(share * (1 << 30)))
              .where(F.octet_length("html") <= longest).select("html").limit(sample).collect())
    rng = random.Random(20240517)
    labelled = [labelled_by_markup(row["html"]) for row in chosen]
    return train([page for page in labelled if page] + [example_page(rng) for _ in range(examples)])


def extract_text(pages: DataFrame, model: Model) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page, its blocks joined by line ends.

    A page without main text, or without html, has an empty text. Rows may repeat or lack a page_id.
    Only page_id, url and html are read. Every row is read by itself, whole, and nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(model)
        for batch in batches:
            texts = ["\n".join(block.text for block in labeller.main_blocks(leaf_blocks(page.as_py())))
                     for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.select("page_id", "url", "html")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of all pages of a folder."""
    pages = read_table(spark, folder, "pages")
    return extract_text(pages, learn_from(pages))
