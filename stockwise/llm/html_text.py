"""Extracting the main text of web pages.

Method: a recurrent block labeller. A page is read as the sequence of its
text blocks; each block is a vector of its hashed tag path (element names and
class words), its hashed words and a few proportions. A bidirectional LSTM in
numpy passes over the whole sequence both ways, so every block is labelled as
article or not in the light of the whole page.

The labeller learns from made-up pages whose layout is known; it is trained
in seconds where the job starts and sent to the workers.

Results for odd input: a NULL or empty page, or one without text, has an
empty text; damaged markup is read as far as it goes; very long pages are read
whole; equal pages get equal texts; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.html_blocks import Block, blocks, made_up_page
from stockwise.llm.tokens import slices

PATH_SIZE, WORD_SIZE, SHARES = 256, 256, 5
INPUT = PATH_SIZE + WORD_SIZE + SHARES
HIDDEN = 16
TRAINING_PAGES = 3_000
EPOCHS = 6
#: Bytes of pages labelled at a time; very short blocks take far more memory as vectors.
_SLICE = 1_000_000

_WORD = re.compile(r"\w+|©")


def _hashes(names: str) -> Iterator[int]:
    """A hash of each of the names, which are parted by blanks."""
    return map(crc32, names.encode("utf-8", "surrogatepass").split())


def _vectors(found: list[Block]) -> np.ndarray:
    """A row for each of the blocks, of one page or many."""
    names, words = array("I"), array("I")
    ends = []
    for block in found:
        names.extend(_hashes(" ".join(set(block.path))))
        words.extend(_hashes(" ".join(set(_WORD.findall(block.text.lower())))))
        ends.append((len(names), len(words)))
    n_names, n_words = np.diff(np.array(ends, np.int64).reshape(-1, 2), axis=0, prepend=0).T

    out = np.zeros((len(found), INPUT), np.float32)
    cells, starts = out.reshape(-1), np.arange(len(found)) * INPUT
    cells[np.repeat(starts, n_names) + np.array(names) % PATH_SIZE] = 1
    # Each word has two buckets, since few words share both with a telling one.
    starts = np.repeat(starts + PATH_SIZE, n_words)
    for hashed in (np.array(words), np.fromiter(map(crc32, repeat(b"+"), words), np.uint32)):
        np.add.at(cells, starts + hashed % WORD_SIZE, np.float32(1))
    # Dividing by a root lets a few telling words count in a long block, wherever they stand.
    counts = out[:, PATH_SIZE : PATH_SIZE + WORD_SIZE]
    np.divide(counts, np.sqrt(n_words + 3)[:, None], out=counts, casting="same_kind")

    size = np.array([len(b.text) for b in found], np.int64)
    stops = np.array([sum(map(b.text.count, ".,;:!?")) for b in found], np.int64)
    linked = [b.linked for b in found]
    out[:, -SHARES:] = np.column_stack([np.log1p(size) / 6, linked, np.minimum(1, 20 * stops / size), size < 25, np.ones(len(found))])
    return out


def _gates(values: np.ndarray) -> list[np.ndarray]:
    """Views of the four gates. np.split would take much of the time of a step, and a page has a step for each block."""
    return [values[:, at : at + HIDDEN] for at in range(0, 4 * HIDDEN, HIDDEN)]


class Labeller:
    """A bidirectional LSTM over the blocks of many pages side by side."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        scale = lambda *shape: (draw.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = []
        for _ in range(2):
            self.weights += [scale(INPUT, 4 * HIDDEN), scale(HIDDEN, 4 * HIDDEN)]
        self.weights.append(scale(2 * HIDDEN + 1))
        for k in (0, 2):
            self.weights[k][-1, HIDDEN : 2 * HIDDEN] = 1  # remember by default

    @staticmethod
    def _order(lengths: np.ndarray, back: bool) -> list[np.ndarray]:
        """Row numbers of the blocks read at each step; longest pages first."""
        ends = np.cumsum(lengths)
        by_length = np.argsort(-lengths, kind="stable")
        steps = []
        for t in range(int(lengths.max(initial=0))):
            on = by_length[: np.searchsorted(-lengths[by_length], -t, "left")]
            steps.append(ends[on] - 1 - t if back else ends[on] - lengths[on] + t)
        return steps

    def _run(self, x: np.ndarray, steps: list[np.ndarray], k: int, trace: list | None = None) -> np.ndarray:
        drive, recur = x @ self.weights[k], self.weights[k + 1]
        out = np.zeros((len(x), HIDDEN), np.float32)
        h = c = np.zeros((len(steps[0]) if steps else 0, HIDDEN), np.float32)
        for rows in steps:
            h, c = h[: len(rows)], c[: len(rows)]
            gates = drive[rows] + h @ recur
            gates[:, : 3 * HIDDEN] = 1 / (1 + np.exp(-gates[:, : 3 * HIDDEN]))
            gates[:, 3 * HIDDEN :] = np.tanh(gates[:, 3 * HIDDEN :])
            i, f, o, g = _gates(gates)
            new = f * c + i * g
            flat = np.tanh(new)
            if trace is not None:
                trace.append((rows, h, c, gates, flat))
            c = new
            h = o * flat
            out[rows] = h
        return out

    def chances(self, x: np.ndarray, lengths: np.ndarray, traces: tuple = (None, None)) -> np.ndarray:
        """The chance of each block to belong to its page's article."""
        states = [self._run(x, self._order(lengths, k == 1), 2 * k, traces[k]) for k in range(2)]
        self._states = np.column_stack([*states, np.ones(len(x), np.float32)])
        return 1 / (1 + np.exp(-np.clip(self._states @ self.weights[4], -30, 30)))

    def gradients(self, x: np.ndarray, lengths: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log loss, back through both passes."""
        traces = ([], [])
        miss = (self.chances(x, lengths, traces) - truth).astype(np.float32) / len(x)
        slopes = []
        for k in range(2):
            into = np.outer(miss, self.weights[4][k * HIDDEN : (k + 1) * HIDDEN])
            recur = self.weights[2 * k + 1]
            d_drive, d_recur = np.zeros((len(x), 4 * HIDDEN), np.float32), np.zeros_like(recur)
            dh = dc = np.zeros((0, HIDDEN), np.float32)
            for rows, h, c, gates, flat in reversed(traces[k]):
                if len(rows) > len(dh):  # shorter pages end here
                    more = np.zeros((len(rows) - len(dh), HIDDEN), np.float32)
                    dh, dc = np.concatenate([dh, more]), np.concatenate([dc, more])
                dh = dh + into[rows]
                i, f, o, g = _gates(gates)
                dc = dc + dh * o * (1 - flat**2)
                d = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * flat * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                d_drive[rows] = d
                d_recur += h.T @ d
                dh, dc = d @ recur.T, dc * f
            slopes += [x.T @ d_drive, d_recur]
        return [*slopes, self._states.T @ miss]


@lru_cache(maxsize=1)
def train(pages: int = TRAINING_PAGES, epochs: int = EPOCHS, seed: int = 1) -> Labeller:
    """Learn from ``pages`` made-up pages, once per process."""
    random, model = Random(seed), Labeller(seed)
    data = []
    for _ in range(pages):
        html, truth = made_up_page(random)
        data.append((_vectors(blocks(html)), np.array(truth, np.float32)))
    mean = [np.zeros_like(w) for w in model.weights]
    square = [np.zeros_like(w) for w in model.weights]
    step, total = 0, epochs * -(-pages // 32)
    for _ in range(epochs):
        random.shuffle(data)
        for at in range(0, pages, 32):
            part = data[at : at + 32]
            x, truth = (np.concatenate(z) for z in zip(*part))
            step += 1
            rate = 0.015 * (1 - step / total) + 1e-4  # large steps first, small ones last
            slopes = model.gradients(x, np.array([len(p[1]) for p in part]), truth)
            for w, m, s, slope in zip(model.weights, mean, square, slopes):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope**2 - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def extract_text(pages: DataFrame, model: Labeller | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` (the article's blocks, parted by empty
    lines) and ``n_chars`` of every row of ``pages``."""
    model = model or train()

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "html", _SLICE)):
            found = [blocks(h) for h in batch.column("html").to_pylist()]
            x = _vectors([block for page in found for block in page])
            keep = iter((model.chances(x, np.array([len(p) for p in found])) > 0.5).tolist())
            texts = ["\n\n".join([b.text for b in page if next(keep)]) for page in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(label, "page_id long, url string, text string, n_chars long")
