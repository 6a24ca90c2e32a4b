"""The main text of web pages by a recurrent labeller of their blocks.

A page is cut into its leaf blocks, the stretches of text between block-level
tags. Each block becomes a vector of hashed tag-path and word features, and a
bidirectional LSTM reads the page's blocks in order, so that every block is
judged in the context of the whole page. The blocks found to be content are
joined to the text.

The labeller is fitted on pages that mark their own parts: blocks in ``article``
or ``main`` are content, those in menus, footers, sidebars, adverts, forms and
comments are not. Copies of these pages with other names for the same parts, and
with further parts of that kind, teach it pages that are marked less clearly.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqboard.sources.tables import read_table

PATH_FEATURES, WORD_FEATURES, HIDDEN = 96, 32, 16
#: Pages used for fitting, at most.
TRAINING_PAGES = 300
STEPS, PAGES_PER_STEP = 250, 24
#: Blocks that are labelled together, at most, unless one page has more.
BLOCKS_TOGETHER = 1 << 15

BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main nav ol option p pre section select "
    "summary table tbody td textarea tfoot th thead title tr ul".split()
)
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags that end an open paragraph, list item or table cell of the same kind.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "option": ("option",)}

CONTENT_NAMES = ("article", "main")
CONTENT_CLASSES = ("content", "post", "entry-content", "article-body", "story", "main-text")
OTHER_TAGS = ("nav", "footer", "aside", "form", "head", "button", "select", "dialog")
OTHER_CLASSES = (
    "ad", "ads", "advert", "banner", "sidebar", "menu", "breadcrumb", "comment", "comments", "reply", "cookie", "notice",
    "alert", "popup", "newsletter", "subscribe", "share", "social", "related", "promo", "sponsored", "footer", "copyright",
    "site-header", "toolbar", "login", "search",
)

#: Quotes count only after an equals sign. A tag that is still open when the page ends reaches to its end.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)", re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass
class Block:
    """A leaf's text, with its white space made single, and the names above it, each once, innermost last."""

    text: str
    path: tuple[str, ...]
    linked: float  # share of the text inside links


def blocks_of(page: str) -> list[Block]:
    """Leaf blocks in page order, without scripts, styles and comments of the markup."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []  # open elements with their paths
    opened: Counter[str] = Counter()
    held: list[str] = []
    links = [0, 0]  # open links, characters within links

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            found.append(Block(text, stack[-1][1] if stack else (), min(1.0, links[1] / len(text))))
        held.clear()
        links[1] = 0

    def add(text: str) -> None:
        held.append(text)
        if links[0]:
            links[1] += len(text)

    at = 0
    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "a":
            links[0] = 0 if token[2] else 1
        if name not in BLOCK_TAGS:
            continue
        if name == "br":
            held.append(" ")
            continue
        flush()
        if token[2]:
            while opened[name]:
                closed = stack.pop()[0]
                opened[closed] -= 1
                if closed == name:
                    break
            continue
        if stack and (stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(name, ())):
            opened[stack.pop()[0]] -= 1
        if name not in EMPTY_TAGS:
            values = " ".join("".join(groups) for groups in _NAMES.findall(token[4])).lower().split()
            names = dict.fromkeys((name, *("." + value for value in values)))
            above = stack[-1][1] if stack else ()
            stack.append((name, (*(other for other in above if other not in names), *names)))
            opened[name] += 1
    add(page[at:])
    flush()
    return found


def own_label(path: tuple[str, ...]) -> int | None:
    """1 for content, 0 for other parts, by the innermost name that tells; None if none does."""
    for name in reversed(path):
        if name in OTHER_TAGS or name[:1] == "." and name[1:] in OTHER_CLASSES:
            return 0
        if name in CONTENT_NAMES or name[:1] == "." and name[1:] in CONTENT_CLASSES:
            return 1
    return None


def _hashed(names: list[str], size: int) -> np.ndarray:
    vector = np.zeros(size, np.float32)
    for name in names:
        code = zlib.crc32(name.encode("utf-8", "replace"))
        vector[code % size] += 1 if code >> 16 & 1 else -1
    return vector


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: tag path, words, and its length, links and last character."""
    rows = np.zeros((len(blocks), PATH_FEATURES + WORD_FEATURES + 4), np.float32)
    paths: dict[tuple[str, ...], np.ndarray] = {}
    for row, block in zip(rows, blocks, strict=True):
        if block.path not in paths:
            paths[block.path] = _hashed(list(dict.fromkeys(block.path)), PATH_FEATURES)
        words = block.text.lower().split()
        row[:PATH_FEATURES] = paths[block.path]
        signed = _hashed(words, WORD_FEATURES)
        row[PATH_FEATURES:-4] = signed / max(1.0, float(np.linalg.norm(signed)))
        row[-4:] = np.log1p(len(words)) / 4, block.linked, block.text[-1] in ".!?", 1
    return rows


def _lstm(inputs: np.ndarray, wx: np.ndarray, wh: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States of one direction over ``inputs`` (time, page, feature), and what the way back needs."""
    pages, size = inputs.shape[1], wh.shape[0]
    h, c = np.zeros((pages, size), np.float32), np.zeros((pages, size), np.float32)
    states, kept = np.zeros((len(inputs), pages, size), np.float32), []
    driven = inputs @ wx
    for t in range(len(inputs)):
        gates = driven[t] + h @ wh
        i, f, o = (1 / (1 + np.exp(-np.clip(gates[:, n * size : (n + 1) * size], -30, 30))) for n in range(3))
        g = np.tanh(gates[:, 3 * size :])
        before, held = c, h
        c = f * c + i * g
        h = o * np.tanh(c)
        states[t] = h
        kept.append((i, f, o, g, before, c, held))
    return states, kept


def _lstm_back(inputs: np.ndarray, wh: np.ndarray, kept: list[tuple], slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of both weight matrices from the slopes of the states."""
    by_gates = np.zeros((*slopes.shape[:2], 4 * wh.shape[0]), np.float32)
    dh, dc, dwh = np.zeros(slopes.shape[1:], np.float32), np.zeros(slopes.shape[1:], np.float32), np.zeros_like(wh)
    for t in range(len(slopes) - 1, -1, -1):
        i, f, o, g, before, c, held = kept[t]
        dh = dh + slopes[t]
        bent = np.tanh(c)
        dc = dc + dh * o * (1 - bent**2)
        by_gates[t] = np.concatenate(
            [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)], axis=1
        )
        dwh += held.T @ by_gates[t]
        dh, dc = by_gates[t] @ wh.T, dc * f
    return np.tensordot(inputs, by_gates, ((0, 1), (0, 1))), dwh


def _reversed(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each page's steps backwards, its padding left at the end."""
    t = np.arange(len(values))[:, None]
    return values[np.where(t < lengths, lengths - 1 - t, t), np.arange(values.shape[1])]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(page) for page in pages])
    inputs = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), np.float32)
    for i, page in enumerate(pages):
        inputs[: len(page), i] = page
    return inputs, lengths


def _logits(model: list[np.ndarray], inputs: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, tuple]:
    forward, kept_forward = _lstm(inputs, model[0], model[1])
    turned = _reversed(inputs, lengths)
    backward, kept_backward = _lstm(turned, model[2], model[3])
    states = np.concatenate([forward, _reversed(backward, lengths)], axis=2)
    return states @ model[4], (states, turned, kept_forward, kept_backward)


def content_blocks(model: list[np.ndarray], pages: list[list[Block]]) -> list[np.ndarray]:
    """For each page, which of its blocks are content. Pages of like length are read together."""
    found = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
    while order:
        # All are padded to the longest, so long pages are read in smaller groups.
        part = order[-max(1, min(64, BLOCKS_TOGETHER // len(pages[order[-1]]))) :]
        del order[-len(part) :]
        inputs, lengths = _padded([block_vectors(pages[i]) for i in part])
        logits, _ = _logits(model, inputs, lengths)
        for column, i in enumerate(part):
            found[i] = logits[: lengths[column], column] > 0
    return found


def _varied(blocks: list[Block], random: np.random.Generator) -> list[Block]:
    """The page with further parts that are no content and, half the time, its content under another name."""
    name = "." + str(random.choice(CONTENT_CLASSES))
    names = CONTENT_NAMES if random.random() < 0.5 else ()
    renamed = [
        Block(b.text, tuple(p for n in b.path for p in (("div", name) if n in names else (n,))), b.linked)
        for b in blocks
    ]
    words = " ".join(b.text for b in blocks).split()
    for _ in range(random.integers(1, 5)):
        other, at = str(random.choice(OTHER_CLASSES)), int(random.integers(0, len(renamed) + 1))
        around = renamed[at - 1].path if at and random.random() < 0.5 else ("html", "body")
        for _ in range(random.integers(1, 4)):
            start = int(random.integers(0, len(words)))
            text = " ".join(words[start : start + int(random.integers(1, 40))])
            renamed.insert(at, Block(text, (*around, str(random.choice(["div", "section", "ul"])), "." + other, "p"), 0.0))
    return renamed


def fit_labeller(pages: list[str | None], steps: int = STEPS, seed: int = 5) -> list[np.ndarray]:
    """Weights of both directions and of the output, fitted to the labels that pages give themselves."""
    random = np.random.default_rng(seed)
    size = PATH_FEATURES + WORD_FEATURES + 4
    shapes = [(size, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN,)]
    model = [(random.standard_normal(shape) * 0.15).astype(np.float32) for shape in shapes]
    marked = [blocks for page in pages if page and (blocks := blocks_of(page))]
    marked = [blocks for blocks in marked if any(own_label(b.path) == 1 for b in blocks)]
    if not marked:
        marked = [blocks_of("<nav>Home</nav><article><p>A text without an example to learn from.</p></article><footer>End</footer>")]
    examples = []
    for blocks in [*marked, *(_varied(blocks, random) for blocks in marked)]:
        labels = [own_label(b.path) for b in blocks]
        examples.append((block_vectors(blocks), np.array([-1 if x is None else x for x in labels])))
    mean, spread = [np.zeros_like(w) for w in model], [np.zeros_like(w) for w in model]
    for step in range(1, steps + 1):
        picked = random.choice(len(examples), min(PAGES_PER_STEP, len(examples)), replace=False)
        inputs, lengths = _padded([examples[i][0] for i in picked])
        target = np.full(inputs.shape[:2], -1)
        for column, i in enumerate(picked):
            target[: lengths[column], column] = examples[i][1]
        inputs[..., :PATH_FEATURES] *= random.random((*inputs.shape[:2], PATH_FEATURES)) > 0.1
        logits, (states, turned, kept_forward, kept_backward) = _logits(model, inputs, lengths)
        slope = np.where(target < 0, 0, 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - target) / max(1, (target >= 0).sum())
        by_state = slope[..., None].astype(np.float32) * model[4]
        gradients = [
            *_lstm_back(inputs, model[1], kept_forward, by_state[..., :HIDDEN]),
            *_lstm_back(turned, model[3], kept_backward, _reversed(by_state[..., HIDDEN:], lengths)),
            np.tensordot(slope, states, ((0, 1), (0, 1))).astype(np.float32),
        ]
        for w, g, m, v in zip(model, gradients, mean, spread, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g**2 - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return model


def main_texts(pages: DataFrame, model: list[np.ndarray]) -> DataFrame:
    """``page_id, url, text`` for every row; a null or empty page has an empty text. Other columns are ignored."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                blocks = [blocks_of(page or "") for page in part.column("html").to_pylist()]
                texts = [
                    " ".join(b.text for b, kept in zip(page, content, strict=True) if kept)
                    for page, content in zip(blocks, content_blocks(shared.value, blocks), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
                )

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").mapInArrow(
        extract, "page_id bigint, url string, text string"
    )


def page_texts(spark: SparkSession, tables_dir: str, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """``page_id, url, text, n_chars`` of ``pages``, by a labeller fitted on a few of them."""
    pages = read_table(spark, tables_dir, "pages")
    picked = pages.where("page_id is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(training_pages)
    sample = pages.select("page_id", "html").join(F.broadcast(picked), "page_id", "left_semi").toLocalIterator()
    return main_texts(pages, fit_labeller([row.html for row in sample])).withColumn("n_chars", F.length("text").cast("bigint"))
