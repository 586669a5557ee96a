"""The main text of web pages, by a recurrent labeller of text blocks.

A bidirectional long short-term memory reads a page's blocks in both directions, each as
a vector of its tag path, its hashed words and its length, and so judges every block by
the whole page. It learns from a bounded sample of pages whose own markup tells articles
from the rest. The sample is also dressed up in other markup, so that pages with other
names for their parts are read as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklens.llm.page_blocks import Block, text_blocks
from weeklens.llm.words import hash_words
from weeklens.sources.tables import read_table

#: Pages that the labeller learns from.
SAMPLE_PAGES = 400
#: Words in tag paths of what surrounds an article.
AROUND = frozenset("""nav navbar navigation menu breadcrumb breadcrumbs footer banner masthead aside sidebar widget related
    recommended promo promotion sponsored sponsor ad ads adv advert advertisement cookie cookies consent notice alert popup modal
    newsletter subscribe signup login share sharing social form search button comment comments reply replies disqus respond
    discussion pagination pager toolbar copyright disclaimer""".split())
#: Paths that articles and their surroundings often have, for dressing up the sample.
ARTICLES = ("article", "main", "main article", "div content", "div article body", "div post content", "div entry content", "section story",
            "main div text", "div main", "article div body", "div page article section")
SURROUNDINGS = ("nav ul li", "div menu ul li", "header", "header div banner", "footer", "div footer", "aside", "div sidebar", "div ad", "div ad slot",
                "div advertisement", "div cookie notice", "div notice", "form", "form search", "section comments", "div comment",
                "div comments div comment", "ul comments li", "div related ul li", "div newsletter", "div social share", "div promo",
                "aside sidebar div widget", "div popup", "div alert", "article footer", "article aside", "main section comments", "div breadcrumbs")
_LEAVES = ("p", "p", "p", "h", "li", "blockquote", "div", "td", "pre")
_PATH, _WORDS, _HIDDEN = 64, 16, 24
_INPUT = _PATH + _WORDS + 3
_CHUNK = 64
#: Blocks read side by side, padding included, unless a single page has more.
_CELLS = 1 << 15
#: Words of a block that is taken for part of an article where no page marks its article.
_LONG_BLOCK = 20


def _name_vector(name: str) -> np.ndarray:
    name = "h" if len(name) == 2 and name[0] == "h" and name[1].isdigit() else name
    return np.random.default_rng(crc32(name.encode())).standard_normal(_PATH).astype(np.float32)


def block_vectors(blocks: list[Block], names: dict[str, np.ndarray]) -> np.ndarray:
    """A row per block: its tag path, its hashed words, its length and its share of links.
    ``names`` keeps the vectors of path words between calls."""
    out = np.zeros((len(blocks), _INPUT), np.float32)
    if not blocks:
        return out
    if len(names) > 50_000:
        names.clear()
    paths: dict[tuple[str, ...], np.ndarray] = {}
    for k, b in enumerate(blocks):
        v = paths.get(b.path)
        if v is None:
            v = np.zeros(_PATH, np.float32)
            for name in set(b.path):
                if name not in names:
                    names[name] = _name_vector(name)
                v += names[name]
            paths[b.path] = v
        out[k, :_PATH] = v
    w = hash_words([b.text for b in blocks], "letters")
    owner, count = w.text_of(), np.maximum(np.diff(w.first), 1)
    slot = (w.hashes % np.uint64(_WORDS)).astype(np.int64)
    out[:, _PATH:-3] = np.bincount(owner * _WORDS + slot, minlength=len(blocks) * _WORDS).reshape(-1, _WORDS) / count[:, None]
    size = np.array([len(b.text) for b in blocks])
    out[:, -3] = np.log1p(size) / 4
    out[:, -2] = np.array([b.linked for b in blocks]) / size
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Weights of the two readers, ``w[d]`` (input and state by four gates), and ``out``."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.w = [rng.standard_normal((_INPUT + _HIDDEN, 4 * _HIDDEN)).astype(np.float32) * 0.08 for _ in range(2)]
        self.out = rng.standard_normal(2 * _HIDDEN + 1).astype(np.float32) * 0.1

    def _read(self, x: np.ndarray, w: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each step; ``x``: steps x pages x input. Padding leaves the state as it is."""
        n = x.shape[1]
        h = c = np.zeros((n, _HIDDEN), np.float32)
        drive = x @ w[:_INPUT]
        out = np.zeros((len(x), n, _HIDDEN), np.float32)
        for t in range(len(x)):
            z = drive[t] + h @ w[_INPUT:]
            gates = _sigmoid(z[:, :3 * _HIDDEN])
            i, f, o = gates[:, :_HIDDEN], gates[:, _HIDDEN:2 * _HIDDEN], gates[:, 2 * _HIDDEN:]
            g = np.tanh(z[:, 3 * _HIDDEN:])
            new = f * c + i * g
            tanh = np.tanh(new)
            if trace is not None:
                trace.append((h, c, i, f, o, g, tanh))
            m = mask[t][:, None]
            c, h = np.where(m, new, c), np.where(m, o * tanh, h)
            out[t] = h
        return out

    def _unread(self, x: np.ndarray, w: np.ndarray, mask: np.ndarray, trace: list, grad: np.ndarray) -> np.ndarray:
        """The gradient of ``w``, given that of each state."""
        dz = np.zeros((*x.shape[:2], 4 * _HIDDEN), np.float32)
        dh = dc = np.zeros(grad.shape[1:], np.float32)
        for t in range(len(x) - 1, -1, -1):
            _, c, i, f, o, g, tanh = trace[t]
            m = mask[t][:, None]
            dh = dh + grad[t]
            step = np.where(m, dh * o * (1 - tanh ** 2) + dc, 0)
            d = dz[t]
            d[:, :_HIDDEN] = step * g * i * (1 - i)
            d[:, _HIDDEN:2 * _HIDDEN] = step * c * f * (1 - f)
            d[:, 2 * _HIDDEN:3 * _HIDDEN] = np.where(m, dh * tanh, 0) * o * (1 - o)
            d[:, 3 * _HIDDEN:] = step * i * (1 - g ** 2)
            dc, dh = np.where(m, step * f, dc), np.where(m, 0, dh) + d @ w[_INPUT:].T
        states = np.stack([s[0] for s in trace])
        both = np.concatenate([x, states], 2).reshape(-1, _INPUT + _HIDDEN)
        return both.T @ dz.reshape(-1, 4 * _HIDDEN)

    def chances(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """How likely each block belongs to the main text (steps x pages)."""
        there, back = self._read(x, self.w[0], mask), self._read(x[::-1], self.w[1], mask[::-1])[::-1]
        return _sigmoid(np.concatenate([there, back], 2) @ self.out[:-1] + self.out[-1])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """The mean cross-entropy and its gradients for both readers and ``out``."""
        traces: list[list] = [[], []]
        there = self._read(x, self.w[0], mask, traces[0])
        back = self._read(x[::-1], self.w[1], mask[::-1], traces[1])[::-1]
        states = np.concatenate([there, back], 2)
        p = _sigmoid(states @ self.out[:-1] + self.out[-1])
        loss = -np.log(np.where(y, p, 1 - p) + 1e-7)[mask].mean()
        error = (np.where(mask, p - y, 0) / mask.sum()).astype(np.float32)
        grad = error[:, :, None] * self.out[:-1]
        return float(loss), [
            self._unread(x, self.w[0], mask, traces[0], grad[:, :, :_HIDDEN]),
            self._unread(x[::-1], self.w[1], mask[::-1], traces[1], grad[::-1, :, _HIDDEN:]),
            np.append(np.tensordot(error, states, 2), error.sum()).astype(np.float32)]

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], steps: int = 700, batch: int = 32, rate: float = 0.01) -> BlockLabeller:
        """Learn from (block vectors, labels) of each page by gradient descent with momentum and scaling."""
        rng = np.random.default_rng(11)
        weights = [*self.w, self.out]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for k in range(1, steps + 1 if pages else 1):
            x, mask, y = padded([pages[i] for i in rng.integers(0, len(pages), batch)])
            for w, m, v, g in zip(weights, first, second, self.gradients(x, mask, y)[1], strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (1 - k / (steps + 1)) * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-8)
        return self

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Which blocks of each page are main text. Pages of like length are read together."""
        out = [np.zeros(len(p), bool) for p in pages]
        order = sorted((k for k, p in enumerate(pages) if len(p)), key=lambda k: len(pages[k]))
        while order:
            n = 1
            while n < min(len(order), _CHUNK) and (n + 1) * len(pages[order[n]]) <= _CELLS:
                n += 1
            some, order = order[:n], order[n:]
            x, mask, _ = padded([(pages[k], np.zeros(len(pages[k]), bool)) for k in some])
            p = self.chances(x, mask)
            for i, k in enumerate(some):
                out[k] = p[:len(pages[k]), i] > 0.5
        return out


def padded(pages: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vectors, mask, labels) of several pages, side by side."""
    n = max(len(x) for x, _ in pages)
    x, mask, y = np.zeros((n, len(pages), _INPUT), np.float32), np.zeros((n, len(pages)), bool), np.zeros((n, len(pages)), bool)
    for k, (v, label) in enumerate(pages):
        x[:len(v), k], mask[:len(v), k], y[:len(v), k] = v, True, label
    return x, mask, y


def _in_article(block: Block) -> bool:
    return ("article" in block.path or "main" in block.path) and AROUND.isdisjoint(block.path)


def _reads_like_an_article(block: Block) -> bool:
    return len(block.text.split()) >= _LONG_BLOCK and 5 * block.linked < len(block.text) and AROUND.isdisjoint(block.path)


def _dressed_up(blocks: list[Block], main: list[Block], rng: np.random.Generator) -> list[tuple[Block, bool]]:
    """The ``main`` blocks of a page in other markup, amid surroundings made of links and of its own sentences."""
    outer = ("html", "body", *(["div"] * rng.integers(0, 3)), *(["wrapper"] if rng.random() < 0.3 else []))
    home = (*outer, *ARTICLES[rng.integers(len(ARTICLES))].split())

    def around() -> list[tuple[Block, bool]]:
        path = SURROUNDINGS[rng.integers(len(SURROUNDINGS))].split()
        parts = []
        for _ in range(rng.integers(1, 7)):
            words = blocks[rng.integers(len(blocks))].text.split()
            first = rng.integers(len(words))
            text = " ".join(words[first:first + rng.integers(1, 60)])
            leaf = [_LEAVES[rng.integers(len(_LEAVES))]] if rng.random() < 0.5 else []
            base = home if rng.random() < 0.5 else outer
            parts.append((Block((*base, *path, *leaf), text, len(text) if rng.random() < 0.4 else 0), False))
        return parts

    out = [x for _ in range(rng.integers(0, 4)) for x in around()]
    for b in main:
        if rng.random() < 0.1:
            out += around()
        out.append((Block((*home, b.path[-1] if rng.random() < 0.6 else _LEAVES[rng.integers(len(_LEAVES))]), b.text, b.linked), True))
    return out + [x for _ in range(rng.integers(0, 4)) for x in around()]


def learn_blocks(pages: DataFrame, sample: int = SAMPLE_PAGES, variants: int = 4) -> BlockLabeller:
    """A labeller fitted on about ``sample`` pages, chosen by a hash of their html, as they
    are and in ``variants`` other dresses. The rest of the pages is not read.

    If no sampled page marks its article, long blocks with few links are dressed up instead,
    and the pages as they are teach nothing."""
    share = sample / max(pages.count(), 1)
    luck = F.pmod(F.xxhash64("html", F.lit("learn")), F.lit(1_000_003)) / 1_000_003
    chosen = pages.where("html is not null").where(luck < share).select("html").orderBy(F.xxhash64("html")).limit(2 * sample).toPandas()
    rng, names, examples = np.random.default_rng(17), {}, []
    sampled = [text_blocks(html) for html in chosen["html"]]
    marked = any(_in_article(b) for blocks in sampled for b in blocks)
    for blocks in sampled:
        main = [b for b in blocks if (_in_article if marked else _reads_like_an_article)(b)]
        if not main:
            continue
        as_is = [[(b, _in_article(b)) for b in blocks]] if marked else []
        for page in [*as_is, *(_dressed_up(blocks, main, rng) for _ in range(variants))]:
            x, y = block_vectors([b for b, _ in page], names), np.array([label for _, label in page])
            examples += [(x[k:k + _CHUNK], y[k:k + _CHUNK]) for k in range(0, len(y), _CHUNK)]
    return BlockLabeller().fit(examples)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """page_id, url and text of each row of ``pages``: the blocks of the article in page order,
    joined by line ends; white space within a block is one blank.

    The text is empty if the html is null or has no article. Repeated rows are read one by one."""
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names: dict[str, np.ndarray] = {}
        for s in series:
            out = []
            for at in range(0, len(s), 4 * _CHUNK):
                blocks = [text_blocks(h) for h in s.iloc[at:at + 4 * _CHUNK]]
                labels = shared.value.label([block_vectors(b, names) for b in blocks])
                out += ["\n".join(b.text for b, main in zip(bs, ls, strict=True) if main) for bs, ls in zip(blocks, labels, strict=True)]
            yield pd.Series(out, dtype=object)

    return pages.select("page_id", "url", F.pandas_udf(extract, "string")("html").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, learn_blocks(pages)).withColumn("n_chars", F.length("text").cast("long"))
