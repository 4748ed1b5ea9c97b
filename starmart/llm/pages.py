"""Main text of web pages by a recurrent block labeller.

A page is a sequence of leaf blocks: runs of text between block-level tags. Each
block becomes a vector of its tag path and its hashed words. A bidirectional
LSTM reads the sequence both ways, so every block is judged knowing the whole
page. It learns from pages whose markup declares its article; there, names in
the path are withheld at random, so that words and surroundings count too.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pages that the labeller learns from, on average.
SAMPLE = 400
SLOTS = 32  # inputs that path names share by hash, and as many for words
INPUTS = 2 * SLOTS + 4
HIDDEN = 16
# Blocks of the pages that are read side by side, padding included.
PADDED = 50_000

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN_TEXT = ("script", "style", "noscript", "template", "textarea", "svg", "head")
# Without an end tag, these run to the end of the page.
RAW_TEXT = frozenset("script style textarea".split())
# Names in a path that declare the article, and names that declare everything around it.
ARTICLE = frozenset("article main".split())
AROUND = frozenset(
    "nav header footer aside form button select menu dialog iframe ad ads advert banner breadcrumb comment comments "
    "consent cookie cookies newsletter notice popup promo related share sidebar social sponsored subscribe widget".split()
)

_TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)|[!?/][^<>]*+)>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
# What can stand in a head: white space, comments, whole elements, and tags without content.
_IN_HEAD = re.compile(
    r"""\s+|<!--.*?(?:-->|\Z)|<(?:base|basefont|bgsound|link|meta)(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*>"""
    r"""|<(title|script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<(noscript|template)(?=[\s/>]).*?</\2\s*>""",
    re.IGNORECASE | re.DOTALL,
)


@dataclass(eq=False, frozen=True)
class Path:
    """Names of one open element, linked to those above it, so that deep pages share them."""

    names: tuple[str, ...] = ()
    above: Path | None = None
    depth: int = 0
    article: bool = False
    around: bool = False
    slots: int = 0

    def within(self, names: tuple[str, ...]) -> Path:
        """The path of an element with these names inside this one."""
        return Path(
            names,
            self,
            self.depth + len(names),
            self.article or not ARTICLE.isdisjoint(names),
            self.around or not AROUND.isdisjoint(names),
            self.slots | _path_slots(names),
        )


@dataclass
class Block:
    """Text of one leaf block, its path, and its characters inside links."""

    text: str
    path: Path
    linked: int


def _skipped(html: str, at: int, name: str, endless: set[str]) -> int:
    """Where the element ``name`` opened before ``at`` ends.

    A head without an end tag ends before the first text or tag that cannot stand in
    one. Other elements that never close hide nothing, unless they hold raw text.
    ``endless`` collects the names that have no further end tag.
    """
    end = None if name in endless else re.compile(f"</{name}\\s*>", re.IGNORECASE).search(html, at)
    if end:
        return end.end()
    endless.add(name)
    if name == "head":
        while part := _IN_HEAD.match(html, at):
            at = part.end()
        return at
    return len(html) if name in RAW_TEXT else at


def leaf_blocks(html: str | None) -> list[Block]:
    """Blocks with text, in page order; character references decoded, white space turned into one space."""
    html = html or ""
    blocks: list[Block] = []
    stack: list[tuple[str, Path]] = []
    opened: Counter[str] = Counter()
    endless: set[str] = set()
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, stack[-1][1] if stack else TOP, min(linked, len(text))))
        parts.clear()
        linked = 0

    while at < len(html):
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4)
            at = len(html) if end < 0 else end + 3
            continue
        tag = _TAG.match(html, at) if html[at] == "<" else None
        if tag is None:
            end = html.find("<", at + 1)
            end = len(html) if end < 0 else end
            parts.append(html[at:end])
            linked += (end - at) * in_link
            at = end
            continue
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "a":
            in_link = not tag[1]
        if name in INLINE or not name:
            if name == "br":
                parts.append(" ")
            continue
        close_block()
        if tag[1]:
            while opened[name]:
                closed = stack.pop()[0]
                opened[closed] -= 1
                if closed == name:
                    break
        elif name in HIDDEN_TEXT:
            at = _skipped(html, at, name, endless)
        elif name not in VOID and not tag[3].endswith("/"):
            # An open paragraph ends where the next block begins, a list item where the next one does.
            if stack and stack[-1][0] in ({"p", name} if name in ("li", "dt", "dd", "tr", "td", "th", "option") else {"p"}):
                opened[stack.pop()[0]] -= 1
            own = [w for value in _NAMES.findall(tag[3]) for w in _WORD.findall(value.lower())]
            stack.append((name, (stack[-1][1] if stack else TOP).within((name, *own))))
            opened[name] += 1
    close_block()
    return blocks


def declared(path: Path) -> bool:
    """Whether the markup says that a block belongs to the article."""
    return path.article and not path.around


def _path_slots(names: tuple[str, ...]) -> int:
    """Slots of the names as bits."""
    slots = 0
    for name in names:
        slots |= 1 << crc32(name.encode("utf-8", "surrogatepass")) % SLOTS
    return slots


TOP = Path()


def _paths(blocks: list[Block]) -> list[Path]:
    """Every path of a page's blocks, each after those above it."""
    found: dict[Path, None] = {}
    for block in blocks:
        path, chain = block.path, []
        while path is not None and path not in found:
            chain.append(path)
            path = path.above
        found.update(dict.fromkeys(reversed(chain)))
    return list(found)


def _path_vectors(blocks: list[Block], withheld: frozenset[str] = frozenset()) -> np.ndarray:
    slots = np.array([block.path.slots for block in blocks], np.int64)
    if withheld:
        left: dict[Path | None, int] = {None: 0}
        for path in _paths(blocks):
            left[path] = left[path.above] | _path_slots(tuple(name for name in path.names if name not in withheld))
        slots = np.array([left[block.path] for block in blocks], np.int64)
    return (slots[:, None] >> np.arange(SLOTS) & 1).astype(np.float32)


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One input vector per block: names of its path, share of each word slot, and its measures."""
    words = [block.text.encode("utf-8", "surrogatepass").lower().split() for block in blocks]
    n, size = np.array([len(w) for w in words]), np.array([len(block.text) for block in blocks])
    slots = np.fromiter((crc32(word) for line in words for word in line), np.int64, n.sum()) % SLOTS
    cells = np.bincount(np.repeat(np.arange(len(blocks)), n) * SLOTS + slots, minlength=len(blocks) * SLOTS)
    linked, depth = np.array([block.linked for block in blocks]), np.array([block.path.depth for block in blocks])
    measures = np.stack([np.log1p(size) / 8, linked / size, np.log1p(n) / 6, depth / 10], axis=1)
    shares = cells.reshape(-1, SLOTS) / np.maximum(n, 1)[:, None]
    return np.concatenate([_path_vectors(blocks), shares, measures], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, mask: np.ndarray, w: np.ndarray, b: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (step, page, unit) of one direction; a masked step leaves the state as it is."""
    steps, pages, _ = x.shape
    h = c = np.zeros((pages, HIDDEN), x.dtype)
    out = np.empty((steps, pages, HIDDEN), x.dtype)
    for t in range(steps):
        seen = np.concatenate([x[t], h], axis=1)
        gates = seen @ w + b
        i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN :])
        m, before = mask[t][:, None], c
        c = np.where(m, f * c + i * g, c)
        squashed = np.tanh(c)
        h = np.where(m, o * squashed, h)
        out[t] = h
        if trace is not None:
            trace.append((seen, i, f, o, g, m, before, squashed))
    return out


def _back(slopes: np.ndarray, trace: list, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction's weights, from the slopes of its hidden states."""
    dw, db = np.zeros_like(w), np.zeros(4 * HIDDEN, w.dtype)
    dh = dc = np.zeros(slopes.shape[1:], w.dtype)
    for t in reversed(range(len(trace))):
        seen, i, f, o, g, m, before, squashed = trace[t]
        dh = dh + slopes[t]
        inner = dc + dh * o * (1 - squashed**2)
        gates = m * np.concatenate(
            [inner * g * i * (1 - i), inner * before * f * (1 - f), dh * squashed * o * (1 - o), inner * i * (1 - g**2)], axis=1
        )
        dw += seen.T @ gates
        db += gates.sum(0)
        dh = np.where(m, (gates @ w.T)[:, -HIDDEN:], dh)
        dc = np.where(m, inner * f, dc)
    return dw, db


@dataclass(frozen=True)
class Labeller:
    """Weights of the forward and backward reader and of the output."""

    weights: tuple[np.ndarray, ...]

    def logits(self, x: np.ndarray, mask: np.ndarray, traces: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Per step and page: above 0 where a block is main text; and the states it follows from."""
        wf, bf, wb, bb, wo, bo = self.weights
        forward, backward = traces or (None, None)
        states = np.concatenate(
            [_run(x, mask, wf, bf, forward), _run(x[::-1], mask[::-1], wb, bb, backward)[::-1]], axis=2
        )
        return states @ wo + bo[0], states

    def main_text(self, pages: list[str | None]) -> list[str]:
        """Main text of each page: its blocks joined by an empty line.

        Without weights, all blocks that the markup does not place around an article are main text.
        """
        parsed = [leaf_blocks(html) for html in pages]
        out = [""] * len(pages)
        order = sorted((i for i, blocks in enumerate(parsed) if blocks), key=lambda i: len(parsed[i]))
        if not self.weights:
            for i in order:
                out[i] = "\n\n".join(block.text for block in parsed[i] if not block.path.around)
            return out
        while order:
            # Pages alike in length go together, so little is padded; long ones go alone.
            longest = len(parsed[order[-1]])
            size = max(1, min(128, PADDED // longest))
            order, group = order[:-size], order[-size:]
            x, mask = _stacked([block_vectors(parsed[i]) for i in group])
            chosen = self.logits(x, mask)[0] > 0
            for k, i in enumerate(group):
                out[i] = "\n\n".join(block.text for block, main in zip(parsed[i], chosen[:, k]) if main)
        return out


def _stacked(vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, and a mask of the steps they have."""
    steps = max(map(len, vectors))
    x, mask = np.zeros((steps, len(vectors), INPUTS), np.float32), np.zeros((steps, len(vectors)), bool)
    for k, v in enumerate(vectors):
        x[: len(v), k], mask[: len(v), k] = v, True
    return x, mask


def fit_labeller(pages: list[str | None], *, epochs: int = 12, rate: float = 0.01, seed: int = 0) -> Labeller:
    """A labeller trained on the pages whose markup declares an article; without any, one without weights."""
    rng = np.random.default_rng(seed)
    parsed = [blocks for blocks in map(leaf_blocks, pages) if any(declared(b.path) for b in blocks)]
    if not parsed:
        return Labeller(())
    wide = INPUTS + HIDDEN
    weights = [rng.normal(0, wide**-0.5, (wide, 4 * HIDDEN)), np.zeros(4 * HIDDEN)]
    weights += [rng.normal(0, wide**-0.5, (wide, 4 * HIDDEN)), np.zeros(4 * HIDDEN)]
    weights += [rng.normal(0, 0.2, 2 * HIDDEN), np.zeros(1)]
    weights = [w.astype(np.float32) for w in weights]
    first, second, turn = [0 * w for w in weights], [0 * w for w in weights], 0
    full = [block_vectors(blocks) for blocks in parsed]
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(parsed)), max(1, len(parsed) // 25)):
            vectors = []
            for k in rows:
                names = sorted({name for path in _paths(parsed[k]) for name in path.names})
                hidden = frozenset(name for name in names if rng.random() < 0.15)
                vectors.append(np.concatenate([_path_vectors(parsed[k], hidden), full[k][:, SLOTS:]], axis=1))
            x, mask = _stacked(vectors)
            truth = np.zeros(mask.shape, np.float32)
            for column, k in enumerate(rows):
                truth[: len(parsed[k]), column] = [declared(block.path) for block in parsed[k]]
            traces = ([], [])
            logits, states = Labeller(tuple(weights)).logits(x, mask, traces)
            error = (_sigmoid(logits) - truth) * mask / mask.sum()
            slopes = error[:, :, None] * weights[4]
            forward = _back(slopes[:, :, :HIDDEN], traces[0], weights[0])
            backward = _back(slopes[::-1, :, HIDDEN:], traces[1], weights[2])
            output = (np.einsum("tp,tph->h", error, states), error.sum(keepdims=True).reshape(1))
            turn += 1
            for k, slope in enumerate((*forward, *backward, *output)):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                weights[k] = weights[k] - rate * first[k] / (1 - 0.9**turn) / (np.sqrt(second[k] / (1 - 0.99**turn)) + 1e-7)
    return Labeller(tuple(w.astype(np.float32) for w in weights))


def learn_labeller(pages: DataFrame, *, sample: int = SAMPLE) -> Labeller:
    """A labeller fitted on about ``sample`` rows of ``pages(page_id, html)``, chosen by a hash of the id."""
    place = (F.xxhash64("page_id") % 1_000_000 + 1_000_000) % 1_000_000
    chosen = pages.select("page_id", "html").filter("html is not null")
    chosen = chosen.filter(place < 1_000_000 * min(1.0, sample / max(1, pages.count())))
    return fit_labeller([row.html for row in chosen.orderBy(F.xxhash64("page_id", "html")).collect()])


def extract_main_text(html: Column, labeller: Labeller) -> Column:
    """Main text of each page; empty for NULL and for pages without main text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(labeller.main_text([page.as_py() for page in pages]), pa.string())

    return extract.asNondeterministic()(html)
