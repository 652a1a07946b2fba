"""Extract the main text of web pages with a recurrent block labeller.

A bidirectional LSTM reads a page's blocks in order, each as the hashed words of
its tag path, those of its text and how the text is written, and labels every block
main text or not, knowing what comes before and after it.

It learns from layouts: the texts of sampled pages are housed again under the
elements that page authors use for articles, menus, adverts, comments and so on.
The tables below say which elements hold what. In half of the layouts authors have
class names of their own that say nothing, so there articles are told by running
text and menus by short texts and links.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.llm.chosen import few_texts
from fundcast.llm.html_blocks import Block, blocks

#: Elements around main text, and its leaves.
MAIN = ("<article>", "<main>", "<main> content", "<div> content", "<div> post body", "<div> entry content", "<div> article", "<div> story",
        "<section> story", "<section> article body", "<div> main", "<div> main text", "<div> page content", "<main> <article>", "<div> text")
LEAVES = ("<p>", "<p>", "<p>", "<p>", "<h1>", "<h2>", "<h3>", "<ul> <li>", "<ol> <li>", "<blockquote>", "<blockquote> <p>", "<pre>", "<table> <tr> <td>", "<figure> <figcaption>", "<div>", "<section> <p>")
#: Elements around short texts, often links, which tell that they are no main text whatever their class names.
SHORT = ("<nav> <ul> <li>", "<nav>", "<div> menu", "<ul> menu <li>", "<div> nav <ul> <li>", "<div> navbar", "<header>", "<div> header", "<div> site header <h1>", "<div> masthead",
         "<footer>", "<div> footer", "<aside> <ul> <li>", "<div> sidebar <ul> <li>", "<div> widget <ul> <li>", "<div> related <ul> <li>", "<div> share", "<div> social", "<div> breadcrumbs",
         "<div> breadcrumb <ul> <li>", "<div> tags", "<form>", "<form> <div>", "<form> <button>", "<button>", "<div> login <form>", "<div> search <form>", "<div> subscribe")
#: Elements around other texts of any kind. They may stand inside an article as well, and so may those above.
OTHER = ("<header> <p>", "<footer> <p>", "<div> footer <p>", "<footer>", "<aside>", "<aside> <p>", "<div> sidebar", "<div> sidebar <p>", "<div> widget",
         "<div> ad", "<div> ads", "<div> advert", "<div> advertisement <p>", "<div> banner", "<div> sponsored", "<div> promo <p>", "<section> ad <p>",
         "<div> cookie notice", "<div> cookie banner <p>", "<div> gdpr", "<div> notice", "<div> alert", "<div> consent <p>", "<div> popup", "<div> newsletter <p>", "<form> <p>",
         "<div> comments <div> comment <p>", "<section> comments <p>", "<ol> comments <li>", "<ul> comments <li> comment", "<div> comment", "<div> comment <p>", "<div> comment body <p>",
         "<section> comments <h2>", "<div> reader comments <p>", "<div> replies <p>", "<div> disqus thread <p>", "<div> copyright")

WRAPPERS = ("", "", "<div> wrapper", "<div> container", "<div> page", "<div> site", "<div> row <div> col")

#: Buckets of path words and of text words, numbers that say how a text is written, and the LSTM's width.
PATHS, WORDS, STYLE, HIDDEN = 4096, 64, 5, 12
#: A text with fewer words is short.
RUNNING = 8
#: Blocks of a training page.
LENGTH = 24
#: Blocks that are labelled at once, so memory doesn't depend on the number of pages.
AT_ONCE = 30_000


def path_bag(path: tuple[str, ...]) -> np.ndarray:
    """Counts of hashed path words."""
    return np.bincount([crc32(word.encode()) % PATHS for word in path], minlength=PATHS).astype(np.float32)


def text_bag(text: str, linked: bool) -> np.ndarray:
    """Shares of hashed words in a text, and its style: length, links, and whether it ends like a sentence."""
    words = text.encode().split()
    shares = np.bincount([*map(WORDS.__rmod__, map(crc32, words))], minlength=WORDS) / max(1, len(words))
    return np.append(shares, [linked, len(words) < RUNNING, len(words) < 3, min(1.0, len(words) / 50), text[-1:] in ".!?…"]).astype(np.float32)


class BlockLabeller:
    """A bidirectional LSTM over path and text words; way 0 reads a page forwards, way 1 backwards."""

    def __init__(self, values: dict[str, np.ndarray] | None = None, seed: int = 5):
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        self.values = values or {
            "path": np.zeros((2, PATHS, 4 * HIDDEN), np.float32), "text": np.zeros((2, WORDS + STYLE, 4 * HIDDEN), np.float32),
            "again": small(2, HIDDEN, 4 * HIDDEN), "base": small(2, 4 * HIDDEN), "out": small(2, HIDDEN), "bias": np.zeros(1, np.float32)}
        self.paths: dict[tuple[str, ...], np.ndarray] = {}

    def read(self, way: int, gates: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step of (steps, pages) gates, pages sorted by falling length; and what learning needs."""
        state = cell = np.zeros((gates.shape[1], HIDDEN), np.float32)
        states, kept = np.zeros((*gates.shape[:2], HIDDEN), np.float32), []
        for t, n in enumerate(np.searchsorted(-lengths, -np.arange(len(gates)), side="left")):
            raw = gates[t, :n] + state[:n] @ self.values["again"][way]
            enter, keep, show = np.split(1 / (1 + np.exp(-raw[:, : 3 * HIDDEN])), 3, axis=1)
            fresh, last, before = np.tanh(raw[:, 3 * HIDDEN :]), state[:n], cell[:n]
            cell = keep * before + enter * fresh
            shown = np.tanh(cell)
            state = states[t, :n] = show * shown
            kept.append((last, before, enter, keep, show, fresh, shown))
        return states, kept

    def learn(self, way: int, kept: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the gates and of the recurrent weights, given those of the states."""
        weights = self.values["again"][way]
        to_state = to_cell = np.zeros_like(slopes[0])
        gates, again = np.empty((*slopes.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(weights)
        for t in range(len(kept) - 1, -1, -1):
            last, before, enter, keep, show, fresh, shown = kept[t]
            to_state = to_state + slopes[t]
            to_cell = to_cell + to_state * show * (1 - shown**2)
            gates[t] = np.concatenate([to_cell * fresh * enter * (1 - enter), to_cell * before * keep * (1 - keep),
                                       to_state * shown * show * (1 - show), to_cell * enter * (1 - fresh**2)], axis=1)
            again += last.T @ gates[t]
            to_state, to_cell = gates[t] @ weights.T, to_cell * keep
        return gates, again

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, whether each of its blocks is main text; no page may be without blocks."""
        order = sorted(range(len(pages)), key=lambda i: -len(pages[i]))
        lengths = np.array([len(pages[i]) for i in order])
        inside = np.arange(lengths[0]) < lengths[:, None]
        flat = [block for i in order for block in pages[i]]
        for path in {block.path for block in flat} - self.paths.keys():
            self.paths[path] = path_bag(path) @ self.values["path"]
        from_path, from_text = np.stack([self.paths[block.path] for block in flat]), np.stack([text_bag(block.text, block.linked) for block in flat])
        odds = np.zeros(inside.shape, np.float32)
        for way in (0, 1):
            # Backwards, each page's blocks are turned round in their own places.
            steps = np.broadcast_to(np.arange(lengths[0]), inside.shape)[inside]
            rows = np.repeat(np.arange(len(order)), lengths)
            if way:
                steps = lengths[rows] - 1 - steps
            gates = np.zeros((lengths[0], len(order), 4 * HIDDEN), np.float32)
            gates[steps, rows] = from_path[:, way] + from_text @ self.values["text"][way] + self.values["base"][way]
            odds[inside] += (self.read(way, gates, lengths)[0] @ self.values["out"][way])[steps, rows]
        out: list[np.ndarray] = [np.empty(0)] * len(pages)
        for place, i in enumerate(order):
            out[i] = odds[place, : lengths[place]] + self.values["bias"] > 0
        return out


def laid_out(rng: np.random.Generator) -> tuple[list[str], list[bool], list[int]]:
    """Paths, labels and kinds of text (0 running, 1 short, 2 a link) of a made-up page of :data:`LENGTH` blocks."""
    pick = lambda choices: choices[rng.integers(len(choices))]
    own_names = rng.random() < 0.5

    def element(choices: tuple[str, ...]) -> str:
        path = pick(choices)
        if own_names and choices is not OTHER:
            path = " ".join(word if word.startswith("<") else f"own{rng.integers(10_000)}" for word in path.split())
        return path

    def beside(outer: str) -> tuple[str, bool, bool]:
        is_short = rng.random() < 0.5
        return f"{outer} {element(SHORT if is_short else OTHER)}", False, is_short

    outer = f"<html> <body> {element(WRAPPERS)}"
    main = f"{outer} {element(MAIN)}"
    sections = [(*beside(outer), 1 + rng.integers(6)) for _ in range(rng.integers(4))]
    for _ in range(1 + rng.integers(4)):
        sections.append((main, True, False, 1 + rng.integers(8)))
        if rng.random() < 0.4:
            sections.append((*beside(main), 1 + rng.integers(3)))
    sections += [(*beside(outer), 1 + rng.integers(6)) for _ in range(3)]
    rows = []
    for path, wanted, is_short, count in sections:
        has_links = rng.random() < 0.7
        for _ in range(count):
            kind = (2 if has_links else 1) if is_short else int(rng.random() < 0.2)
            rows.append((f"{path} {pick(LEAVES)}" if wanted else path, wanted, kind))
    rows += [rows[-1]] * (LENGTH - len(rows))
    start = rng.integers(len(rows) - LENGTH + 1)
    paths, labels, kinds = zip(*rows[start : start + LENGTH], strict=True)
    return [*paths], [*labels], [*kinds]


def texts_by_kind(texts: list[str]) -> list[np.ndarray]:
    """Bags of running texts, of short ones, and of short ones as links; short texts are also cut from long ones."""
    short = [text for text in texts if len(text.split()) < RUNNING] + [" ".join(text.split()[:3]) for text in texts]
    running = [text for text in texts if len(text.split()) >= RUNNING] or [" ".join([*texts, "text"] * RUNNING)]
    return [np.stack([text_bag(text, linked) for text in own]) for own, linked in ((running, False), (short or [""], False), (short or [""], True))]


def train(texts: list[str], steps: int = 300, batch: int = 48, rate: float = 0.03, seed: int = 5) -> BlockLabeller:
    """Fit a labeller on layouts filled with the given block texts."""
    model, rng = BlockLabeller(seed=seed), np.random.default_rng(seed)
    bags = texts_by_kind(texts)
    moments = {name: np.full_like(value, 1e-6) for name, value in model.values.items()}
    lengths = np.full(batch, LENGTH)
    for _ in range(steps):
        pages = [laid_out(rng) for _ in range(batch)]
        known = {path: i for i, path in enumerate(dict.fromkeys(path for paths, _, _ in pages for path in paths))}
        table = np.stack([path_bag(tuple(path.split())) for path in known])
        which = np.array([[known[path] for path in paths] for paths, _, _ in pages]).T
        truth = np.array([wanted for _, wanted, _ in pages], np.float32).T
        kinds = np.array([own for _, _, own in pages]).T
        text = np.empty((*which.shape, WORDS + STYLE), np.float32)
        for kind, bag in enumerate(bags):
            text[kinds == kind] = bag[rng.integers(len(bag), size=int((kinds == kind).sum()))]
        runs, odds = [], np.full(which.shape, model.values["bias"][0])
        for way, turn in ((0, slice(None)), (1, slice(None, None, -1))):
            gates = (table @ model.values["path"][way])[which] + text @ model.values["text"][way] + model.values["base"][way]
            states, kept = model.read(way, gates[turn], lengths)
            odds = odds + (states @ model.values["out"][way])[turn]
            runs.append((turn, states, kept))
        wrong = ((1 / (1 + np.exp(-odds)) - truth) / batch).astype(np.float32)
        slopes = {name: np.zeros_like(value) for name, value in model.values.items()}
        slopes["bias"][0] = wrong.sum()
        for way, (turn, states, kept) in enumerate(runs):
            slopes["out"][way] = np.einsum("tb,tbh->h", wrong[turn], states)
            gates, slopes["again"][way] = model.learn(way, kept, wrong[turn][:, :, None] * model.values["out"][way])
            gates = gates[turn]
            by_path = np.zeros((len(known), 4 * HIDDEN), np.float32)
            np.add.at(by_path, which, gates)
            slopes["path"][way] = table.T @ by_path
            slopes["text"][way] = np.einsum("tbw,tbg->wg", text, gates)
            slopes["base"][way] = gates.sum(axis=(0, 1))
        for name, slope in slopes.items():
            moments[name] = 0.95 * moments[name] + 0.05 * slope**2
            model.values[name] -= rate * slope / np.sqrt(moments[name] + 1e-8)
    return model


def sample_texts(pages: DataFrame, rows: int, html_col: str = "html") -> list[str]:
    """Block texts of at most ``rows`` different pages."""
    held = pages.where(F.col(html_col).isNotNull()).select(F.lit("page").alias("kind"), F.col(html_col).alias("text"))
    return [block.text for html, _ in few_texts(held, rows) for block in blocks(html)]


def extract(pages: DataFrame, model: BlockLabeller, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col``: the blocks of each page labelled main text, joined by a space.

    A null or empty page, or one without main text, gives an empty string. Rows are
    independent of each other, so ids may be null or repeat.
    """
    values = pages.sparkSession.sparkContext.broadcast(model.values)

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        labeller = BlockLabeller(values.value)
        for batch in batches:
            out, held, count = [""] * len(batch), {}, 0
            for at, page in enumerate(batch):
                if own := blocks(page):
                    held[at], count = own, count + len(own)
                if held and (count >= AT_ONCE or at + 1 == len(batch)):
                    for i, wanted in zip(held, labeller.label([*held.values()]), strict=True):
                        out[i] = " ".join(block.text for block, main in zip(held[i], wanted, strict=True) if main)
                    held, count = {}, 0
                    labeller.paths.clear()
            yield pd.Series(out, dtype=object)

    return pages.withColumn(text_col, F.pandas_udf(apply, T.StringType())(F.col(html_col)))
