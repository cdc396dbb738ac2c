"""The main text of web pages.

A page is cut into flat text blocks at its block-level tags. Each block has its
number of words and link density, those of the blocks before and after it, and
where it stands (inside a menu, advert or the like; inside an article). A
decision tree, trained on the small table below, keeps or drops the block.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.llm import boosting

# A tag ends at ">", or unfinished before the next one, so each character is read once.
_TAG = re.compile(
    r"""<(?:(?P<comment>!--)|(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<rest>(?:[^"'<>]|"[^"]*+"|'[^']*+'|["'])*+)>?|[!?][^<>]*+>?)"""
)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SKIPPED = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "select", "title", "button", "object"}
_CODE = {"script", "style"}
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot"
    " th thead tr ul".split()
)
_ARTICLE = {"article", "main"}
_AROUND = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
# Words in class, id and role names of parts that aren't the article.
_AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|alert|popup|modal|overlay"
    r"|newsletter|subscri\w*|sidebar|side|widget|menu|nav\w*|breadcrumbs?|toolbar|header|footer|masthead|comments?"
    r"|comment-?list|disqus|respond|replies|share|sharing|social|related|recommend\w*|login|signup|search|pagination"
    r"|complementary|contentinfo|copyright|legal)(?:$|[\s_-])",
    re.I,
)
# Those that a heading or paragraph inside an article can have without belonging to it.
_LINES = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "li", "pre", "blockquote", "figcaption", "td", "th", "dt", "dd"}
_ADDED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|newsletter|subscri\w*|comments?|share|sharing|social"
    r"|related|recommend\w*)(?:$|[\s_-])",
    re.I,
)
# Names that hold such a word but say something else: a page that has a sidebar, an article's title.
_MISLEADING = re.compile(r"(?:^|(?<=\s))(?:(?:has|with|no)[_-]\S+|(?:article|entry|post|story|page)[_-]header)(?=\s|$)", re.I)
# Names of the article on pages that don't tag it.
_ARTICLE_NAMES = re.compile(r"(?:^|(?<=\s))(?:article|story|entry|post|main)[_-]?(?:body|content|text)?(?=\s|$)", re.I)

# words, link density, the same of the block before and after, inside a part
# that isn't the article, inside an article; and whether it is main text.
# Made up for training: typical pages with and without telling tags.
LABELLED = (
    # paragraphs and short lines of an article
    (60, 0.0, 6, 0.0, 45, 0.0, 0, 1, 1), (45, 0.05, 60, 0.0, 30, 0.0, 0, 1, 1), (1, 0.0, 6, 0.0, 70, 0.0, 0, 1, 1),
    (6, 0.0, 12, 0.0, 60, 0.0, 0, 1, 1), (3, 0.0, 50, 0.0, 4, 0.0, 0, 1, 1), (12, 0.2, 30, 0.0, 0, 0.0, 0, 1, 1),
    (2, 0.0, 2, 1.0, 1, 0.0, 0, 1, 1), (30, 0.1, 1, 0.0, 8, 0.9, 0, 1, 1), (5, 0.0, 10, 0.0, 12, 0.0, 0, 1, 1),
    (8, 0.0, 9, 0.0, 5, 0.3, 0, 1, 1), (110, 0.0, 90, 0.0, 80, 0.0, 0, 1, 1), (4, 1.0, 60, 0.0, 55, 0.0, 0, 1, 1),
    # the same on pages that don't mark their article
    (70, 0.0, 8, 0.0, 50, 0.0, 0, 0, 1), (40, 0.1, 70, 0.0, 35, 0.0, 0, 0, 1), (25, 0.0, 40, 0.0, 60, 0.0, 0, 0, 1),
    (18, 0.0, 3, 1.0, 55, 0.0, 0, 0, 1), (90, 0.05, 2, 1.0, 3, 0.5, 0, 0, 1), (33, 0.0, 25, 0.0, 6, 0.0, 0, 0, 1),
    (5, 0.0, 60, 0.0, 70, 0.0, 0, 0, 1), (7, 0.0, 44, 0.0, 52, 0.0, 0, 0, 1), (6, 0.0, 1, 1.0, 65, 0.0, 0, 0, 1),
    (8, 0.0, 2, 1.0, 48, 0.0, 0, 0, 1), (4, 0.0, 35, 0.0, 40, 0.0, 0, 0, 1), (9, 0.0, 30, 0.0, 33, 0.1, 0, 0, 1),
    (1, 0.0, 1, 1.0, 22, 0.0, 0, 0, 1), (2, 0.0, 2, 1.0, 26, 0.0, 0, 0, 1), (3, 0.0, 1, 1.0, 30, 0.0, 0, 0, 1),
    (22, 0.0, 1, 0.0, 24, 0.0, 0, 0, 1), (26, 0.0, 22, 0.0, 0, 0.0, 0, 0, 1), (21, 0.0, 2, 0.0, 1, 1.0, 0, 0, 1),
    # loose links and short lines around it
    (2, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0), (1, 1.0, 0, 0.0, 1, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 40, 0.0, 0, 0, 0),
    (12, 0.8, 60, 0.0, 3, 1.0, 0, 0, 0), (20, 0.7, 5, 1.0, 6, 1.0, 0, 0, 0), (4, 0.5, 1, 1.0, 2, 1.0, 0, 0, 0),
    (5, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0), (4, 0.0, 2, 1.0, 0, 0.0, 0, 0, 0), (6, 0.0, 4, 0.5, 3, 1.0, 0, 0, 0),
    (3, 0.0, 5, 1.0, 4, 0.0, 0, 0, 0), (2, 0.0, 3, 0.0, 1, 1.0, 0, 0, 0), (7, 0.4, 2, 1.0, 1, 1.0, 0, 0, 0),
    (1, 1.0, 1, 1.0, 1, 0.0, 0, 0, 0), (2, 1.0, 2, 1.0, 2, 0.0, 0, 0, 0), (1, 1.0, 2, 1.0, 25, 0.0, 0, 0, 0),
    (2, 1.0, 1, 1.0, 3, 0.0, 0, 0, 0), (3, 0.9, 2, 1.0, 22, 0.0, 0, 0, 0), (1, 1.0, 30, 0.0, 2, 0.0, 0, 0, 0),
    # menus, adverts, notices, forms, footers and reader comments
    (2, 1.0, 1, 1.0, 2, 1.0, 1, 0, 0), (10, 0.0, 1, 1.0, 6, 0.0, 1, 0, 0), (14, 0.0, 55, 0.0, 0, 0.0, 1, 0, 0),
    (40, 0.0, 30, 0.0, 35, 0.0, 1, 0, 0), (75, 0.0, 60, 0.0, 20, 0.0, 1, 0, 0), (25, 0.2, 4, 0.0, 30, 0.0, 1, 0, 0),
    (12, 0.0, 50, 0.0, 45, 0.0, 1, 1, 0), (35, 0.0, 40, 0.0, 50, 0.0, 1, 1, 0), (60, 0.0, 30, 0.0, 6, 0.0, 1, 1, 0),
    (3, 1.0, 70, 0.0, 2, 1.0, 1, 1, 0), (5, 0.0, 80, 0.0, 60, 0.0, 1, 1, 0), (22, 0.1, 5, 0.0, 4, 0.0, 1, 1, 0),
)


def text_blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """(text, words, linked words, inside a part around the article, inside an article) in page order."""
    blocks, parts, linked = [], [], []
    opened: list[tuple[str, bool, bool]] = []
    names_open: Counter[str] = Counter()
    endless: set[str] = set()  # elements that are never closed from here on
    in_link, at = False, 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            links = len(html.unescape("".join(linked)).split())
            around, article = (opened[-1][1], opened[-1][2]) if opened else (False, False)
            blocks.append((text, len(text.split()), links, around, article))
        parts.clear()
        linked.clear()

    def read(text: str) -> None:
        parts.append(text)
        if in_link:
            linked.append(text)

    while tag := _TAG.search(page, at):
        read(page[at : tag.start()])
        at = tag.end()
        if tag["comment"]:
            end = page.find("-->", at)
            at = len(page) if end < 0 else end + 3
            continue
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if name in _SKIPPED:
            if not tag["close"] and not tag["rest"].endswith("/") and name not in endless:
                end = re.compile(rf"</{name}\s*+>", re.I).search(page, at)
                if end:
                    at = end.end()
                elif name in _CODE:
                    at = len(page)
                else:  # what follows isn't part of it
                    endless.add(name)
        elif name == "a":
            in_link = not tag["close"]
            read(" ") if in_link else None
        elif name == "br":
            read(" ")
        elif name in _BLOCKS:
            close_block()
            in_link = False
            if tag["close"]:
                while names_open[name]:
                    last = opened.pop()[0]
                    names_open[last] -= 1
                    if last == name:
                        break
                continue
            if opened and opened[-1][0] == "p":
                names_open[opened.pop()[0]] -= 1
            if name == "hr":
                continue
            around, article = (opened[-1][1], opened[-1][2]) if opened else (False, False)
            names = " ".join("".join(m) for m in _NAMES.findall(tag["rest"])) if tag["rest"] else ""
            inner = name not in ("html", "body")
            foreign = _ADDED_NAMES if article and name in _LINES else _AROUND_NAMES
            telling = inner and bool(names and foreign.search(_MISLEADING.sub("", names)))
            # An article's own header holds its title.
            part = name in _AROUND and not (name == "header" and article)
            names_open[name] += 1
            opened.append((name, around or part or telling, article or name in _ARTICLE or inner and bool(_ARTICLE_NAMES.search(names))))
    read(page[at:])
    close_block()
    return blocks


def block_features(blocks: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    sizes = np.array([(b[1], b[2] / b[1]) for b in blocks], float).reshape(-1, 2)
    around = np.zeros((1, 2))
    before, after = np.vstack([around, sizes[:-1]]), np.vstack([sizes[1:], around])
    places = np.array([b[3:] for b in blocks], float).reshape(-1, 2)
    return np.hstack([sizes, before[: len(sizes)], after[: len(sizes)], places])


def train_tree(table=LABELLED) -> boosting.Trees:
    """One decision tree on a labelled table of blocks."""
    rows = np.array(table, float)
    return boosting.fit(rows[:, :-1], rows[:, -1], count=1, depth=5, rate=1.0, penalty=0.1)


def extract_main_text(page: Column, tree: boosting.Trees | None = None) -> Column:
    """The blocks of main text in page order, joined by line breaks.

    Character references are decoded and white space inside a block is one
    space. Empty for a null or empty page and for one without main text.
    """
    tree = tree or train_tree()

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        cut = [text_blocks(p or "") for p in pages]
        features = [block_features(b) for b in cut if b]
        keep = iter(boosting.predict(tree, np.vstack(features)) >= 0.5 if features else [])
        return pd.Series(["\n".join([b[0] for b in blocks if next(keep)]) for blocks in cut], dtype=object)

    return extracted(page)
