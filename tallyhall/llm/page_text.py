"""Main text of web pages, from a flat list of text blocks.

A page is cut into blocks at block-level tags.  A decision tree, trained on a
small labelled table, keeps or drops each block by its word count and link
density, those of its neighbours, and whether it stands inside the page's
article or inside a part that serves the site.

Pages are often wrapped whole in a form, or in a container that is named after
its layout.  So a container marked by its name or as a form is no site part when
it holds most of the page's unlinked words, and its mark ends at the page's
article.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from tallyhall.llm.text_batches import map_texts

# Elements whose content is never text of the page.  The head may lack its end tag, but holds nothing else than these.
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<title\b[^<]*|<(script|style|noscript|template|svg|select|textarea|iframe|button)\b"
                    r"[^>]*>.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"<]*"|'[^'<]*'|["'])*+)>|<[!?][^>]*>""")
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article aside details dialog div footer form header main menu nav ol section table ul".split())
SITE_ELEMENTS = frozenset("aside dialog footer menu nav".split())
# Words in class, id or role that name a part of the site, not of its article.
SITE_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
                       "contentinfo cookie cookies disclaimer discussion footer form header legal login menu modal nav "
                       "navbar navigation newsletter notice notices pagination popup promo promoted recommended related "
                       "replies reply search share sharing sidebar signup skip social sponsor sponsored subscribe "
                       "toolbar widget".split())
# Site parts that can hold more text than the article, and articles of their own.
LONG_PARTS = frozenset("comment comments consent cookie cookies discussion recommended related replies reply".split())
# Names with these words tell how a page is laid out, such as has-sidebar or comments-open.
STATES = frozenset("closed disabled enabled has hidden no open with without".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
WORDS = re.compile(r"[a-z]+")

# Labelled blocks: words and percentage of linked words of the block, of the
# one before and of the one after; 1 inside an article or main element; 1
# inside a part that serves the site; 1 for main text.
LABELLED_BLOCKS = """
120 0  80 0  95 0   1 0 1 |  60 3 110 0  40 0   1 0 1 |   4 0   0 0 90 0   1 0 1 |   1 0  70 0   2 0   1 0 1
  3 0  45 5   0 0   1 0 1 |  12 90 60 0  75 0   1 0 1 |   2 100 1 0  30 0   1 0 1 |  35 20 20 0  18 10  1 0 1
  3 0   2 100  5 0  1 0 1 |   2 0   1 100 3 0   1 0 1 |   5 0   3 100 12 0  1 0 1 |   2 0   4 0   1 100 1 0 1
  4 0   2 100  0 0  1 0 1 |   2 90  3 90  2 90  1 0 1 |   3 0   5 80  1 0   1 0 1 |  40 0   1 100 0 0   1 0 1
 60 0  80 0   0 0  1 0 1 |  12 0  30 0  0 0   1 0 1 |   7 0   4 0   0 0   1 0 1 |   9 0   3 100 0 0   1 0 1
  1 100 1 100 1 100 0 1 0 |   2 100 3 100 2 100 1 1 0 |   9 0   1 100 12 0  0 1 0 |  80 0  75 0  60 0   0 1 0
 40 0 120 0   0 0   1 1 0 |  14 10 90 0   0 0   0 1 0 |   5 0   0 0   6 0   1 1 0 | 150 2   9 0  20 0   1 1 0
 90 0  60 0  85 0   0 0 1 |  45 4  70 2  50 0   0 0 1 |  25 0  40 0  65 5   0 0 1 |  18 10 55 0  48 0   0 0 1
  6 0   2 100 80 0  0 0 1 |   7 0  64 0  71 0   0 0 1 |   3 0  52 0  38 0   0 0 1 |  30 0   0 0   0 0   0 0 1
  2 100 2 100 1 100 0 0 0 |   5 80  3 100 4 90  0 0 0 |  12 75 40 0   2 100 0 0 0 |   3 0   2 100 1 100 0 0 0
  4 0   3 100 0 0   0 0 0 |   6 60 90 0   5 100 0 0 0 |  20 85 15 90 18 80  0 0 0 |   1 100 0 0   1 100 0 0 0
"""


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """Binary decision tree: (column, threshold, at most, above) or a verdict."""
    if depth == 0 or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for column in range(rows.shape[1]):
        for low, high in pairwise(np.unique(rows[:, column])):
            below = rows[:, column] <= (low + high) / 2
            impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[below], labels[~below]))
            best = min(best, (impurity, column, (low + high) / 2))
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    below = rows[:, best[1]] <= best[2]
    return (best[1], best[2], train_tree(rows[below], labels[below], depth - 1),
            train_tree(rows[~below], labels[~below], depth - 1))


@lru_cache(maxsize=1)
def block_tree():
    table = np.array(LABELLED_BLOCKS.replace("|", " ").split(), float).reshape(-1, 9)
    return train_tree(table[:, :-1], table[:, -1])


def is_main(tree, features: tuple) -> bool:
    while isinstance(tree, tuple):
        column, threshold, below, above = tree
        tree = below if features[column] <= threshold else above
    return tree


def name_words(attributes: str) -> set[str]:
    """The words of all names in class, id and role, without names that tell a state."""
    names = (set(WORDS.findall(name)) for value in NAMED.findall(attributes) for name in value.lower().split())
    return {word for own in names if not own & STATES for word in own}


def text_blocks(page: str) -> list[tuple[str, int, int, int, int]]:
    """(text, words, percentage of linked words, in article, in site part), in page order."""
    blocks, parts, words, linked = [], [], 0, 0
    # container, in article, in site part, and numbers of the containers around that may be site parts
    opened: list[tuple[str, bool, bool, tuple[int, ...]]] = [("", False, False, ())]
    in_link, at, held = False, 0, []  # held: unlinked words in each container that may be a site part

    def close() -> None:
        nonlocal words, linked
        if text := " ".join("".join(parts).split()):
            blocks.append((text, words, linked, *opened[-1][1:]))
            for number in opened[-1][3]:
                held[number] += words - linked
        parts.clear()
        words = linked = 0

    def add(raw: str) -> None:
        nonlocal words, linked
        if raw:
            parts.append(html.unescape(raw))
            n = len(parts[-1].split())
            words, linked = words + n, linked + n * in_link

    page = UNSEEN.sub(" ", page)
    for tag in TAG.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in INLINE or not name:
            if name == "a":
                in_link = not tag[1]
            elif name == "br":
                parts.append(" ")
            continue
        close()
        in_link = False
        if name not in CONTAINERS:
            continue
        if not tag[1]:
            _, article, site, around = opened[-1]
            named = name_words(tag[3])
            if name in ("article", "main"):
                article, around = True, ()
                site = site and name == "article" or bool(named & {"comment", "comments"})
            elif name in SITE_ELEMENTS or name == "header" and not article or named & LONG_PARTS:
                site = True
            elif name == "form" or named & SITE_WORDS:
                around += (len(held),)
                held.append(0)
            opened.append((name, article, site, around))
        elif any(name == container for container, *_ in opened):
            while opened.pop()[0] != name:
                pass
    add(page[at:])
    close()
    most = sum(words - linked for _, words, linked, *_ in blocks) / 2
    return [(text, words, round(100 * linked / words) if words else 0, int(article),
             int(site or any(held[number] <= most for number in around)))
            for text, words, linked, article, site, around in blocks]


def main_text(page: str) -> str:
    blocks = text_blocks(page)
    sizes = [(0, 0), *((words, density) for _, words, density, _, _ in blocks), (0, 0)]
    return "\n".join(text for i, (text, words, density, article, site) in enumerate(blocks)
                     if is_main(block_tree(), (words, density, *sizes[i], *sizes[i + 2], article, site)))


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """Main text of each page: its blocks in order, joined by a line break.

    White space inside a block becomes one space and character references are
    decoded.  Returns the id column and ``text``, a row per row; a null or
    empty page, and one without main text, has an empty text.
    """
    return map_texts(pages, id_column, html_column,
                     lambda texts: {"text": [main_text(page) for page in texts.to_pylist()]}, "text string")
