"""Main text of web pages by a tree-structured graphical model.

The block elements of a page and the text runs in them form a tree. Each node is content or not; what
it looks like (tag, class names, length, share of link text) speaks for one or the other, and a node
tends to be what its parent is. Sum-product message passing, once up and once down the tree, gives
each text run's probability of being content. All potentials are counts from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.shared import table

BLOCKS = frozenset(
    "html head body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption nav header footer aside form fieldset label select option button details summary address "
    "noscript template svg iframe dialog menu video audio canvas object center".split())
#: Never text, whatever surrounds it.
SILENT = frozenset("script style title textarea template noscript svg iframe select option button head object canvas".split())
#: What can stand in a head. All else ends it, as its end tag may be left out.
IN_HEAD = frozenset("html head base link meta noscript script style template title".split())
#: An element that starts closes an open one of these kinds, up to the nearest of the second.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
#: Words of class, id and role. Classes that say how text is drawn, such as text-sm, are one word: they do not name a text.
WORDS = re.compile(r"(?<![\w-])(?:text-(?:xs|sm|base|lg|[0-9]?xl|left|center|right|justify|start|end|white|black|[a-z]+-[0-9]+)"
                   r"|content-(?:center|start|end|between|around|evenly|stretch|normal|none)|top-(?:[0-9]+|px|auto|full))(?![\w-])|[a-z]+")
TEXT = "#text"
#: What divides a page. All else, text runs included, mostly is what its parent is.
PARTS = frozenset("body main article section div nav header footer aside form fieldset dialog details summary center".split())


class Tree(HTMLParser):
    """Block elements and text runs in page order: `parent`, `tag`, `words` of class, id and role, `text`, `linked`."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.words, self.text, self.linked, self.marks = [-1], ["html"], [()], [""], [0], [None]
        self.open, self.run, self.in_run, self.links, self.in_link = [0], [], 0, 0, False

    def add(self, tag: str, words: tuple[str, ...] = (), text: str = "", mark: str | None = None) -> None:
        for column, value in ((self.parent, self.open[-1]), (self.tag, tag), (self.words, words), (self.text, text),
                              (self.linked, self.links), (self.marks, mark)):
            column.append(value)

    def flush(self) -> None:
        text = " ".join("".join(self.run).split())
        if text and not any(self.tag[i] in SILENT for i in self.open):
            self.enter_body()
            self.add(TEXT, text=text)
        self.run, self.links = [], 0

    def enter_body(self) -> None:
        """Opens the body where a page leaves that out."""
        if self.open == [0]:
            self.add("body")
            self.open.append(len(self.tag) - 1)

    def leave_head(self) -> None:
        while self.tag[self.open[-1]] == "head":
            self.open.pop()

    def close_to(self, place: int) -> None:
        self.flush()
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.leave_head()
        if tag == "br":
            self.run.append(" ")
        elif tag == "a":
            self.in_link = True
        if tag not in BLOCKS and tag not in SILENT or tag == "html":
            return
        self.flush()
        self.in_link = False
        if tag not in ("head", "body"):
            self.enter_body()
        if self.tag[self.open[-1]] == "p":
            self.open.pop()
        closed, within = CLOSES.get(tag, ((), ()))
        for place in range(len(self.open) - 1, 0, -1) if closed else ():
            if self.tag[self.open[place]] in within:
                break
            if self.tag[self.open[place]] in closed:
                del self.open[place:]
                break
        named = dict(attrs)
        words = tuple(WORDS.findall(" ".join(named.get(k) or "" for k in ("class", "id", "role")).lower()))
        self.add(tag, words, mark=named.get("data-label"))
        self.open.append(len(self.tag) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "iframe", "canvas", "object"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in BLOCKS or tag in SILENT:
            for place in range(len(self.open) - 1, 0, -1):
                if self.tag[self.open[place]] == tag:
                    self.close_to(place)
                    break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.leave_head()
        self.run.append(data)
        if self.in_link:
            self.links += len(data)


def parse(html: str) -> Tree:
    tree = Tree()
    tree.feed(html)
    tree.close()
    tree.flush()
    return tree


def looks(tree: Tree, i: int) -> list[str]:
    """The features of a node."""
    if tree.tag[i] != TEXT:
        return [f"tag {tree.tag[i]}", *(f"word {w}" for w in set(tree.words[i]))]
    size = len(tree.text[i])
    found = [f"size {(size > 25) + (size > 200)}", f"links {min(4, 5 * tree.linked[i] // (size + 1))}"]
    return found + ["sentence"] * (tree.text[i][-1] in ".!?\"”»" and size > 20)


class Model:
    """Potentials learned from labelled pages: `data-label` marks where content (`text`) or other matter (`other`) starts."""

    def __init__(self, pages: list[str], smooth: float = 0.05):
        seen, edges, totals = Counter(), Counter(), Counter()
        for page in pages:
            tree, label = parse(page), [0]
            for i in range(1, len(tree.tag)):
                mark, above = tree.marks[i], label[tree.parent[i]]
                label.append(above if mark is None else int(mark == "text"))
                leaf = tree.tag[i] == TEXT
                edges[tree.tag[i] in PARTS, above, label[i]] += 1
                totals[leaf, label[i]] += 1
                for look in looks(tree, i):
                    seen[leaf, look, label[i]] += 1
        #: By whether the child divides the page, then the parent's label, then the child's: log probability.
        self.edge = [[[math.log((edges[part, a, b] + smooth) / (edges[part, a, 0] + edges[part, a, 1] + 2 * smooth))
                       for b in (0, 1)] for a in (0, 1)] for part in (False, True)]
        self.look = {}
        for leaf, look in {key[:2] for key in seen}:
            rates = [(seen[leaf, look, b] + smooth) / (totals[leaf, b] + 2 * smooth) for b in (0, 1)]
            self.look[look] = math.log(rates[1]) - math.log(rates[0])

    def marginals(self, tree: Tree) -> list[float]:
        """Probability of each node to be content, by messages up and then down the tree; the root is not."""
        n = len(tree.tag)
        up = [sum(self.look.get(look, 0.0) for look in looks(tree, i)) if i else -20.0 for i in range(n)]
        edges = [self.edge[tag in PARTS] for tag in tree.tag]
        message = [0.0] * n  # log odds of content against other matter, as all below
        for i in range(n - 1, 0, -1):
            (a, b), (c, d) = edges[i]
            message[i] = add(c, d + up[i]) - add(a, b + up[i])
            up[tree.parent[i]] += message[i]
        total = up[:]
        for i in range(1, n):
            (a, b), (c, d) = edges[i]
            above = total[tree.parent[i]] - message[i]
            total[i] = up[i] + add(b, d + above) - add(a, c + above)
        return [1 / (1 + math.exp(-max(-500.0, min(500.0, t)))) for t in total]


def add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


@cache
def trained() -> Model:
    return Model(LABELLED)


def main_text(html: str | None) -> str:
    """The content blocks of a page, joined by empty lines; empty for null, empty and text-free pages."""
    tree = parse(html or "")
    return "\n\n".join(text for text, p in zip(tree.text, trained().marginals(tree)) if text and p >= 0.5)


def extracted(html_col: str) -> Column:
    """The main text of an HTML column."""
    return F.pandas_udf(lambda pages: pages.map(main_text, na_action=None).astype(object), "string")(F.col(html_col))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url", extracted("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


#: Pages made up for training, in the forms that sites commonly use.
S, L = "The river rose for three days before anyone in the village thought of leaving.", "They left at dawn, with what they could carry, and did not look back until noon. Nobody spoke."
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/n">News</a></ul>'
#: Names that sites give to comment services, consent notices, site footers, recommendations and reply forms.
NOT_CONTENT = ['id="disqus_thread"', 'class="gdpr"', 'class="ccpa privacy"', 'id="colophon"', 'class="outbrain"', 'class="taboola"',
               'class="masthead"', 'class="paywall"', 'class="toolbar"']
LABELLED = [
    f"""<body><nav>{MENU}</nav><div class="ad">Buy two, pay one. Only today.</div><article data-label="text"><h1>{S}</h1>
    <p>{L}</p><p>{S}</p><p>Yes.</p><p>{L} {L}</p></article><footer>&copy; The Village Press. {S}</footer></body>""",
    f"""<body><header class="site-header"><h1>Village Press</h1>{MENU}</header><main><div class="post content" data-label="text"><h2>{S}</h2><p>{L} {S}</p>
    <ul><li>{S}</li><li>One boat.</li></ul><blockquote><p>{L}</p></blockquote></div><aside class="sidebar widget"><h3>Popular</h3>
    <ul><li><a href="/x">{S}</a></li></ul></aside></main><div id="cookie-notice" class="cookie banner consent"><p>We use cookies. {S}</p></div><footer class="footer">Imprint</footer></body>""",
    f"""<body><div id="menu" class="menu navigation">{MENU}</div><div id="content"><article data-label="text"><header><h1>{S}</h1></header><section><h2>Morning</h2><p>{L}</p></section>
    <section><h2>Noon</h2><p>{S}</p><table><tr><td>Boats</td><td>12</td></tr></table></section><form data-label="other" class="newsletter subscribe"><label>Your address</label><p>{S}</p></form></article>
    <section id="comments" class="comments"><h3>Comments</h3><div class="comment reply"><p>{L}</p></div><div class="comment"><p>{S}</p></div></section></div></body>""",
    f"""<body><div class="header top">{MENU}</div><div class="main"><div class="article entry story text body" data-label="text"><h1>{S}</h1><p>{L}</p><p>{L}</p><pre>{S}</pre></div>
    <div class="related recommended"><h4>More stories</h4><a href="/r">{S}</a></div><div class="share social"><a href="/s">Share</a></div><div class="advert ads sponsored promo"><p>{S}</p></div></div>
    <div class="footer"><p>{S}</p></div></body>""",
    f"""<body><div role="navigation">{MENU}</div><div role="main" data-label="text"><p>{S}</p><p>{L}</p><p>{L}</p><figure><figcaption>{S}</figcaption></figure></div><div role="complementary"><p>{S}</p></div>
    <div class="popup modal overlay notice" role="dialog"><p>{L}</p><button>Close</button></div><div role="contentinfo">{S}</div></body>""",
    f"""<body><nav class="breadcrumb">{MENU}</nav><article data-label="text"><h1>{S}</h1><p>{L}</p><p data-label="other" class="ad">{S}</p><p>{S}</p><aside data-label="other"><p>{S}</p></aside><div data-label="other" class="ad"><p>{L}</p></div><p>{L}</p>
    <section data-label="other" class="comments"><article><p>{L}</p></article><article><p>{S}</p></article></section></article><footer><nav>{MENU}</nav><p>{L}</p></footer></body>""",
    f"""<body data-label="text"><h1>{S}</h1><p>{L}</p><p>{S}</p><p>{L} {L}</p></body>""",
    *[f"""<body><div class="menu">{MENU}</div>{start}<h1>{S}</h1><p><a href="/l">{S}</a></p><p>{L}</p><p><a href="/m">{L}</a></p><h2>Sources</h2>
    <ul><li><a href="/1">The Village Press, 1911</a></li><li><a href="/2">{S}</a></li><li><a href="/3">Letters from the river</a></li></ul>{end}<div class="footer">{S}</div></body>"""
      for start, end in (('<article data-label="text">', "</article>"), ('<div class="post" data-label="text">', "</div>"),
                         ('<main data-label="text">', "</main>"), ('<div class="entry content" data-label="text">', "</div>"))],
    *[f"""<body><nav>{MENU}</nav><article data-label="text"><h1>{S}</h1><p>{L}</p></article><div {name}><p>{text}</p></div></body>"""
      for name in NOT_CONTENT for text in (S, L)],
    *[f"""<body><nav>{MENU}</nav><article data-label="text"><h1>{S}</h1><p>{L}</p><ul><li><a href="/1">The Village Press, 1911</a></li><li><a href="/2">Letters from the river</a></li></ul></article>
    <div {name}><h3>Write to us</h3><form><p>{text}</p><label>Name</label><button>Send</button></form></div></body>"""
      for name in ('class="respond"', 'id="respond"', 'class="reply"') for text in (S, L)],
    *[f"""<body data-label="text">{form.format(text)}</body>""" for form in 6 * ("<p>{}</p>", "{}")
      for text in (S, "A boat", "No news today.", "Two boats and a horse")],
    *[f"""<body><nav>{MENU}</nav><div class="ad">{S}</div><article data-label="text"><h1>{text}</h1><p>{text}</p></article><footer>{S}</footer></body>"""
      for text in (S, L, "A boat.", "No news today.")],
]
