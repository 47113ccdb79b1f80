"""Block structure of HTML pages and the features of its nodes."""

from __future__ import annotations

import math
import random
import re
from html.parser import HTMLParser

INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
EMPTY = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
UNSEEN = {"script", "style", "head", "title", "template", "noscript", "svg", "iframe", "object", "textarea", "select", "button", "math"}
IN_PARAGRAPH = {"p"} | {f"h{i}" for i in range(1, 7)}
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
KINDS = [{"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset", "dialog"}, {"p", "blockquote", "pre"},
         IN_PARAGRAPH - {"p"}, {"ul", "ol", "li", "dl", "dt", "dd"}, {"table", "tr", "td", "th", "tbody", "thead"}]
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    __slots__ = ("tag", "tokens", "parent", "parts", "label", "depth", "chars", "linked", "tags", "marks", "before")

    def __init__(self, tag: str, tokens: list[str], parent: Node | None, label: int | None, before: int):
        self.tag, self.tokens, self.parent, self.parts, self.label, self.before = tag, tokens, parent, [], label, before
        self.depth = parent.depth + 1 if parent else 0
        self.chars = self.linked = self.marks = 0
        self.tags = 1


class Page(HTMLParser):
    """Blocks of a page in order; inline markup joins the text around it, and unseen elements leave none.

    Missing end tags are supplied as browsers do.  ``data-label`` marks nodes of
    pages composed for training.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("page", [], None, None, 0)]
        self.open, self.unseen, self.links, self.read = [self.nodes[0]], [], 0, 0
        self.feed(html)
        self.close()
        for node in reversed(self.nodes[1:]):
            for name in ("chars", "linked", "tags", "marks"):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))

    def _close(self, tags: set[str], within: set[str] = frozenset()) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return

    def handle_starttag(self, tag, attrs):
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.append(tag)
            elif self.unseen == ["head"] and (tag == "body" or tag not in UNSEEN | EMPTY):
                self.unseen.clear()
            else:
                return
        if tag in UNSEEN:
            self.unseen = self.unseen or [tag]
        elif tag == "br":
            self.open[-1].parts.append(" ")
        elif tag == "a":
            self.links = 1
        elif tag not in INLINE | EMPTY:
            self._close(ENDS.get(tag, IN_PARAGRAPH), {"ul", "ol", "dl", "table"} if tag in ENDS else {"td", "th", "li", "dd"})
            values = dict(attrs)
            named = " ".join(values.get(n) or "" for n in ("class", "id", "role"))
            label = values.get("data-label")
            node = Node(tag, [t.lower() for t in TOKEN.findall(named)], self.open[-1], int(label) if label in ("0", "1") else self.open[-1].label, self.read)
            self.open[-1].parts.append(node)
            self.nodes.append(node)
            self.open.append(node)

    def handle_endtag(self, tag):
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.pop()
        elif tag == "a":
            self.links = 0
        elif tag not in INLINE:
            self._close({tag})

    def handle_data(self, data):
        if not self.unseen:
            node, size = self.open[-1], len(data.strip())
            node.parts.append(data)
            node.chars += size
            node.linked += size * self.links
            node.marks += data.count(".") + data.count(",")
            self.read += size


def features(page: Page, odds: dict[str, float]) -> list[list[float]]:
    """Density, tag, attribute, depth and sibling features of each node but the first."""
    total, inherited, out = page.nodes[0].chars + 1, {id(page.nodes[0]): (0.0, 0.0, 0.0, 0.0)}, []
    places: dict[int, tuple[int, int, float]] = {}
    for node in page.nodes:
        children, last = [c for c in node.parts if isinstance(c, Node)], 0.0
        for i, child in enumerate(children):
            places[id(child)] = i, len(children), last
            last = child.linked / (child.chars + 1)
    for node in page.nodes[1:]:
        low, high, against, inside = inherited[id(node.parent)]
        own = sum(odds.get(t, 0.0) for t in node.tokens)
        inherited[id(node)] = (min(low, own), max(high, own), max(against, float(node.tag in ("nav", "footer", "header", "aside", "form", "menu", "dialog"))),
                               max(inside, float(node.tag in ("article", "main"))))
        at, n, last = places[id(node)]
        out.append([node.depth, math.log1p(node.chars), node.linked / (node.chars + 1), math.log1p(node.chars / node.tags), 100 * node.marks / (node.chars + 1),
                    node.chars / total, node.before / total, node.chars / (node.parent.chars + 1), at, n, last, own, *inherited[id(node)],
                    *(float(node.tag in kind) for kind in KINDS)])
    return out


def blocks(node_parts: list, taken) -> list[str]:
    """Texts of the blocks whose node is ``taken``, in page order, with single spaces."""
    found, run, stack = [], [], [iter(node_parts)]
    owners = [None]
    while stack:
        part = next(stack[-1], None)
        if isinstance(part, str):
            if owners[-1] is not None and taken(owners[-1]):
                run.append(part)
            continue
        if run:
            found.append(" ".join("".join(run).split()))
            run = []
        if part is None:
            stack.pop()
            owners.pop()
        else:
            stack.append(iter(part.parts))
            owners.append(part)
    return [b for b in found if b]


#: Names that sites commonly give to the parts of a page.
MAIN_NAMES = "article content main post entry story body text articleBody post-content entry-content main-content page-content".split()
ASIDE_NAMES = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs topbar toolbar skip-links pagination".split(),
    "header": "header masthead site-header logo branding banner top".split(),
    "footer": "footer site-footer copyright legal imprint bottom colophon".split(),
    "aside": "sidebar aside widget related recommended popular trending teaser tags author-box share social sharing".split(),
    "div": "ad ads advert advertisement sponsor sponsored promo cookie consent notice alert popup modal overlay newsletter subscribe paywall disclaimer".split(),
    "form": "form search login signup register contact subscribe-form".split(),
    "section": "comments comment comment-list replies discussion respond reader-comments reviews".split(),
}


def composed_page(seed: int) -> str:
    """A page made up for training, with ``data-label`` 1 on its main text and 0 on everything else."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("aeiounrstlmdbcg") for _ in range(r.randint(1, 9)))
    words = lambda n: (" ".join(word() + r.choice(["", "", "", "", "", ",", "."]) for _ in range(n)) + r.choice([".", ".", ""])).capitalize()
    length = lambda: int(math.exp(r.uniform(0, 5.5)))
    attribute = lambda names, often: f' {r.choice(["class", "class", "id"])}="{r.choice(names)}{r.choice(["", "", " box", "-wrap", " col-8"])}"' if r.random() < often else ""

    def paragraph() -> str:
        text, kind = words(length()), r.random()
        if kind < 0.08:
            return "<ul>" + "".join(f"<li>{words(r.randint(1, 15))}</li>" for _ in range(r.randint(2, 6))) + "</ul>"
        if kind < 0.14:
            return f"<{(t := r.choice(['h2', 'h3', 'blockquote', 'pre', 'figure']))}>{words(r.randint(1, 12))}</{t}>"
        if kind < 0.2:
            return f'<p>{text} <a href="#">{words(r.randint(1, 4))}</a> {words(length())}</p>'
        return r.choice([f"<p>{text}</p>", f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}<br>", f"<div>{text}</div>"])

    def beside(kind: str | None = None) -> str:
        kind = kind or r.choice([*ASIDE_NAMES])
        tag = kind if r.random() < 0.6 else "div"
        named = attribute(ASIDE_NAMES[kind], 1.0 if tag in ("div", "section") else 0.5)
        links = "<ul>" + "".join(f'<li><a href="/{i}">{words(r.randint(1, 5))}</a></li>' for i in range(r.randint(2, 12))) + "</ul>"
        many = lambda make, n: "".join(make() for _ in range(r.randint(1, n)))
        inner = {"nav": lambda: links, "header": lambda: r.choice([links, f"<h1>{words(3)}</h1>", words(5)]),
                 "footer": lambda: r.choice([f"&copy; {words(length() // 2 + 1)}", links, f"<p>{words(12)}</p>"]),
                 "aside": lambda: r.choice([links, f"<h3>{words(2)}</h3>{links}", f"<p>{words(length() // 2 + 1)}</p>"]),
                 "div": lambda: r.choice([words(length() // 2 + 1), f"<p>{words(length() // 2 + 1)}</p>", f'<a href="#">{words(6)}</a>']),
                 "form": lambda: f"<label>{words(2)}</label><input><p>{words(r.randint(1, 12))}</p>",
                 "section": lambda: f"<h3>{words(1)}</h3>" + many(lambda: f'<div class="comment"><p>{words(length())}</p></div>', 6)}[kind]()
        return f'<{tag}{named} data-label="0">{inner}</{tag}>'

    tag = r.choice(["article", "article", "main", "div", "section", "td"])
    body = [f"<h1>{words(r.randint(1, 12))}</h1>"] * (r.random() < 0.8) + [paragraph() for _ in range(r.choice([1, 1, 2, 4, 8, 16]))]
    for _ in range(r.choice([0, 0, 0, 1, 2])):
        body.insert(r.randint(1, len(body)), beside(r.choice(["div", "aside", "form", "section"])))
    main = f'<{tag}{attribute(MAIN_NAMES, 1.0 if tag in ("div", "section", "td") else 0.3)} data-label="1">{"".join(body)}</{tag}>'
    if tag == "td":
        main = f"<table><tr>{main}</tr></table>"
    page = [beside(r.choice(["nav", "header", "div", None])) for _ in range(r.randint(0, 4))] + [main] + [beside(r.choice(["footer", "section", "aside", None])) for _ in range(r.randint(0, 4))]
    text = "".join(page)
    for _ in range(r.choice([0, 0, 1, 2])):
        text = f'<div{attribute(["wrapper", "container", "page", "row", "layout"], 0.7)}>{text}</div>'
    return f"<html><head><title>{words(4)}</title></head><body>{text}</body></html>"
