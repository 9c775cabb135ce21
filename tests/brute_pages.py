"""A plain-Python reading of the crawled pages, used by the tests as an independent check.

It builds a small DOM with the standard library's ``html.parser`` and walks it, one page at a
time, following the same rules the Spark jobs implement with regular expressions.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd

ROOT = "https://play.example"
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def walk(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.walk()

    def find_all(self, tag=None, cls=None):
        return [n for n in self.walk()
                if (tag is None or n.tag == tag) and (cls is None or cls in n.classes())]

    def find(self, tag=None, cls=None):
        found = self.find_all(tag, cls)
        return found[0] if found else None

    def text(self):
        out = []
        for c in self.children:
            out.append(c.text() if isinstance(c, Node) else c)
        return "".join(out)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    b = _Builder()
    b.feed(html)
    return b.root


def path_of(url):
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", url)
    return m.group(1) if m else ""


def kind_of(url):
    p = path_of(url)
    if p == "/tournaments/completed":
        return "list"
    if re.match(r"^/tournament/[^/]+/standings/?$", p):
        return "standings"
    if re.match(r"^/tournament/[^/]+/player/[^/]+/decklist/?$", p):
        return "decklist"
    if re.match(r"^/tournament/[^/]+/pairings/?$", p):
        return "round" if re.search(r"[?&]round=", url) else "pairings"
    return None


def resolve(href):
    return ROOT + href if href.startswith("/") else href


def page_key(url):
    return "".join(ch for ch in url if ch == "/" or ch.isalnum())


def latest(pages: pd.DataFrame) -> dict:
    ok = pages[pages.status == 200].sort_values(["url", "fetched_at", "html"])
    return {u: g.iloc[-1] for u, g in ok.groupby("url")}


def table_rows(doc, cls):
    table = doc.find(None, cls)
    return table.find_all("tr")[1:] if table is not None else []


def list_rows(doc):
    out = []
    for tr in table_rows(doc, "completed-tournaments"):
        a = [x for x in tr.find_all("a") if re.search(r"/tournament/[^/]+/standings", x.attrs.get("href") or "")]
        if not a:
            continue
        href = a[0].attrs["href"]
        tid = re.search(r"/tournament/([^/?#]+)/standings", href).group(1)
        out.append((tid, href, tr.attrs))
    return out


def pagination(doc):
    ul = doc.find("ul", "pagination")
    if ul is None:
        return None
    try:
        return int(ul.attrs.get("data-current")), int(ul.attrs.get("data-max"))
    except (TypeError, ValueError):
        return None


def standings(doc):
    out = []
    for tr in table_rows(doc, "striped"):
        handle, deck = None, None
        for a in tr.find_all("a"):
            href = a.attrs.get("href") or ""
            m = re.search(r"/tournament/[^/]*/player/([^/?#]+)", href)
            if m and handle is None:
                handle = m.group(1)
            if re.search(r"/tournament/[^/]*/player/[^/?#]+/decklist$", href) and deck is None:
                deck = resolve(href)
        out.append((handle, tr.attrs, deck))
    return out


def round_hrefs(doc):
    nav = doc.find(None, "mini-nav")
    if nav is None:
        return []
    return [resolve(a.attrs.get("href") or "") for a in nav.find_all("a")][:-1]
