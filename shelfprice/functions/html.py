"""A small per-page HTML reader, used inside ``mapInArrow`` tasks.

It walks one page with the standard library's ``html.parser`` and keeps an
open-element stack, so unclosed tags and implied ``li`` ends are handled
without a tree library. One pass yields what the extraction jobs need:

* product cards (``li`` whose class list has ``product-item``): their text
  tokens, first named link and SKU attribute;
* all text tokens of the page (for product detail pages);
* same-site menu links under ``nav``, ``header`` or ``.navigation``;
* counts of the six card layouts the shop has used.

Text tokens are text nodes with entities decoded, stripped of Unicode
whitespace; empty ones, scripts, styles and comments are left out.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT = frozenset(("script", "style"))
LIST_SCOPE = frozenset(("ul", "ol", "menu", "table", "html"))
NAV_TAGS = frozenset(("nav", "header"))


class _Element:
    __slots__ = ("tag", "classes", "card", "link", "nav", "grid", "nav_link")

    def __init__(self, tag, classes, parent):
        self.tag = tag
        self.classes = classes
        self.card = None
        self.link = None
        self.nav_link = None
        inherited_nav = parent.nav if parent is not None else False
        self.nav = inherited_nav or tag in NAV_TAGS or "navigation" in classes
        inherited_grid = parent.grid if parent is not None else False
        self.grid = inherited_grid or "products-grid" in classes


class PageReader(HTMLParser):
    """Reads one page; results are in the attributes after ``read``."""

    def __init__(self, origin: str = "", cards: bool = True, tokens: bool = False,
                 nav: bool = False, layout: bool = False):
        super().__init__(convert_charrefs=True)
        self.origin = origin
        self.want_cards, self.want_tokens, self.want_nav, self.want_layout = cards, tokens, nav, layout
        self.stack: list[_Element] = []
        self.cards: list[dict] = []
        self.tokens: list[str] = []
        self.nav_links: list[tuple[str, str]] = []
        self.layout = dict(li_item_product=0, li_product_item=0, div_product_item=0,
                           sku_attr=0, grid_item=0, product_product_item=0)
        self._card = None
        self._nav_link = None

    # structure ---------------------------------------------------------
    def _top(self):
        return self.stack[-1] if self.stack else None

    def _pop_to(self, index: int) -> None:
        while len(self.stack) > index:
            self._close(self.stack.pop())

    def _close(self, el: _Element) -> None:
        if el.link is not None and self._card is not None and el.link is self._card.get("_open_link"):
            self._finish_link(self._card)
        if el.nav_link is not None and el.nav_link is self._nav_link:
            self._finish_nav_link()
        if el.card is not None:
            card = el.card
            self._finish_link(card)
            card.pop("_open_link", None)
            self.cards.append(card)
            self._card = None

    def _finish_link(self, card: dict) -> None:
        link = card.pop("_open_link", None)
        if link is None:
            return
        if card["name"] is None and link["parts"]:
            card["name"] = "".join(link["parts"])
            card["product_url"] = link["href"] if ".html" in link["href"] else ""

    def _finish_nav_link(self) -> None:
        link = self._nav_link
        self._nav_link = None
        text = "".join(link["parts"]).strip()
        href = link["href"]
        if text and (href.startswith("/") or (self.origin and self.origin in href)):
            self.nav_links.append((href, text))

    def _start(self, tag: str, attrs, void: bool) -> None:
        attr = {k: (v if v is not None else "") for k, v in attrs}
        classes = frozenset(attr.get("class", "").split())
        if tag == "li":
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.stack[i].tag
                if t == "li":
                    self._pop_to(i)
                    break
                if t in LIST_SCOPE:
                    break
        parent = self._top()
        el = _Element(tag, classes, parent)
        if self.want_layout:
            lay = self.layout
            if "product-item" in classes:
                if tag == "li":
                    lay["li_product_item"] += 1
                    if "item" in classes and "product" in classes:
                        lay["li_item_product"] += 1
                if tag == "div":
                    lay["div_product_item"] += 1
                if "product" in classes:
                    lay["product_product_item"] += 1
            if "data-product-sku" in attr:
                lay["sku_attr"] += 1
            if "item" in classes and parent is not None and parent.grid:
                lay["grid_item"] += 1
        card = self._card
        if card is not None and "data-product-sku" in attr and card["sku_attr"] is None:
            card["sku_attr"] = attr["data-product-sku"]
        if tag == "a":
            # a new link ends one that was left open
            if card is not None:
                self._finish_link(card)
            if self._nav_link is not None:
                self._finish_nav_link()
            href = attr.get("href", "")
            if card is not None and card.get("_open_link") is None and card["name"] is None and not void:
                el.link = {"href": href, "parts": []}
                card["_open_link"] = el.link
            if self.want_nav and el.nav and self._nav_link is None and not void:
                el.nav_link = {"href": href, "parts": []}
                self._nav_link = el.nav_link
        if void:
            return
        if tag == "li" and "product-item" in classes and self.want_cards:
            if card is not None:
                # a card nested in a card ends the outer one
                for i in range(len(self.stack) - 1, -1, -1):
                    if self.stack[i].card is card:
                        self._pop_to(i)
                        break
            el.card = {"sku_attr": None, "name": None, "product_url": "", "tokens": []}
            self._card = el.card
        self.stack.append(el)

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, tag in VOID)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i)
                return

    def handle_data(self, data):
        top = self._top()
        if top is not None and top.tag in RAW_TEXT:
            return
        if self._nav_link is not None:
            self._nav_link["parts"].append(data)
        token = data.strip()
        if not token:
            return
        if self.want_tokens:
            self.tokens.append(token)
        card = self._card
        if card is not None:
            card["tokens"].append(token)
            link = card.get("_open_link")
            if link is not None:
                link["parts"].append(token)

    def read(self, body: str) -> "PageReader":
        self.feed(body)
        self.close()
        self._pop_to(0)
        if self._nav_link is not None:
            self._finish_nav_link()
        return self


def card_sku(card: dict) -> str:
    """The SKU attribute if non-empty, else the token after the first ``sku`` token."""
    attr = card["sku_attr"]
    if attr:
        return attr
    tokens = card["tokens"]
    for i, t in enumerate(tokens):
        if t.lower() == "sku":
            return tokens[i + 1] if i + 1 < len(tokens) else ""
    return ""


def origin_of(url: str) -> str:
    """``https://host/path`` -> ``https://host``."""
    if not url or "://" not in url:
        return ""
    scheme, rest = url.split("://", 1)
    return f"{scheme}://{rest.split('/', 1)[0]}"
