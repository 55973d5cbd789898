"""Option pickers of listing pages: JSON in scripts that stand apart from the cards."""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

PICKER_TYPE = "text/x-selector"
PICKER_KEY = "#opciones-"
PACK_ATTRIBUTE = "presentacion"
LARGEST_INT = 2**31 - 1


class PickerPage(HTMLParser):
    """A page's product cards, as (product id, SKU), and the texts of its picker scripts."""

    def __init__(self, body: str):
        super().__init__(convert_charrefs=True)
        self.cards: list[tuple[str | None, str | None]] = []
        self.scripts: list[list[str]] = []
        self._in_picker = False
        self.feed(body)
        self.close()

    def handle_starttag(self, tag, attrs):
        attr = {name: value or "" for name, value in reversed(attrs)}
        if tag == "li" and "product-item" in attr.get("class", "").split():
            self.cards.append((attr.get("data-product-id"), attr.get("data-product-sku")))
        self._in_picker = tag == "script" and attr.get("type", "").strip().lower() == PICKER_TYPE
        if self._in_picker:
            self.scripts.append([])

    def handle_endtag(self, tag):
        self._in_picker = False

    def handle_data(self, data):
        if self._in_picker:
            self.scripts[-1].append(data)


def _part(value, key: str, kind: type):
    """``value[key]`` if that is of the given kind, else an empty one."""
    found = value.get(key) if isinstance(value, dict) else None
    return found if isinstance(found, kind) else kind()


def pack_sizes(picker: dict) -> set[int]:
    """The first number in the label of each of a picker's pack options."""
    sizes = set()
    for attribute in _part(_part(picker, "selector", dict), "atributos", list):
        if not isinstance(attribute, dict) or attribute.get("codigo") != PACK_ATTRIBUTE:
            continue
        for option in _part(attribute, "opciones", list):
            digits = re.search("[0-9]+", _part(option, "etiqueta", str))
            if digits and len(digits[0].lstrip("0")) <= 10 and int(digits[0]) <= LARGEST_INT:
                sizes.add(int(digits[0]))
    return sizes


def card_pack_options(body: str):
    """(position, product id, SKU, pack sizes in ascending order) of each card of a page."""
    page = PickerPage(body)
    sizes: dict[str, set[int]] = {}
    for script in page.scripts:
        try:
            pickers = json.loads("".join(script))
        except (ValueError, RecursionError):
            continue
        for key, picker in pickers.items() if isinstance(pickers, dict) else ():
            sizes.setdefault(key, set()).update(pack_sizes(picker))
    for position, (product, sku) in enumerate(page.cards, 1):
        found = sizes.get(PICKER_KEY + product, ()) if product is not None else ()
        yield position, product, sku, sorted(found)
