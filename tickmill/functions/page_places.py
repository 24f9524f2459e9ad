"""Where numbers stand on a page, told without class names: by tags, order and the text before them."""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

from tickmill.functions.html_text import NUMBER_TEXT, PageElements, class_matches

# Ship this module's code to Python workers, so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DIGITS = re.compile(r"\d+")
# Different marks that a task counts before it passes them on.
_HELD = 100_000


class _PlacedElements(PageElements):
    """Notes the place of every element: the tags around it, its number among its kind, the text before."""

    def __init__(self, scripts: bool = False):
        super().__init__(scripts)
        self.places: list[tuple[list[str], int, int]] = []
        self.siblings: dict[tuple[int, str], int] = {}

    def place(self, tag):
        key = (self.open[-1] if self.open else -1, tag)
        nth = self.siblings[key] = self.siblings.get(key, 0) + 1
        self.places.append(([*self.open_tags[-3:], tag], nth, len(self.pieces)))

    def before(self, piece: int) -> str:
        """The end of the last text before a piece, its numbers written as 0."""
        while piece:
            piece -= 1
            if piece not in self.code and (text := self.pieces[piece].strip()):
                return _DIGITS.sub("0", text[-30:])
        return ""


def placed_numbers(html: str, selector: str) -> tuple[bool, list[tuple[bool, str, list[str]]]]:
    """Whether an element has the selector's class, and every element whose text can be a number.

    Each comes with whether it is the first with that class, its text, and marks of its place.
    """
    page = _PlacedElements()
    page.read(html)
    chosen = next((i for i, c in enumerate(page.classes) if c is not None and class_matches(c, selector)), None)
    whole, match = page.text, NUMBER_TEXT.fullmatch
    numbers: list[tuple[bool, str, list[str]]] = []
    for i, (start, end) in enumerate(zip(page.starts, page.ends)):
        end = len(whole) if end is None else end
        if end > start and match(whole, start, end) and _DIGITS.search(whole, start, end):
            tags, nth, piece = page.places[i]
            path, text = "/".join(tags), whole[start:end]
            numbers.append((i == chosen, text, [
                f"path {path}", f"place {path} {nth}", f"after {page.before(piece)}",
                f"number {len(numbers)}", f"dollar {'$' in text}"]))
    return chosen is not None, numbers


def read_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Numbers on pages without the selector's class, and counts of marks on readable pages.

    Rows of the first kind have fetch_id, feed, nth, text and marks; a page without numbers has one without
    text.  The others have feed, mark, prices and others: how often a price and another number has the
    mark.  The mark `all` counts every number.
    """
    columns = ["fetch_id", "feed", "nth", "text", "marks", "mark", "prices", "others"]
    held: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0])

    def counted() -> pd.DataFrame:
        return pd.DataFrame([(None, feed, None, None, None, mark, *n) for (feed, mark), n in held.items()],
                            columns=columns)

    for batch in batches:
        lost = []
        for fetch_id, feed, selector, html in zip(batch.fetch_id, batch.feed, batch.selector, batch.html):
            found, numbers = placed_numbers(html, selector)
            if not found:
                lost += [(fetch_id, feed, i, text, marks, None, None, None) for i, (_, text, marks)
                         in enumerate(numbers or [(False, None, [])])]
            elif any(is_price for is_price, _, _ in numbers):
                for is_price, _, marks in numbers:
                    for mark in ["all", *marks]:
                        held[feed, mark][not is_price] += 1
        if lost:
            yield pd.DataFrame(lost, columns=columns)
        if len(held) > _HELD:
            yield counted()
            held.clear()
    yield counted()
