"""Prices on pages whose classes were renamed, measured where the price is known."""

from __future__ import annotations

import re
from tickmill.functions.page_places import _PlacedElements
from tickmill.plans.lost_prices import lost_page_prices


def test_archive_with_odd_rows(spark, odd):
    rows = lost_page_prices(spark, odd).collect()
    assert len({r.fetch_id for r in rows}) == len(rows)
    assert all(re.search(r"\d", r.price_text) for r in rows if r.price is not None)


def test_ordinary_pages_are_read_as_by_the_standard_tokenizer():
    """Pages made up for the test, whose markup needs no tokenizer of its own."""
    pages = ['<!doctype html><p CLASS="a b" id=""> 1<p>2<br/>&amp;<svg><g class="a"/></svg><!-- <i> --></b>',
             'x<script>"<b class=\'a\'>3</b>"</script><td class="a">4<b>5<i>6</b>7</i></td><style></style>8']
    for html in pages:
        ordinary, standard = _PlacedElements(), _PlacedElements()
        assert ordinary._read_ordinary(html) == ("<i>" not in html.partition("<!--")[2])
        standard.feed(html)
        standard.close()
        ordinary = _PlacedElements()
        ordinary.read(html)
        for name in ("classes", "starts", "ends", "text", "places"):
            assert getattr(ordinary, name) == getattr(standard, name)
