"""Threshold search against scoring everything; page rendering on small pages."""

import numpy as np
import pytest

from bagwatch.llm.html_text import render
from bagwatch.llm.threshold_search import search_block


@pytest.mark.parametrize("spread,dimensions", [(2, 3), (30, 16)])
def test_search_equals_scoring_everything(spread, dimensions):
    values = np.floor(np.random.default_rng(5).normal(size=(500, dimensions)) * spread)
    values[7] = 0
    ids = np.arange(500) * 2
    found = search_block(ids[:40], values[:40], ids, values, 20).to_pandas()
    for i in range(40):
        scores = values @ values[i]
        scores[i] = -np.inf
        best = np.lexsort((ids, -scores))[:20]
        rows = found[found.query_id == ids[i]]
        assert rows.vec_id.tolist() == ids[best].tolist() and rows.score.tolist() == scores[best].tolist()


@pytest.mark.parametrize(
    "source,text",
    [
        (None, ""),
        ("", ""),
        ("<p>a<p>b", "a\n\nb"),
        ("<ul><li>a<li>b</ul><ol start=3><li>c</ol>", "- a\n- b\n\n 3. c"),
        ("<table><tr><td>aa<td>b<tr><td>c<td>d</table>", "aa  b\nc   d"),
        ("x<script>'</p>'</script><div style='display:none'>no</div><b hidden>no</b> y &amp; z", "x y & z"),
        ("<pre>a  b\n c</pre>", "a  b\n c"),
        ("</div><td>loose</p", "loose</p"),
        ("<p title='the hidden gem'>a<p class=\"hidden md:block\">b<p style='overflow: hidden !important'>c", "a\n\nb\n\nc"),
        ("<p title='style=display:none'>a<p style='backface-visibility:hidden'>b<ol title='a start=5'><li>c</ol>", "a\n\nb\n\n 1. c"),
        ("a<b title=x HIDDEN>no</b><b class='y'hidden=''>no</b><b style=display:none>no</b><b style='top:0; Visibility : hidden'>no</b>", "a"),
        (f"<p>a<img alt='>' src=\"data:image/png;base64,{'A' * 200_000}\">b<p title=\"x\">c", "ab\n\nc"),
        ("<p it's>a<p \"x>b<p title='>'>c", "a\n\nb\n\nc"),
        ("<p title=\"x>a</p><p>b", "a\n\nb"),
        ("a<svg><style/><title/><path d='M0 0'/></svg>b<svg class='icon'/>c<p>d", "abc\n\nd"),
        ("a<div/>b<b hidden/>no</b><a href=/x/>c</a>", "a\nbc"),
    ],
)
def test_pages(source, text):
    assert render(source) == text
