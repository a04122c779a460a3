"""Escaped text rendered into listing markup is extracted unchanged."""

from __future__ import annotations

import html

from hypothesis import given, settings
from hypothesis import strategies as st

from polltally.functions.html import page_elements

text = st.text(alphabet=st.sampled_from(list("ab 09&<>\"'\n\t　😀→🥇%;#x")), max_size=30)
post = st.tuples(text, text, text, text)


def render(name, handle, body, time):
    return (f'<div class="post"><a class="user_link"><img alt="{html.escape(name)}">'
            f'<strong>{html.escape(name)}</strong> <span class="status_name">{html.escape(handle)}</span></a>'
            f'<p class="tweet tweet--long">{html.escape(body)}</p>'
            f'<span class="status"><a href="/s">{html.escape(time)}</a></span></div>\n')


@settings(max_examples=200, deadline=None)
@given(st.lists(post, max_size=6))
def test_round_trip(posts):
    page = ('<html><head><script>var s = "</p><div class=\\"tweet\\">";</script></head><body>'
            '<div class="ad"><p>Ad</p>' + "".join(render(*p) for p in posts) + "</body></html>")
    bodies, authors, times = page_elements(page)
    assert bodies == [p[2] for p in posts]
    assert authors == [(p[0], p[1]) for p in posts]
    assert times == [p[3] for p in posts]
