"""Element lists of a fetched listing page.

A small tree builder over the standard library's tokenizer, recovering
malformed markup the way browsers do for the cases listing pages show: void
tags, unclosed paragraphs closed by a block element, stray end tags ignored,
script text not parsed as markup, and character references decoded.

For one page it returns, in document order:

* ``bodies``: the text of every element whose class has the token ``tweet``;
* ``authors``: for every element with class token ``user_link``, the text of
  its ``strong`` descendants and of its ``status_name`` descendants;
* ``times``: for every element with class token ``status``, the text of its
  ``a`` descendants (untrimmed here).

Text is all descendant text joined with no separator; tags add nothing.
Line ends read as LF, as in any HTML document: CRLF and a lone CR are one LF
each. A CR written as a character reference stays.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements without content or end tag.
VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
})

# Start tags that close an open paragraph.
CLOSES_PARAGRAPH = frozenset({
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div",
    "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5",
    "h6", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section",
    "summary", "table", "ul", "dd", "dt",
})

# Elements that bound the search for an open paragraph or list item.
SCOPE_TAGS = frozenset({"button", "table", "td", "th", "caption", "html", "template", "object", "marquee"})

# HTML separates class names by ASCII white space only.
CLASS_SEPARATOR = re.compile(r"[ \t\n\f\r]+")

BODY_CLASS = "tweet"
AUTHOR_CLASS = "user_link"
HANDLE_CLASS = "status_name"
TIME_CLASS = "status"


class _Element:
    __slots__ = ("tag", "classes", "body", "name", "handle", "time")

    def __init__(self, tag: str, classes: frozenset):
        self.tag = tag
        self.classes = classes
        self.body = None
        self.name = None
        self.handle = None
        self.time = None


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Element] = []
        self.bodies: list[list[str]] = []
        self.authors: list[_Element] = []
        self.times: list[list[str]] = []

    def parse_html_declaration(self, i):
        # A browser reads ``<![`` as a comment that ends at the next ``>``.
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def _close_to(self, index: int) -> None:
        del self.stack[index:]

    def _open_index(self, tag: str, bounded: bool = True) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i].tag
            if t == tag:
                return i
            if bounded and t in SCOPE_TAGS:
                return -1
        return -1

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_PARAGRAPH:
            i = self._open_index("p")
            if i >= 0:
                self._close_to(i)
        if tag in ("li", "dd", "dt"):
            i = self._open_index(tag)
            if i >= 0:
                self._close_to(i)
        if tag == "a":
            i = self._open_index("a")
            if i >= 0:
                self._close_to(i)
        if tag in VOID_TAGS:
            return
        cls = ""
        for key, value in attrs:
            if key == "class":
                cls = value or ""
                break
        element = _Element(tag, frozenset(CLASS_SEPARATOR.split(cls)))
        if BODY_CLASS in element.classes:
            element.body = []
            self.bodies.append(element.body)
        if AUTHOR_CLASS in element.classes:
            element.name, element.handle = [], []
            self.authors.append(element)
        if TIME_CLASS in element.classes:
            element.time = []
            self.times.append(element.time)
        self.stack.append(element)

    def handle_startendtag(self, tag, attrs):
        # A self-closing slash means nothing on a non-void element.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        i = self._open_index(tag, bounded=False)
        if i >= 0:
            self._close_to(i)

    def handle_data(self, data):
        in_strong = in_handle = in_link = False
        # Walk from the innermost element outwards so that each collecting
        # element knows whether the text sits inside a strong, a handle or a link.
        for element in reversed(self.stack):
            if element.body is not None:
                element.body.append(data)
            if element.name is not None:
                if in_strong:
                    element.name.append(data)
                if in_handle:
                    element.handle.append(data)
            if element.time is not None and in_link:
                element.time.append(data)
            if element.tag == "strong":
                in_strong = True
            elif element.tag == "a":
                in_link = True
            if HANDLE_CLASS in element.classes:
                in_handle = True


def page_elements(html: str) -> tuple[list[str], list[tuple[str, str]], list[str]]:
    """(bodies, authors as (name, handle), times) of one page."""
    parser = _PageParser()
    parser.feed(html.replace("\r\n", "\n").replace("\r", "\n"))
    parser.close()
    bodies = ["".join(parts) for parts in parser.bodies]
    authors = [("".join(a.name), "".join(a.handle)) for a in parser.authors]
    times = ["".join(parts) for parts in parser.times]
    return bodies, authors, times
