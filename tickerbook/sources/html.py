"""A minimal element tree over the standard library's `html.parser`.

Only what the page extractors need: elements with attributes and children in
document order, text nodes, and a few lookups.  All elements of a page stand in one
list in document order, of which each element's descendants are a slice.  No third-party HTML library is
available on the executors, and the landed pages are machine-generated markup.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
             "source", "track", "wbr"}
# Tags closed implicitly when a sibling of the same tag opens.
SELF_CLOSING_SIBLINGS = {"li", "tr", "td", "th", "p", "option"}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "page", "begin", "end")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.page: list = [] if parent is None else parent.page
        self.page.append(self)
        self.begin = len(self.page)
        self.end: int | None = None  # not closed: all that follow are inside

    def get(self, name: str, default=None):
        return self.attrs.get(name, default)

    @property
    def classes(self) -> set:
        return set((self.attrs.get("class") or "").split())

    def iter(self):
        """Descendant elements in document order (not including self)."""
        return iter(self.page[self.begin:self.end])

    def find_all(self, tag: str | None = None, cls: str | None = None, **attrs):
        for el in self.iter():
            if tag is not None and el.tag != tag:
                continue
            if cls is not None and cls not in el.classes:
                continue
            if any(el.attrs.get(k) != v for k, v in attrs.items()):
                continue
            yield el

    def find(self, tag: str | None = None, cls: str | None = None, **attrs):
        return next(self.find_all(tag, cls, **attrs), None)

    def child_elements(self, tag: str | None = None):
        return [c for c in self.children if isinstance(c, Element) and (tag is None or c.tag == tag)]

    def text_pieces(self, skip=None) -> list[str]:
        """Text nodes under this element in order; `skip(el)` prunes subtrees."""
        out: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif skip is None or not skip(node):
                stack.extend(reversed(node.children))
        return out

    def text(self, skip=None) -> str:
        return "".join(self.text_pieces(skip))

    def has_ancestor(self, pred, stop: "Element | None" = None) -> bool:
        node = self.parent
        while node is not None and node is not stop:
            if pred(node):
                return True
            node = node.parent
        return False


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#root", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        top = self.stack[-1]
        if tag in SELF_CLOSING_SIBLINGS and top.tag == tag and len(self.stack) > 1:
            self.close_from(-1)
            top = self.stack[-1]
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, top)
        top.children.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)
        else:
            el.end = el.begin

    def handle_startendtag(self, tag, attrs):
        top = self.stack[-1]
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, top)
        el.end = el.begin
        top.children.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self.close_from(i)
                return

    def close_from(self, i):
        for el in self.stack[i:]:
            el.end = len(el.page)
        del self.stack[i:]

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Element:
    """Parse markup into an element tree rooted at a `#root` element."""
    b = _Builder()
    b.feed(html or "")
    b.close()
    return b.root
