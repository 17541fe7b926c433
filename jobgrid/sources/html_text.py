"""Small HTML helpers run inside Spark tasks (Python standard library only).

`parse` builds a light element tree with `html.parser`, tolerating unclosed tags the way a
forgiving tree builder does: an end tag closes the most recent open element of that name, and
an end tag with no open match is ignored. Script and style content is raw text, so markup-like
text inside them never opens elements. Entities are decoded in text. The tree is walked with an
explicit stack, so pages may nest to any depth.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
HIDDEN = {"script", "style", "nav", "footer", "header"}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def cls(self) -> str:
        return self.attrs.get("class") or ""

    def iter(self):
        """Descendant elements in document order."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def strings(self, skip=()):
        """Text nodes in document order, leaving out subtrees whose tag is in `skip`."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, str):
                    yield child
                elif isinstance(child, Element) and child.tag not in skip:
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()


class _Marker:
    """A comment or declaration: not text, but it separates the text around it."""

    __slots__ = ()


_MARK = _Marker()


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_comment(self, data):
        self.stack[-1].children.append(_MARK)

    def handle_decl(self, decl):
        self.stack[-1].children.append(_MARK)

    def handle_pi(self, data):
        self.stack[-1].children.append(_MARK)

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.children and isinstance(parent.children[-1], str):
            parent.children[-1] += data
        else:
            parent.children.append(data)


def parse(html: str) -> Element:
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def visible_text(html: str) -> str:
    """Text nodes outside script/style/nav/footer/header, each stripped, joined by a space."""
    root = parse(html)
    pieces = (s.strip() for s in root.strings(HIDDEN))
    return " ".join(p for p in pieces if p)


def element_text(el: Element | None, sep: str = "") -> str:
    if el is None:
        return ""
    pieces = (s.strip() for s in el.strings())
    return sep.join(p for p in pieces if p)


def _first(card: Element, tests) -> Element | None:
    """First descendant matching the first selector (in order) that matches anything."""
    for test in tests:
        for el in card.iter():
            if test(el):
                return el
    return None


def _cls_has(el: Element, word: str, any_case: bool = False) -> bool:
    c = el.cls()
    return (word.lower() in c.lower()) if any_case else (word in c)


def cards(root: Element) -> list[Element]:
    """Job cards: article.jobTuple, else div.jobTuple, else div[data-job-id]."""
    for test in (lambda e: e.tag == "article" and _cls_has(e, "jobTuple"),
                 lambda e: e.tag == "div" and _cls_has(e, "jobTuple"),
                 lambda e: e.tag == "div" and "data-job-id" in e.attrs):
        found = [e for e in root.iter() if test(e)]
        if found:
            return found
    return []


def card_fields(card: Element) -> dict:
    """The posting fields of one card with the collector's selector fallbacks and defaults."""
    title_el = _first(card, [lambda e: e.tag == "a" and _cls_has(e, "title"),
                             lambda e: e.tag == "a" and "title" in e.attrs])
    company_el = _first(card, [lambda e: e.tag == "a" and _cls_has(e, "comp-name"),
                               lambda e: e.tag == "span" and _cls_has(e, "comp-name"),
                               lambda e: e.tag == "a" and _cls_has(e, "company", True)])
    exp_el = _first(card, [lambda e: _cls_has(e, "exp", True)])
    sal_el = _first(card, [lambda e: _cls_has(e, "sal", True)])
    desc_el = _first(card, [lambda e: _cls_has(e, "job-desc", True)])
    tags_el = _first(card, [lambda e: e.tag == "ul" and _cls_has(e, "tag", True)])
    title = element_text(title_el)
    company = element_text(company_el) if company_el is not None else "Unknown"
    return {
        "title": title,
        "url": title_el.attrs.get("href", "") if title_el is not None else "",
        "company": company,
        "experience_raw": element_text(exp_el),
        "salary_raw": element_text(sal_el) if sal_el is not None else "Not Disclosed",
        "skills_raw": element_text(tags_el, ", "),
        "description_raw": element_text(desc_el),
        "status": "rejected" if (not title or not company) else "ok",
    }


def page_cards(html: str) -> list[dict]:
    return [dict(position=i, **card_fields(c)) for i, c in enumerate(cards(parse(html)))]
