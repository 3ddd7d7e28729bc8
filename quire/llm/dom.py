"""Web pages as trees of block elements, with the features that tell an article from the rest."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
UNSEEN = frozenset("head title script style noscript template svg math iframe object canvas audio video map".split())
#: Start tags that leave a head open; any other one ends it, as its end tag may be omitted.
IN_HEAD = frozenset("html head base basefont bgsound link meta title style script noscript noframes template".split())
#: Elements that end when one of the given elements starts, unless a container stands between.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
ENDING = frozenset().union(*ENDED_BY.values())
HOLDERS = frozenset("ul ol dl table thead tbody tfoot select".split())

TAGS = {
    tag: number
    for number, tags in enumerate(
        "p|h1 h2 h3 h4 h5 h6|ul ol li dl dt dd|div|section|article|main|nav|header|footer|aside|form fieldset button select textarea|table thead tbody tr td th|blockquote pre figure figcaption|html body".split("|")
    )
    for tag in tags.split()
}
#: Tags and words in class, id and role attributes, by what they say about an element.
ROLES = {
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs topbar toolbar pager pagination tabs",
    "head": "header masthead logo branding",
    "foot": "footer foot colophon copyright legal contentinfo",
    "side": "sidebar aside side related recommended widget trending popular complementary",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay newsletter subscribe paywall",
    "ad": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner",
    "form": "form search login signup register contact",
    "talk": "comment comments reply replies discussion respond reviews thread",
    "content": "content article post entry story main text body prose",
}
ROLE_BIT = {word: 1 << k for k, words in enumerate(ROLES.values()) for word in words.split()}
N_TAGS, N_ROLES = max(TAGS.values()) + 1, len(ROLES)
CONTENT = 1 << list(ROLES).index("content")
FAR = 99  # steps to an element that isn't there


class PageTree(HTMLParser):
    """Block elements in page order, and their text in order with None between blocks.

    Element 0 stands for the page. Inline elements belong to the block around them. Open
    elements are closed where HTML says that they end, or at the end of the page.
    """

    def __init__(self, html: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.roles, self.labels = [""], [-1], [0], [1]
        self.texts: list[tuple[int, str | None]] = []
        self.link_chars = [0]
        self._open, self._unseen, self._links = [0], [], 0
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_head(tag)
        if tag in UNSEEN:
            self._unseen.append(tag)
        if self._unseen:
            return
        if tag in INLINE:
            self._links += tag == "a"
            return
        self.texts.append((self._open[-1], None))
        if tag in VOID:
            return
        self._end_implied(tag)
        named = dict(attrs)
        words = re.findall("[a-z]+", " ".join(named.get(k) or "" for k in ("class", "id", "role")).lower())
        role = 0
        for word in (tag, *words):
            role |= ROLE_BIT.get(word, 0)
        parent = self._open[-1]
        self._open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(parent)
        self.roles.append(role)
        self.labels.append({"0": 0, "1": 1}.get(named.get("data-keep"), self.labels[parent]))
        self.link_chars.append(0)
        self._links = 0

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_head(tag)
        if tag in VOID or not self._unseen and tag not in UNSEEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag in self._unseen:
                del self._unseen[self._unseen.index(tag) :]
        elif tag == "a":
            self._links = max(0, self._links - 1)
        elif tag not in INLINE:
            self._close_to(next((k for k in range(len(self._open) - 1, 0, -1) if self.tags[self._open[k]] == tag), None))

    def handle_data(self, data: str) -> None:
        if self._unseen == ["head"] and data.strip():
            self._unseen.clear()
        if not self._unseen and data:
            at = self._open[-1]
            self.texts.append((at, data))
            if self._links:
                self.link_chars[at] += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """In HTML anything that starts with ``<![`` is a comment up to the next ``>``."""
        return self.parse_bogus_comment(i, report)

    def _end_head(self, tag: str) -> None:
        if self._unseen == ["head"] and tag not in IN_HEAD or tag == "body" and self._unseen[:1] == ["head"]:
            self._unseen.clear()

    def _close_to(self, depth: int | None) -> None:
        if depth is not None:
            self.texts.append((self._open[-1], None))
            del self._open[depth:]
            self._links = 0

    def _end_implied(self, tag: str) -> None:
        if self.tags[self._open[-1]] == "p":
            self._close_to(len(self._open) - 1)
        if tag not in ENDING:
            return
        for depth in range(len(self._open) - 1, 0, -1):
            over = self.tags[self._open[depth]]
            if tag in ENDED_BY.get(over, ()):
                return self._close_to(depth)
            if over in HOLDERS:
                return

    def text(self, kept: np.ndarray) -> str:
        """The text of the kept elements: white space as one space, blocks joined by one."""
        return " ".join("".join(" " if t is None else t for at, t in self.texts if t is None or kept[at]).split())

    def features(self) -> np.ndarray:
        """A row for each element: text density, place, siblings, tag and attribute words."""
        n = len(self.tags)
        own, marks = [0] * n, [0] * n
        before, seen = [-1] * n, 0
        for at, text in self.texts:
            if text is not None:
                if before[at] < 0:
                    before[at] = seen
                own[at] += len(text)
                seen += len(text)
                marks[at] += text.count(".") + text.count(",")
        size, links, stops, below, children = own[:], self.link_chars[:], marks[:], [1] * n, [0] * n
        for k in range(n - 1, 0, -1):
            up = self.parents[k]
            size[up] += size[k]
            links[up] += links[k]
            stops[up] += stops[k]
            below[up] += below[k]
            children[up] += 1
            if before[k] >= 0 and (before[up] < 0 or before[k] < before[up]):
                before[up] = before[k]
        depth, place, around, largest, used = [0] * n, [0] * n, [0] * n, [1] * n, [0] * n
        for k in range(1, n):
            up = self.parents[k]
            depth[k], place[k] = depth[up] + 1, used[up]
            around[k] = around[up] | self.roles[up]
            used[up] += 1
            largest[up] = max(largest[up], size[k])
        # Steps up to the nearest element that says it holds the article, or something else.
        to_article, to_other = [FAR] * n, [FAR] * n
        for k in range(1, n):
            up, role = self.parents[k], self.roles[k]
            to_article[k] = 0 if role & CONTENT else min(FAR, to_article[up] + 1)
            to_other[k] = 0 if role & ~CONTENT else min(FAR, to_other[up] + 1)
        up = np.maximum(self.parents, 0)
        size, links, below, children = (np.array(x, float) for x in (size, links, below, children))
        tag = np.array([TAGS.get(t, N_TAGS) for t in self.tags])
        bits = 1 << np.arange(N_ROLES)
        numbers = [
            depth, np.log1p(size), np.log1p(own), links / np.maximum(size, 1), size / max(1, seen), np.log1p(size / below),
            np.array(stops) / np.maximum(size, 1), children, place, children[up], size / np.array(largest)[up],
            np.maximum(before, 0) / max(1, seen), np.log1p(size[up]), to_article, to_other,
        ]
        return np.column_stack([
            *numbers, tag[:, None] == np.arange(N_TAGS), tag[up][:, None] == np.arange(N_TAGS),
            np.array(self.roles)[:, None] & bits > 0, np.array(around)[:, None] & bits > 0,
        ]).astype(np.float64)
