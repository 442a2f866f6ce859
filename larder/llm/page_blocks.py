"""Cut web pages into blocks of text, each with the tags it stands in."""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Tags that don't end a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Tags whose content isn't shown as text.
HIDDEN = set("head title script style template noscript svg math iframe object canvas audio video".split())
#: Tags without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Tags that end where a sibling, or any block in the case of p, begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr"}}
CLOSED_BY |= {"td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
NAMES = re.compile("[A-Za-z]+")


#: Different names of open tags, classes, ids and roles that a path may hold; further ones inside say little.
MOST_NAMES = 200


class PageBlocks(HTMLParser):
    """The blocks of a page: (path, text, share of the text in links).

    A path holds the names of the open tags and the words of their class, id and
    role, each once. White space in a text is one space. Broken markup is read as
    far as it goes, in time that grows with the page and not with how many tags
    are left open: blocks share the path of the tag that they stand in, and the
    place of each open tag is known by its name.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], str, float]] = []
        self._open: list[tuple[str, tuple[str, ...]]] = []  # tags, each with the path inside it
        self._places: dict[str, list[int]] = {}
        self._outer: list[int] = []  # places of open tags that aren't inline
        self._text: list[str] = []
        self._linked = self._hidden = self._links = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _path(self) -> tuple[str, ...]:
        return self._open[-1][1] if self._open else ()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._path(), text, min(1.0, self._linked / len(text))))
        self._text, self._linked = [], 0

    def _pop(self, to: int) -> None:
        while len(self._open) > to:
            tag, _ = self._open.pop()
            self._places[tag].pop()
            if tag not in INLINE:
                self._outer.pop()
            self._hidden -= tag in HIDDEN
            self._links -= tag == "a"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
            return
        if tag not in INLINE:
            self._end_block()
            if self._outer:
                around = self._open[self._outer[-1]][0]
                if around == "p" or tag in CLOSED_BY.get(around, ()):
                    self._pop(self._outer[-1])
            if tag == "body":
                self._pop(0)
        if tag not in VOID:
            path = self._path()
            if tag not in INLINE:
                names = [tag]
                for key, value in attrs:
                    if value and key in ("class", "id", "role"):
                        names += ["." + name.lower() for name in NAMES.findall(value)]
                new = [name for name in dict.fromkeys(names) if name not in path]
                if new and len(path) < MOST_NAMES:
                    path = (*path, *new)[:MOST_NAMES]
                self._outer.append(len(self._open))
            self._places.setdefault(tag, []).append(len(self._open))
            self._open.append((tag, path))
            self._hidden += tag in HIDDEN
            self._links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        places = self._places.get(tag)
        # An inline tag isn't closed from within a block inside it.
        if places and (tag not in INLINE or not self._outer or places[-1] > self._outer[-1]):
            self._pop(places[-1])

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            if self._links:
                self._linked += len(data.strip())
