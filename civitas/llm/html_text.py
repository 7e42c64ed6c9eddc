"""Take the main text out of web pages by comparing neighbouring pages.

A site repeats its menus, notices and footers on page after page.  So each
page is paired with the page of the same host whose URL path is nearest, their
text lines are aligned by longest common subsequence, and shared lines go.
What HTML itself settles needs no comparison: lines inside ``article`` or
``main`` are the page's own even when other pages repeat them, and elements
made for navigation, adverts, forms or scripts never count as text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGES_PER_RUN = 500  # pages of one host, in order of their paths, that one task compares
NEIGHBOURS = 4
COPY_SHARE = 0.8  # a neighbour that shares more than this of a page's text is a copy of it

MAIN = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "dialog", "menu", "button", "select", "textarea", "head", "script", "style",
         "noscript", "template", "iframe", "svg", "object"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
# Class names and ids, made of these words alone, that name parts beside the main text.
ASIDE_NAMES = re.compile(r"(?:(?:^|[_-])(?:ads?|advert\w*?|sponsor\w*?|promo\w*?|banner|nav|navbar|menu|breadcrumbs?|sidebar|footer|"
                         r"cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|comments?|"
                         r"disqus)(?=$|[_-]))+", re.I)
NAMED_BY_ID = {"div", "ul"}  # the ids of headings, sections and others are link targets
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# An opening tag of the key ends an open element of these kinds, as browsers do.
CLOSES = {"li": {"li"}, "p": {"p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


class PageLines(HTMLParser):
    """Splits a page into lines of text, each with the part it stands in:
    ``main``, ``aside`` or ``open`` (nothing says which).

    A form, or a name such as ``banner``, may also wrap the whole page.  So
    ``article`` and ``main`` count inside it, and if a page has no text but
    in such wrappers, that text is ``open``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, str]] = []
        self.elements: list[tuple[str, str]] = []
        self.text: list[str] = []

    @classmethod
    def of(cls, html: str | None) -> list[tuple[str, str]]:
        page = cls()
        page.feed(html or "")
        page.close()
        page._end_line()
        wrapped = "aside" if any(part in ("main", "open") for part, _ in page.lines) else "open"
        return [(wrapped if part == "wrapped" else part, text) for part, text in page.lines]

    def _part(self) -> str:
        return self.elements[-1][1] if self.elements else "open"

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.lines.append((self._part(), text))

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_line()
        if tag in VOID:
            return
        if self.elements and self.elements[-1][0] in CLOSES.get(tag, ()):
            self.elements.pop()
        part, own = self._part(), dict(attributes)
        names = (own.get("class") or "").split() + ([own.get("id") or ""] if tag in NAMED_BY_ID else [])
        named = tag not in {"html", "body"} and any(map(ASIDE_NAMES.fullmatch, names))
        if (part == "aside" or tag in ASIDE or own.get("role") in ASIDE_ROLES or "hidden" in own
                or tag == "header" and part != "main"):
            part = "aside"
        elif tag in MAIN and part != "main":
            # Inside an article, what a wrapper holds are teasers or comments.
            part = "wrapped" if part == "wrapped" and any(t == "article" for t, _ in self.elements) else "main"
        elif tag == "form" or named:
            part = "wrapped"
        if tag in INLINE and part != self._part():
            self._end_line()
        self.elements.append((tag, part))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        open_at = next((i for i in range(len(self.elements) - 1, -1, -1) if self.elements[i][0] == tag), None)
        if tag not in INLINE or open_at is not None and self.elements[open_at][1] != self._part():
            self._end_line()
        # An inline end tag never closes a block around it.
        if open_at is not None and (tag not in INLINE or all(t in INLINE for t, _ in self.elements[open_at:])):
            del self.elements[open_at:]

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``."""
    start = 0
    while start < min(len(own), len(other)) and own[start] == other[start]:
        start += 1
    left, right = own[start:], other[start:]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left) - 1, -1, -1):
        for j in range(len(right) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if left[i] == right[j] else max(best[i + 1][j], best[i][j + 1])
    shared, i, j = set(range(start)), 0, 0
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            shared.add(start + i)
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
    return shared


def _path(url: str | None) -> list[tuple[int, str]]:
    """The path of a URL in parts; numbers in it compare as numbers."""
    path = re.sub(r"^[^:/?#]+://[^/?#]*|[?#].*$", "", url or "", flags=re.S).rstrip("/")
    return [(int(x), "") if x.isdecimal() else (-1, x) for x in re.split(r"(\d{1,18})", path)]


def _place(url: str | None, page_id: int | None) -> str:
    """Sorts the pages of a host by path, then by id."""
    path = "\0".join(text if number < 0 else f"{number:018d}" for number, text in _path(url))
    return f"{path}\0\0{(-1 if page_id is None else page_id) + (1 << 63):020d}"


def _nearness(left: list, right: list) -> tuple[int, int]:
    """Smaller is nearer: fewest parts after the first difference, then the
    smallest step where two numbers differ."""
    same = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), min(len(left), len(right)))
    step = abs(left[same][0] - right[same][0]) if same < min(len(left), len(right)) else 0
    return max(len(left), len(right)) - same, step


def main_text(lines: list[tuple[str, str]], neighbours: list[list[tuple[str, str]]]) -> str:
    """The main text of a page, given its lines and those of its neighbours, nearest first.

    ``main`` lines stay, and so do ``open`` lines that a neighbour doesn't
    share.  If no neighbour can tell, ``open`` lines go only where ``main``
    lines hold most of the text.
    """
    main = [text for part, text in lines if part == "main"]
    own = [text for part, text in lines if part == "open"]
    main_size, own_size = sum(map(len, main)), sum(map(len, own))
    shared, compared = set(), False
    for neighbour in filter(None, neighbours if own else []):
        found = shared_lines(own, [text for part, text in neighbour if part == "open"])
        theirs = {text for part, text in neighbour if part == "main"}
        same = sum(len(own[i]) for i in found) + sum(len(text) for text in main if text in theirs)
        if same <= COPY_SHARE * (main_size + own_size):
            compared = True
            if found:
                shared = found
                break
    if not compared and main_size > own_size:
        shared = set(range(len(own)))
    kept, place = [], 0
    for part, text in lines:
        if part == "main" or part == "open" and place not in shared:
            kept.append(text)
        place += part == "open"
    return " ".join(kept)


def host_runs(pages: DataFrame) -> dict[str, list[tuple[str, str, str]]]:
    """Where to cut the hosts that have more than ``PAGES_PER_RUN`` pages.

    ``pages`` has ``page_id``, ``url`` and ``host``.  Each cut has the place of
    the first page after it, of the first of the ``NEIGHBOURS`` pages before
    it, and of the last of as many pages after it.
    """
    size, beside = PAGES_PER_RUN, NEIGHBOURS

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_place(url, page_id) for page_id, url in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(found, pa.string())], ["host", "place"])

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first and last pages of each run, in order."""
        host, run = None, []

        def ends() -> pa.RecordBatch:
            kept = [i for i in range(len(run)) if i < beside or i >= len(run) - beside]
            return pa.RecordBatch.from_pydict({"host": [host] * len(kept), "place": [run[i] for i in kept], "first": [i == 0 for i in kept]})

        for batch in batches:
            for own, place in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if run and (own != host or len(run) == size):
                    yield ends()
                    run = []
                host = own
                run.append(place)
        if run:
            yield ends()

    large = pages.groupBy("host").count().where(F.col("count") > size).select("host")
    ordered = (pages.join(F.broadcast(large), "host", "left_semi").select("page_id", "url", "host")
               .mapInArrow(places, "host string, place string")
               .repartitionByRange("host", "place").sortWithinPartitions("host", "place"))
    found: dict[str, list[tuple[str, bool]]] = {}
    for host, place, first in ordered.mapInArrow(edges, "host string, place string, first boolean").collect():
        found.setdefault(host, []).append((place, first))
    cuts = {}
    for host, ends in found.items():
        ends.sort()
        cuts[host] = [(place, ends[max(0, i - beside)][0], ends[min(len(ends), i + beside) - 1][0])
                      for i, (place, first) in enumerate(ends) if first and i]
    return cuts


def runs_of(place: str, cuts: list[tuple[str, str, str]]) -> list[int]:
    """The run a page lies in, then those that need it as a neighbour."""
    own = bisect_right(cuts, place, key=lambda cut: cut[0])
    before, after = own, own
    while before and place <= cuts[before - 1][2]:
        before -= 1
    while after < len(cuts) and place >= cuts[after][1]:
        after += 1
    return [own, *range(before, own), *range(own + 1, after + 1)]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url`` and ``text``: character references decoded,
    white space in a block turned into one space, blocks joined by one space.
    A null or empty page gives an empty text; a page without a neighbour, or
    whose neighbours are all copies of it, keeps all lines that HTML does not
    set aside, or only its ``article`` and ``main`` if they hold most of them; repeated rows are returned each.  Hosts with many pages are cut
    into runs of a few hundred in order of their paths; the pages beside a cut
    go to both sides, so the result is the same as without cuts.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                lines = [PageLines.of(html.as_py()) for html in rows.column(2)]
                # Lines set aside are dropped here already; only the others go on.
                kept = [[x for x in page if x[0] != "aside"] for page in lines]
                places = [_place(url, page_id) for page_id, url in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist())]
                runs = [runs_of(place, cuts.get(host, [])) for place, host in zip(places, rows.column(3).to_pylist())]
                sent = [(i, run, run == own[0]) for i, own in enumerate(runs) for run in own]
                yield pa.RecordBatch.from_pydict({
                    "page_id": rows.column(0), "url": rows.column(1), "host": rows.column(3), "place": pa.array(places, pa.string()),
                    "parts": pa.array([[p for p, _ in page] for page in kept], pa.list_(pa.string())),
                    "lines": pa.array([[t for _, t in page] for page in kept], pa.list_(pa.string())),
                }).take(pa.array([i for i, _, _ in sent], pa.int32())).append_column(
                    "run", pa.array([run for _, run, _ in sent], pa.int32())).append_column(
                    "own", pa.array([own for _, _, own in sent], pa.bool_()))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        paths = [_path(url) for url in rows["url"]]
        order = sorted(range(len(rows)), key=rows["place"].iat.__getitem__)
        lines = [list(zip(a, b)) for a, b in zip(rows["parts"], rows["lines"])]
        texts = [""] * len(rows)
        for at, i in enumerate(order):
            if not rows["own"].iat[i]:
                continue
            beside = order[max(0, at - NEIGHBOURS):at] + order[at + 1:at + 1 + NEIGHBOURS]
            beside.sort(key=lambda j: _nearness(paths[i], paths[j]))
            texts[i] = main_text(lines[i], [lines[j] for j in beside[:NEIGHBOURS]])
        return rows[["page_id", "url"]].assign(text=texts)[rows["own"]]

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://(?:[^@/?#]*@)?(?:www\.)?([^:/?#]*)", 1))
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))
    cuts = host_runs(rows.drop("html"))
    lines = rows.mapInArrow(split, "page_id bigint, url string, host string, place string, parts array<string>, lines array<string>, "
                                   "run int, own boolean")
    return lines.repartition("host", "run").groupBy("host", "run").applyInPandas(compare, "page_id bigint, url string, text string")
