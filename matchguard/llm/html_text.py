"""Main text of web pages by tag-path ratios.

A page becomes a list of text blocks, each with its path of block elements from the root.
Text length and punctuation are added up per path; a path's ratio is what its blocks hold
on average. Ratios are smoothed over neighbouring blocks, fused, and paths above a
threshold are content. The element that holds the content gives the article, of which
every block is kept, headings and one-word paragraphs too. An element inside the article whose id only
mentions page furniture has paths of its own, and their punctuation decides whether it stays.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
from pyspark.sql import DataFrame

from matchguard.llm.words import map_rows

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary"
    " table tbody td tfoot th thead tr ul".split())
#: Elements whose content is never text of the page.
RAW = frozenset("script style noscript template svg iframe textarea select title button object canvas"
                " annotation annotation-xml audio video xmp noembed noframes datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Page furniture by element, and by the words in an element's class, id or role.
FURNITURE = frozenset("nav aside footer form menu dialog head search".split())
FURNITURE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies disqus feedback footer form gdpr masthead menu modal nav navbar"
    " navigation newsletter notice notices notification outbrain overlay paywall popup promo promotion related replies"
    " reply respond search share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget"
    .split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are a part of a text, never all of it.
PARTS = HEADINGS | frozenset("p li dt dd ul ol dl pre blockquote figure figcaption caption address details summary"
                             " hgroup".split())
#: Furniture that is wrapped around the text only if it holds an article element, and furniture that often holds more prose than the article.
PLACED = frozenset("nav aside footer menu dialog head search header".split())
WORDY = frozenset("comment comments consent cookie cookies disqus gdpr notice related replies reply respond".split())
#: Elements that an opening tag ends, within the given boundaries.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>")
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
#: What an inline element with a furniture name holds if it is wrapped around the article.
WRAPPED = re.compile(r"<(?:article|main|h1)[\s>]", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: Ends the names of elements in the article that may be furniture.
DOUBT = "?"
PUNCTUATION = re.compile(r"[.,;:!?…،。、，！？；：]")


def named_words(attributes: str, names: tuple[str, ...] = ("class", "id", "role")) -> set[str]:
    """The words in an element's class, id and role, or in some of them."""
    return {w for m in NAMED.finditer(attributes) if m[1].lower() in names
            for w in re.split(r"[^a-z]+", (m[2] or m[3] or m[4] or "").lower())}


def only_mentions(attributes: str) -> bool:
    """Whether furniture words stand in the id alone and among others there, as in 'social-effects'.

    Ids inside an article are often made from its headings, so this tells little.
    """
    return (not HIDDEN.search(attributes) and FURNITURE_WORDS.isdisjoint(named_words(attributes, ("class", "role")))
            and not named_words(attributes, ("id",)) - {""} <= FURNITURE_WORDS)


def end_of_element(page: str, name: str, at: int) -> int | None:
    """Where the closing tag of an element opened before ``at`` ends, elements of its name inside it skipped."""
    depth = 1
    for tag in re.compile(rf"<(/?){re.escape(name)}(?=[\s/>])[^>]*>", re.I).finditer(page, at):
        depth += -1 if tag[1] else 1
        if not depth:
            return tag.end()
    return None


def is_furniture(name: str, attributes: str, inside_article: bool) -> bool:
    if name in FURNITURE or name == "header" and not inside_article:
        return True
    if not attributes or name in ("html", "body", "main", "article"):
        return False
    if HIDDEN.search(attributes):
        return True
    words = named_words(attributes)
    return bool(words & FURNITURE_WORDS) or not inside_article and "header" in words


def without_furniture(blocks: list[tuple[tuple[int, ...], tuple[str, ...], str]],
                      suspects: dict[int, tuple[str, str]]) -> list[tuple[tuple[int, ...], tuple[str, ...], str]]:
    """The blocks outside furniture; ``suspects`` has name and attributes of what looks like it, by id.

    A suspect that holds the article, or most of the text and punctuation, is a wrapper:
    it stays, and the suspects inside it are judged instead. What it holds is compared
    with the text outside all suspects.
    """
    if not suspects:
        return blocks
    sizes = [(len(text), len(PUNCTUATION.findall(text))) for _, _, text in blocks]
    suspects = dict(suspects)
    while True:
        clear, clear_article = [0, 0], False
        held: dict[int, list] = {}
        for (ids, path, _), (length, marks) in zip(blocks, sizes):
            outer = next((n for n, i in enumerate(ids) if i in suspects), None)
            if outer is None:
                total = clear
                clear_article |= "article" in path and marks > 0 and path[-1] not in HEADINGS
            else:
                total = held.setdefault(ids[outer], [0, 0, False])
                total[2] |= "article" in path[outer:] or "main" in path[outer:]
            total[0] += length
            total[1] += marks
        wrapper = None
        for i in sorted(held, key=lambda i: (-held[i][0], i)):
            length, marks, article = held[i]
            name, attributes = suspects[i]
            if named_words(attributes) & WORDY or HIDDEN.search(attributes):
                least = 1 if clear_article else 0.5 if article else 0.9
            elif clear_article:
                least = 0.5 if article else 0.9
            else:
                least = 0.25 if article and name not in PLACED else 0.5
            share = min(length / (length + clear[0]), marks / (marks + clear[1]) if marks + clear[1] else 1)
            if share > least and (article or name not in PLACED):
                wrapper = i
                break
        if wrapper is None:
            return [b for b in blocks if suspects.keys().isdisjoint(b[0])]
        del suspects[wrapper]


def text_blocks(page: str) -> list[tuple[tuple[int, ...], tuple[str, ...], str]]:
    """Blocks outside page furniture, in order: ids and names of the elements around each, and its text.

    Names of elements that may be furniture end in ``DOUBT``, so their blocks have paths of their own.
    """
    stack: list[tuple[str, int]] = []  # name, id
    suspects: dict[int, tuple[str, str]] = {}
    doubtful: set[int] = set()
    blocks, run, count, at = [], [], 0, 0

    def close() -> None:
        if run:
            text = " ".join("".join(run).split())
            run.clear()
            if text:
                blocks.append((tuple(s[1] for s in stack), tuple(s[0] + DOUBT * (s[1] in doubtful) for s in stack), text))

    def add(text: str) -> None:
        run.append(unescape(text))

    while at < len(page):
        opened = page.find("<", at)
        if opened < 0:
            add(page[at:])
            break
        if opened > at:
            add(page[at:opened])
        following = page[opened + 1:opened + 2]
        if following in ("!", "?"):
            comment = page.startswith("<!--", opened)
            end = page.find("-->" if comment else ">", opened + (2 if comment else 1))
            at = len(page) if end < 0 else end + (3 if comment else 1)
            continue
        tag = TAG.match(page, opened)
        if not tag:
            after = page[opened + 2:opened + 3] if following == "/" else following
            if after.isascii() and after.isalpha():  # a tag with an open quote, or one cut off by the page's end
                end = page.find(">", opened)
                at = len(page) if end < 0 else end + 1
            else:
                add("<")
                at = opened + 1
            continue
        at = tag.end()
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "br":
            add(" ")
            continue
        if name not in BLOCKS:
            if not closing and name not in VOID and attributes and is_furniture(name, attributes, True):
                end = not only_mentions(attributes) and end_of_element(page, name, at)
                if end and not WRAPPED.search(page, at, end) and 2 * (end - at) < len(page):
                    at = end
            continue
        close()
        if closing:
            if any(s[0] == name for s in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        if name in ENDS:
            same, bounds = ENDS[name]
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in bounds:
                    break
                if stack[i][0] in same:
                    del stack[i:]
                    break
        if name == "body":  # ends a head that was left open
            stack[:] = [s for s in stack if s[0] != "head"]
        if name not in VOID:
            count += 1
            inside = any(s[0] == "article" for s in stack)
            stack.append((name, count))
            if is_furniture(name, attributes, inside):
                if not inside or name in FURNITURE or not only_mentions(attributes):
                    suspects[count] = name, attributes
                elif name not in PARTS:
                    doubtful.add(count)
    close()
    return without_lists_of_words(without_furniture(blocks, suspects))


def without_lists_of_words(blocks: list[tuple[tuple[int, ...], tuple[str, ...], str]]) -> list[tuple[tuple[int, ...], tuple[str, ...], str]]:
    """The blocks without doubtful elements whose paths hold less than a punctuation mark a block, headings aside.

    Sections of an article hold sentences; buttons and lists of further pages hold words.
    """
    marks: dict[tuple[str, ...], list[int]] = defaultdict(list)
    doubted = lambda path: next((path[:n + 1] for n, name in enumerate(path) if name.endswith(DOUBT)), None)
    for ids, path, text in blocks:
        if (at := doubted(path)) and HEADINGS.isdisjoint(path):
            marks[ids[:len(at)]].append(len(PUNCTUATION.findall(text)))
    return [b for b in blocks if not (at := doubted(b[1])) or sum(held := marks[b[0][:len(at)]]) >= len(held)]


def content_paths(blocks: list[tuple[tuple[int, ...], tuple[str, ...], str]]) -> set[tuple[str, ...]]:
    """Paths whose smoothed and fused ratios reach the threshold; the best path always does."""
    length, marks, nodes = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, path, text in blocks:
        length[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
        nodes[path] += 1
    ratios = np.array([[length[p] / nodes[p], marks[p] / nodes[p]] for _, p, _ in blocks])
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4
    fused = smooth[:, 0] * np.log1p(smooth[:, 1])
    scores: dict[tuple[str, ...], float] = defaultdict(float)
    for (_, path, _), score in zip(blocks, fused.tolist()):
        scores[path] += score / nodes[path]
    least = 0.5 * float(fused.mean())
    best = max(scores, key=lambda p: (scores[p] * length[p], p))
    return {p for p, s in scores.items() if s >= least} | {best}


def common_element(blocks: list[tuple[tuple[int, ...], tuple[str, ...], str]], chosen: set[tuple[str, ...]]) -> int | None:
    """The innermost element around all blocks with chosen paths that is not itself a block of text."""
    around = [(ids, path) for ids, path, _ in blocks if path in chosen]
    ids, path = around[0]
    depth = min(next((n for n, (a, b) in enumerate(zip(ids, other)) if a != b), min(len(ids), len(other)))
                for other, _ in around)
    while depth and (path[depth - 1] in PARTS or sum(ids[depth - 1] in b[0] for b in blocks) == 1):
        depth -= 1
    return ids[depth - 1] if depth else None


def headline_start(blocks: list[tuple[tuple[int, ...], tuple[str, ...], str]], first: int) -> int:
    """Where the headline above block ``first`` begins, or ``first`` if that is a headline or none is above."""
    if HEADINGS.isdisjoint(blocks[first][1]):
        for name in ("h1", "h2"):
            for at in range(first - 1, -1, -1):
                if name in blocks[at][1]:
                    return at
    return first


def main_text(page: str) -> str:
    """The article of a page: its blocks in order, an empty line between them; empty if there is none."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    chosen = content_paths(blocks)
    held: dict[int, int] = defaultdict(int)
    total = 0
    for ids, path, text in blocks:
        if path in chosen:
            total += len(text)
            for i in ids:
                held[i] += len(text)
    heaviest = max((b for b in blocks if b[1] in chosen), key=lambda b: sum(held[i] for i in b[0]) + len(b[2]) / 1e9)
    articles = [i for i, name in zip(heaviest[0], heaviest[1]) if name == "article" and held[i] >= 0.5 * total]
    inside = articles[0] if articles else common_element(blocks, chosen)
    own = [n for n, (ids, _, _) in enumerate(blocks) if inside is None or inside in ids]
    # What stands between the headline and the text, such as a lead, belongs to it; lists there are menus.
    above = [n for n in range(headline_start(blocks, own[0]), own[0]) if {"ul", "ol"}.isdisjoint(blocks[n][1])]
    return "\n\n".join(blocks[n][2] for n in above + own)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    White space inside a block becomes one space and character references are decoded. A
    null or empty page has an empty text; rows that repeat stay repeated.
    """
    def extract(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, page in rows:
            text = main_text(page or "").encode("utf-8", "replace").decode()
            yield page_id, url, text, len(text)

    return map_rows(pages, {"page_id": "page_id", "url": "url", "page": "html"},
                    "page_id bigint, url string, text string, n_chars bigint", extract)
