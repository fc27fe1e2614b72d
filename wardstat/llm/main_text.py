"""Extract the main text of web pages with boosted trees over the elements of their document tree.

Each element that can hold a block of text is scored from its place and make-up: text and link density of
its subtree, words in its name and attributes, the same of the elements around it, depth and siblings.
Decoding goes over the tree from the leaves up: an element stays if what it and its kept descendants
gain outweighs what they lose, and nothing stays inside an element that goes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm import layouts
from wardstat.llm.boosting import Trees, fit

#: A comment, a tag with its attributes, or a declaration. A quote opens a value only after an equals sign.
TOKEN = re.compile(r"""<(?:!--.*?(?:--!?>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>=][^\s>]*+)?)*+)>|[!?][^>]*+>)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PARTS = re.compile(r"[^\W\d_]+")
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
#: Elements that hold raw text, which only their own end tag ends.
RAW = set("script style iframe title textarea".split())
RAW_ENDS = {x: re.compile(rf"</{x}(?=[\s/>])", re.I) for x in RAW}
#: Elements whose content is no text of the page.
SKIPPED = RAW | set("noscript template svg math object canvas button select audio video".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line; all others start a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open one of the same group when they start.
ENDS = {x: group for group in (("p",), ("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for x in group}
#: Names of elements, in English, German, French, Spanish, Italian and Portuguese.
CONTENT = set(
    """article main content post entry story text body blog page artikel beitrag inhalt hauptinhalt contenu principal articulo artículo
    contenido cuerpo noticia articolo contenuto testo artigo conteudo conteúdo""".split()
)
CLUTTER = set(
    """nav navbar menu navigation topnav breadcrumb breadcrumbs header masthead banner top footer copyright bottom legal aside sidebar
    widget related recommended trending ad ads advert adverts advertisement sponsor sponsored promo promotion cookie cookies notice consent
    gdpr alert popup modal overlay form newsletter subscribe subscription search login signup contact comment comments disqus reply
    replies responses share sharing social tags meta byline pagination pager author toolbar complementary contentinfo dialog
    werbung anzeige anzeigen kommentar kommentare seitenleiste fusszeile fußzeile kopfzeile menü menue suche anmeldung hinweis teilen verwandte
    publicité publicite pub commentaire commentaires pied entête entete barre recherche connexion partager partage avis liés
    publicidad anuncio anuncios comentario comentarios barra lateral pie cabecera buscar búsqueda aviso compartir relacionados suscripción
    pubblicità pubblicita commenti commento piede testata cerca condividi avviso correlati publicidade comentários rodapé rodape cabeçalho busca""".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: The empty name is that of text outside all elements.
PROSE = {"", "p", "blockquote", "pre", "figcaption"}
BATCH = 500
#: The share of a page's text from which an element wraps the page rather than being a part of it.
MOST = 0.6


def page_tokens(html: str) -> list[re.Match]:
    """Tags, comments and declarations of a page, in one pass. What raw text holds is none of them."""
    out, at, text = [], 0, html + ">"  # a tag that is never closed ends with the page
    while match := TOKEN.search(text, at):
        out.append(match)
        at = match.end()
        tag = (match[2] or "").lower()
        if tag in RAW and not match[1] and not match[3].endswith("/"):
            end = RAW_ENDS[tag].search(text, at)
            at = end.start() if end else len(text)
    return out


def skipped_parts(tokens: list[re.Match], size: int) -> dict[int, int]:
    """Where the skipped elements of a page of `size` characters end, by the places where they start.

    Raw text without an end tag goes on to the end of the page. Any other element that is never closed, or
    only by the end of one around it, goes on to the next block, so that no text after it is lost.
    """
    ends: dict[int, int] = {}
    open_tags: list[tuple[str, int]] = []
    count: Counter[str] = Counter()
    raw, begun = None, []  # begun: skipped elements that no block has followed yet
    for match in tokens:
        closing, tag = match[1], (match[2] or "").lower()
        if raw:
            if closing and tag == raw[0]:
                ends[raw[1]], raw = match.end(), None
            continue
        if not tag or tag in INLINE or tag in VOID or tag == "head" or (not closing and match[3].endswith("/")):
            continue
        start = match.start()
        if not closing and tag in RAW:
            raw, ends[start] = (tag, start), size
            continue
        if tag not in ("option", "optgroup"):
            ends.update(dict.fromkeys(begun, start))
            begun = []
        # Buttons and selections hold none of their kind: a new one ends the open one.
        if count[tag] and (closing or tag in ("button", "select")):
            name, place = "", 0
            while name != tag:
                name, place = open_tags.pop()
                count[name] -= 1
            if closing and tag in SKIPPED:
                ends[place] = match.end()
        if not closing:
            open_tags.append((tag, start))
            count[tag] += 1
            if tag in SKIPPED:
                ends[start] = size
                begun.append(start)
    return ends


class Page:
    """A page's block elements, in order, and the text runs that they hold."""

    __slots__ = ("parent", "tag", "content", "clutter", "own", "linked", "children", "runs", "marked", "bare")

    def __init__(self, html: str, mark: str | None = None):
        self.parent, self.tag, self.content, self.clutter = [-1], [""], [0], [0]
        self.own, self.linked, self.children, self.marked = [0], [0], [0], [False]
        self.runs: list[tuple[int, str]] = []  # a run of element -1 is the edge of a block
        self.bare = 0  # the block of text outside all elements that is being read
        open_tags: list[tuple[str, int]] = [("", 0)]
        links, at = 0, 0
        tokens = page_tokens(html)
        skipped = skipped_parts(tokens, len(html))
        for match in tokens:
            start, end = match.span()
            if start < at:
                continue
            closing, tag = match[1], (match[2] or "").lower()
            if start > at:
                self.add(open_tags[-1][1], html[at:start], links)
            at = end
            if not tag or tag == "head":  # what a head may hold is skipped or empty; other text is the body's
                continue
            if closing:
                for depth in range(len(open_tags) - 1, 0, -1):
                    if open_tags[depth][0] == tag:
                        links -= sum(x[0] == "a" for x in open_tags[depth:])
                        del open_tags[depth:]
                        break
                    if tag in INLINE and open_tags[depth][0] not in INLINE:
                        break
                if tag not in INLINE:
                    self.runs.append((-1, " "))
            elif tag in SKIPPED:
                at = skipped.get(start, end)
            else:
                if tag not in INLINE:
                    self.runs.append((-1, " "))
                if tag in VOID:
                    continue
                group = ENDS.get(tag)
                if group or (tag not in INLINE and open_tags[-1][0] == "p"):
                    for depth in range(len(open_tags) - 1, 0, -1):
                        name = open_tags[depth][0]
                        if name in (group or ()) or (name == "p" and tag not in INLINE):
                            links -= sum(x[0] == "a" for x in open_tags[depth:])
                            del open_tags[depth:]
                            break
                        if name not in INLINE:
                            break
                open_tags.append((tag, self.element(open_tags[-1][1], tag, match[3], mark)))
                links += tag == "a"
        if at < len(html):
            self.add(open_tags[-1][1], html[at:], links)

    def add(self, element: int, text: str, links: int) -> None:
        text = unescape(text) if "&" in text else text
        if not element:
            if self.runs and self.runs[-1][0] < 0:
                self.bare = 0
            if not self.bare and text.strip():
                self.bare = self.element(0, "", "", None)
            element = self.bare
        self.runs.append((element, text))
        size = len(text) if text.strip() else 0
        self.own[element] += size
        if links > 0:
            self.linked[element] += size

    def element(self, parent: int, tag: str, attributes: str, mark: str | None) -> int:
        names = {tag}
        if "=" in attributes:
            for found in NAMES.findall(attributes):
                names.update(PARTS.findall("".join(found).lower()))
        clutter = len(names & CLUTTER) + 2 * bool(attributes and HIDDEN.search(attributes))
        if tag in INLINE and not clutter:
            return parent
        self.children[parent] += 1
        self.parent.append(parent)
        self.tag.append(tag)
        self.content.append(len(names & CONTENT))
        self.clutter.append(clutter)
        self.own.append(0)
        self.linked.append(0)
        self.children.append(0)
        self.marked.append(bool(mark and mark in attributes))
        return len(self.tag) - 1

    def features(self) -> list[tuple]:
        n = len(self.tag)
        text, links, size = self.own[:], self.linked[:], [1] * n
        for i in range(n - 1, 0, -1):
            up = self.parent[i]
            text[up] += text[i]
            links[up] += links[i]
            size[up] += size[i]
        depth, clutter, content, turn, seen = [0] * n, [0] * n, self.content[:], [0] * n, [0] * n
        rows = [(0,) * 20] * n
        whole, wide = text[0] + 1, [0] * n
        before, after, last = [0] * n, [0] * n, [0] * n  # the text of the siblings beside each element
        for i in range(1, n):
            up = self.parent[i]
            if last[up]:
                before[i], after[last[up]] = text[last[up]], text[i]
            last[up] = i
        for i in range(1, n):
            up, tag = self.parent[i], self.tag[i]
            depth[i] = depth[up] + 1
            # A name on an element that holds most of the page says little about its parts.
            clutter[i], wide[i] = clutter[up], wide[up]
            if text[i] > MOST * whole:
                wide[i] += self.clutter[i]
            else:
                clutter[i] += self.clutter[i]
            content[i] += content[up]
            turn[i] = seen[up]
            seen[up] += 1
            rows[i] = (
                text[i], self.own[i], links[i] / (text[i] + 1), text[i] / size[i], text[i] / whole, size[i], depth[i], turn[i],
                self.children[up], self.clutter[i], clutter[i], wide[i], self.content[i], content[i], tag in HEADINGS, tag in PROSE,
                text[up] / (size[up] + 1), links[up] / (text[up] + 1), before[i], after[i],
            )
        return rows

    def kept_text(self, odds: list[float]) -> str:
        """The text of the elements that stay, given each one's log odds of being main text."""
        n = len(self.tag)
        text, gain = self.own[:], [0.0] * n
        for i in range(n - 1, -1, -1):
            if i:
                gain[i] += odds[i] * (self.own[i] + 0.5 * text[i])
                text[self.parent[i]] += text[i]
                gain[self.parent[i]] += max(0.0, gain[i])
        stays, plain = [True] * n, not any(self.tag)  # a text without elements stays whole
        for i in range(1, n):
            stays[i] = plain or (gain[i] > 0 and stays[self.parent[i]])
        stays[0] = False
        parts = [text if i < 0 or stays[i] else " " for i, text in self.runs]
        return " ".join("".join(parts).split())


def train(pages: int = 1000) -> Trees:
    """Fit the element classifier on `pages` drawn layouts."""
    rows, labels = [], []
    for seed in range(pages):
        page = Page(*layouts.page(seed))
        text, main = page.own[:], [x * y for x, y in zip(page.own, page.marked)]
        for i in range(len(text) - 1, 0, -1):
            text[page.parent[i]] += text[i]
            main[page.parent[i]] += main[i]
        found = page.features()
        keep = [i for i in range(1, len(text)) if text[i]]
        rows += [found[i] for i in keep]
        labels += [main[i] > 0 for i in keep]
    return fit(np.array(rows, float), np.array(labels, float), trees=40, depth=5, rate=0.25)


def main_texts(pages: list[str], model: Trees) -> list[str]:
    parsed = [Page(x) for x in pages]
    rows = [x.features() for x in parsed]
    chance = np.clip(model.score(np.array([y for x in rows for y in x], float)), 1e-6, 1 - 1e-6) if rows else np.zeros(0)
    odds, at, out = np.log(chance / (1 - chance)).tolist(), 0, []
    for page in parsed:
        out.append(page.kept_text(odds[at : at + len(page.tag)]))
        at += len(page.tag)
    return out


def extract_main_text(pages: DataFrame, html_col: str = "html", model: Trees | None = None) -> DataFrame:
    """The columns of `pages` but `html_col`, with `text` and `n_chars`, which replace columns of these names.

    Character references are decoded, white space within a block becomes one space, and blocks are joined
    by one space in page order. Null and empty pages, and pages without main text, give an empty text.
    Pages are read whole whatever their length, and need not be well formed.
    """
    model = model or train()
    rest = [f for f in pages.schema.fields if f.name not in (html_col, "text", "n_chars")]
    given = pages.select(*[pages[f.name] for f in rest], F.coalesce(pages[html_col].cast("string"), F.lit("")))
    names = [*(f.name for f in rest), "text", "n_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                texts = main_texts(part.column(part.num_columns - 1).to_pylist(), model)
                columns = [*part.columns[:-1], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)
    return given.mapInArrow(run, f"{kinds}{', ' if kinds else ''}text string, n_chars long")
