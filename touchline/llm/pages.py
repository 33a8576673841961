"""The main text of web pages, with suffix arrays over each host's pages.

A page is cut into blocks by its markup.  Blocks in an article or main element
are the main text, without those that stand on nearly every page of the host,
such as a notice below each article.  What only some articles share stays.  On
pages without such an element, every block that is not marked as a menu, advert
or the like is a candidate; only what no repeated run of words covers is kept.

A host's pages are dealt into parts.  The suffix array of a part's concatenated
pages brings equal runs together, and the runs of all parts of the host are merged
by key, so that all pages of a host are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.joins import join_small
from touchline.llm.batches import short_batches
from touchline.llm.suffixes import common_prefixes, sort_suffixes

RUN_WORDS = 6          # shortest run of words that counts as repeated
PAGES_TOGETHER = 200   # pages of a host in one suffix array
MANY_PAGES = 20        # different articles that show what a host puts on all of them
NEARLY_ALL = 0.9       # share of a host's different articles with a run that belongs to none
HIDDEN = {"script", "style", "head", "noscript", "template", "svg", "iframe", "object", "canvas"}
CHROME = {"nav", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog"}
MAIN = {"article", "main"}
IN_HEAD = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ENDS_ITSELF = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]   # each ends an open one of its set
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Words of class, id and role that also name a page's layout, such as "with-sidebar".
LAYOUT = re.compile(r"(?i)(?<![a-z])(banner|sidebar|menu|nav(bar|igation)?|footer|toolbar)(?![a-z])")
# Words that mark what surrounds an article.
MARKED = re.compile(r"(?i)(?<![a-z])(ads?|adverts?|advertisement|sponsor(ed)?|promo|banner|cookies?|consent|notices?|"
                    r"popup|modal|sidebar|menu|nav(bar|igation)?|breadcrumbs?|footer|comments?|disqus|share|sharing|"
                    r"social|related|newsletter|subscribe|toolbar|complementary|contentinfo)(?![a-z])")


class Blocks(HTMLParser):
    """Collects the blocks of a page in order, as (kind, text).

    Kinds are body, main (in an article or main element), layout (in an element
    that a layout word marks), inner (in an article there), header (of an article,
    outside its headings), chrome and hidden."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []     # tag, kind of its text
        self.blocks: list[tuple[str, str]] = []
        self.words: list[str] = []

    def kind(self) -> str:
        return self.open[-1][1] if self.open else "body"

    def flush(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((self.kind(), text))
        self.words = []

    def end_implied(self, tag: str) -> None:
        """Close what an author may leave open: the head before the first content,
        a paragraph before the next block, an item before the next one."""
        if tag not in IN_HEAD and self.open and self.open[-1][0] == "head":
            self.open.pop()
        if tag in INLINE:
            return
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] not in INLINE), None)
        if at is not None and (self.open[at][0] == "p" or any(tag in s and self.open[at][0] in s for s in ENDS_ITSELF)):
            del self.open[at:]

    def kind_within(self, tag: str, marks: str) -> str:
        """The kind of an element that opens here."""
        kind = self.kind()
        if tag in HIDDEN or kind == "hidden":
            return "hidden"
        if kind == "chrome" or tag in CHROME or (tag == "header" and kind in ("body", "layout")):
            return "chrome"
        marked = tag not in ("html", "body", *MAIN) and MARKED.search(marks)
        if marked:
            layout = kind == "body" and not MARKED.search(LAYOUT.sub("", marks))
            return "layout" if layout else "chrome"
        if kind in ("main", "inner", "header"):
            return "header" if tag == "header" else "main" if kind == "header" and tag in HEADINGS else kind
        if tag in MAIN or re.search(r"\bmain\b", marks):
            return "inner" if kind == "layout" else "main"
        return kind

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "hr":
                self.flush()
            self.words.append(" " if tag == "br" else "")
            return
        kind = self.kind()
        if tag not in INLINE:
            self.flush()
        self.end_implied(tag)
        within = self.kind_within(tag, " ".join(v for k, v in attrs if k in ("class", "id", "role") and v))
        if within not in (kind, "hidden"):
            self.flush()
        self.open.append((tag, within))

    def handle_endtag(self, tag):
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is None:
            return
        if tag not in INLINE or any(t not in INLINE or k != self.kind() for t, k in self.open[at:]):
            self.flush()
        del self.open[at:]

    def handle_data(self, data):
        if data.strip():
            self.end_implied("span")
        if self.kind() != "hidden":
            self.words.append(data)


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def run_keys(words: np.ndarray) -> np.ndarray:
    """A 64-bit key of the RUN_WORDS words from each position on, from word hashes."""
    n = len(words) - RUN_WORDS + 1
    keys = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(RUN_WORDS if n > 0 else 0):
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    return keys.view(np.int64)


def word_hashes(page: list[str]) -> np.ndarray:
    """A 32-bit hash of every word of a page's blocks."""
    words = np.array([w for b in page for w in b.split(" ")], dtype=object)
    return pd.util.hash_array(words, categorize=True) >> np.uint64(32)


def grouped_runs(distinct: list[np.ndarray]) -> pd.DataFrame:
    """Every run of RUN_WORDS words in these pages, given as word hashes, by suffix
    array: group (equal runs have the same), key and page, its place in the list."""
    ends = np.cumsum([len(p) + 1 for p in distinct])
    numbers = np.unique(np.concatenate(distinct), return_inverse=True)[1]
    last = np.zeros(ends[-1], dtype=bool)
    last[ends - 1] = True
    flat = np.empty(ends[-1], dtype=np.int64)
    flat[~last], flat[last] = numbers, len(numbers) + np.arange(len(ends))      # a symbol of its own ends each page
    order = sort_suffixes(flat, 1, len(flat))
    group = np.cumsum(common_prefixes(flat, order, RUN_WORDS)[order] < RUN_WORDS) - 1
    owner = np.searchsorted(ends, order, side="right")
    whole = order + RUN_WORDS < ends[owner]
    keys = np.concatenate([np.append(run_keys(p), np.zeros(RUN_WORDS, dtype=np.int64)) for p in distinct])
    return pd.DataFrame({"group": group, "key": keys[order], "page": owner})[whole]


def shared_runs(pages: list[np.ndarray]) -> pd.DataFrame:
    """The distinct runs in these pages: key, and the smallest and largest digest of
    a page that has it."""
    distinct = list({p.tobytes(): p for p in pages if len(p) >= RUN_WORDS}.values())
    if not distinct:
        return pd.DataFrame({"key": [], "low": [], "high": []}, dtype="int64")
    digest = np.array([int.from_bytes(blake2b(p.tobytes(), digest_size=8).digest(), "big", signed=True) for p in distinct])
    found = grouped_runs(distinct)
    return (found.assign(page=digest[found["page"]]).groupby("group")
            .agg(key=("key", "first"), low=("page", "min"), high=("page", "max")))


def usual_runs(distinct: list[np.ndarray]) -> pd.DataFrame:
    """The runs that at least half of these pages have: key, and how many have it."""
    found = grouped_runs(distinct)
    often = np.bincount(found["group"]) * 2 >= len(distinct)
    return (found[often[found["group"]]].drop_duplicates(["group", "page"]).groupby("group")
            .agg(key=("key", "first"), pages=("page", "size")))


def covered(page: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Which words of a page lie in a repeated run."""
    edge = np.zeros(len(page) + RUN_WORDS + 1, dtype=np.int64)
    starts = np.flatnonzero(np.isin(run_keys(page), repeated))
    edge[starts] += 1
    np.add.at(edge, starts + RUN_WORDS, -1)
    return np.cumsum(edge)[:len(page)] > 0


def article_of(blocks: list[tuple[str, str]]) -> list[str]:
    """The blocks in the article or main elements of a page."""
    kinds = {k for k, _ in blocks}
    article = next((k for k in ("main", "inner") if k in kinds), None)
    return [t for k, t in blocks if k == article]


def page_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The word hashes of each article, copies in a batch once; or else the blocks of
    the page and which of them are marked."""
    for pdf in batches:
        pages = [page_blocks(html) for html in pdf.pop("html")]
        articles = [article_of(blocks) for blocks in pages]
        pdf = pdf.assign(
            words=[word_hashes(a).astype(np.uint32).tobytes() if a else None for a in articles],
            blocks=[None if a else [t for _, t in b] for a, b in zip(articles, pages)],
            marked=[None if a else [k != "body" for k, _ in b] for a, b in zip(articles, pages)]).astype({"page_id": "Int64"})
        yield pdf[pdf["words"].isna() | ~pdf.duplicated(["host", "words"])]


def usual_in_part(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    """The usual runs of a part's articles, and in a row without key the number of
    different articles; pages without article pass as they are."""
    host, parts, _ = key
    distinct = [np.frombuffer(w, dtype=np.uint32).astype(np.uint64) for w in pdf["words"].dropna().unique()]
    # Integers that may be missing, so that none becomes a float.
    rows = [pdf.loc[pdf["words"].isna(), ["host", "page_id", "url", "blocks", "marked"]].astype({"page_id": "Int64"})]
    if distinct and (parts > 1 or len(distinct) >= MANY_PAGES):
        rows += [pd.DataFrame({"host": [host], "pages": [len(distinct)]}),
                 usual_runs(distinct).astype("Int64").assign(host=host)]
    found = pd.concat(rows).reindex(columns=["host", "key", "pages", "page_id", "url", "blocks", "marked"])
    lists = found[["url", "blocks", "marked"]].astype(object)
    return found.assign(**lists.where(lists.notna(), None)).astype({"key": "Int64", "pages": "Int64", "page_id": "Int64"})


def article_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of each page with an article, without blocks that the runs ``usual``
    on its host cover."""
    for pdf in batches:
        articles = [article_of(page_blocks(html)) for html in pdf.pop("html")]
        texts = [a if usual is None else own_blocks(a, usual) for a, usual in zip(articles, pdf.pop("usual"))]
        pdf = pdf.assign(text=["\n".join(t) for t in texts]).astype({"page_id": "Int64"})
        yield pdf[[bool(a) for a in articles]]


def own_blocks(article: list[str], usual: np.ndarray) -> list[str]:
    """The blocks of an article that usual runs do not cover whole."""
    gone = covered(word_hashes(article), usual)
    ends = np.cumsum([b.count(" ") + 1 for b in article])
    return [b for b, words in zip(article, np.split(gone, ends[:-1])) if not words.all()]


def runs_of_part(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    return shared_runs([word_hashes(p) for p in pdf["blocks"] if len(p)]).assign(host=key[0], part=key[1])


def unique_text(pdf: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
    """What no repeated run covers in the unmarked blocks of each page."""
    texts, keys = [], repeated["key"].to_numpy(dtype=np.int64)
    for page, marks in zip(pdf["blocks"], pdf["marked"]):
        gone = covered(word_hashes(page), keys) if len(page) else ()
        at, kept = 0, []
        for words, marked in zip([b.split(" ") for b in page], marks):
            own = " ".join(w for w, c in zip(words, gone[at:at + len(words)]) if not c)
            at += len(words)
            if own and not marked:
                kept.append(own)
        texts.append("\n".join(kept))
    return pdf[["page_id", "url"]].assign(text=texts).astype({"page_id": "Int64"})


def main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text.

    Character references are decoded, white space within a block becomes one
    space (a line break too), and blocks are joined by a line feed.  Null and
    empty pages, and pages without main text, give the empty text; no pages give
    no rows.  Pages without url count as one host.  Pages of equal words count as
    one when runs are compared, so copies of a page stay.
    """
    short_batches(pages.sparkSession)
    host = F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    large = pages.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / PAGES_TOGETHER).alias("parts")).where("parts > 1")
    streams = pages.mapInPandas(
        page_words, "page_id long, url string, host string, words binary, blocks array<string>, marked array<boolean>")
    # Copies of an article meet in one part, where they count once.
    place = F.xxhash64("words", F.when(F.col("words").isNull(), F.struct("page_id", "url", "blocks")))
    found = (join_small(streams, large.checkpoint(), "host", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .groupBy("host", "parts", F.pmod(place, "parts").alias("part")).applyInPandas(
                 usual_in_part, "host string, key long, pages long, page_id long, url string, "
                                "blocks array<string>, marked array<boolean>").checkpoint())
    articles = found.where("key is null and pages is not null").groupBy("host").agg(F.sum("pages").alias("articles"))
    usual = (found.where("key is not null").groupBy("host", "key").agg(F.sum("pages").alias("pages"))
             .join(articles.where(F.col("articles") >= MANY_PAGES), "host")
             .where(F.col("pages") >= NEARLY_ALL * F.col("articles"))
             .groupBy("host").agg(F.collect_list("key").alias("usual")))
    texts = join_small(pages, usual.checkpoint(), "host", "left").select("page_id", "url", "html", "usual").mapInPandas(
        article_texts, "page_id long, url string, text string")
    # Pages without an article element are compared run by run.
    rest = found.where("blocks is not null").select("host", "page_id", "url", "blocks", "marked")
    sizes = rest.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / PAGES_TOGETHER).alias("parts"))
    rest = (join_small(rest, sizes.checkpoint(), "host")
            .withColumn("part", F.pmod(F.xxhash64("page_id", "url", "blocks"), F.col("parts"))).drop("parts"))
    runs = rest.groupBy("host", "part").applyInPandas(
        runs_of_part, "host string, part long, key long, low long, high long").checkpoint()
    repeated = (runs.groupBy("host", "key").agg(F.min("low").alias("low"), F.max("high").alias("high"))
                .where("low < high").select("host", "key"))
    wanted = runs.select("host", "part", "key").join(repeated, ["host", "key"])
    bare = rest.groupBy("host", "part").cogroup(wanted.groupBy("host", "part")).applyInPandas(
        unique_text, "page_id long, url string, text string")
    return texts.unionByName(bare)
