"""Main text of web pages.

Markup tells most boilerplate apart: navigation, headers, footers, sidebars,
forms, scripts, adverts and comments are left out, and where a page marks its
article, only that is kept, also within a form or an element whose name sounds
like boilerplate. Then all pages are compared with the other pages of their
host: suffix arrays find the long strings that other pages repeat, and of these
the words count as boilerplate that a real share of the host's pages hold.

* Where no article is marked, the arrays hold the remaining text, and the
  boilerplate is cut from it.
* Where one is, they hold what stands around it. A block of the article goes if
  it is made up of such boilerplate and several articles have it, as with a
  notice that the host puts around some articles and into others. What only
  articles repeat stays, since an article may appear in several versions.

Strings are dealt out by their content, so a host of any size is shared by all tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.arrays import covered, mix, runs, text_bytes, windows, word_bounds, word_hashes
from casebook.llm.repeated_bytes import repeated_places
from casebook.llm.sketch import maybe_repeated, repeated_keys
from casebook.session import work_folder
from casebook.sources.storage import snapshot
from casebook.tables import read_table

# Bytes that pages of a host must share in a row to be compared further.
REPEATED = 48
# Words in a row that count as boilerplate once this share of the host's different pages, and so many, hold them.
_WINDOW = 4
_SHARE = 0.3
_LEAST_PAGES = 3

# Quotes hide the end of a tag, unless that leaves the tag open.
_TOKEN = re.compile(r"""<!--|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+(?=>)|[^>]*+)>""")
_OPEN_END = re.compile(r"<[!?]")
_RAW = {tag: re.compile(rf"</{tag}\b[^>]*>|\Z", re.I) for tag in ("script", "style", "textarea", "title", "noscript", "template", "iframe")}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
_LEFT_OUT = frozenset("nav footer aside form button select menu dialog svg canvas audio video object head".split())
_ARTICLE = frozenset(("article", "main"))
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements that a new one of the given name ends, and those that shelter them.
_CELLS = frozenset(("td", "th"))
_ENDS = {"li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))), "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
         "dd": (frozenset(("dt", "dd")), frozenset(("dl",))), "td": (_CELLS, frozenset(("table",))), "th": (_CELLS, frozenset(("table",))),
         "tr": (_CELLS | {"tr"}, frozenset(("table",))), "option": (frozenset(("option",)), frozenset(("select",)))}
_PARAGRAPH = frozenset(("p",)), frozenset("table td th caption button object".split())

_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_REPLY_NAMES = "comments?|replies|respond|related"
_HEADER_NAMES = "header|masthead"
_NAMES = (r"ads?|advert\w*|sponsor\w*|promo\w*|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|contentinfo|complementary|"
          r"cookies?|consent|notice|banner|popup|modal|newsletter|subscribe|signup|login|search|share|social|" + _REPLY_NAMES)
# What a name may be followed by without meaning something else, as "search-algorithms" does.
_LAYOUT = (r"(?:[_-]?(?:area|bar|block|bottom|box|buttons?|container|content|form|inner|items?|left|links?|list|main|outer|panel|right|"
           r"section|slot|top|unit|widget|wrap|wrapper|\d+))*")
# "has-sidebar" names an element around a sidebar, and "entry-header" holds a title.
_CLASS = r"(?!has[_-]|with[_-]|no[_-])(?:[a-z0-9]+[_-]+)*?"
_BOILERPLATE = re.compile(rf"{_CLASS}(?:{_NAMES}){_LAYOUT}|(?:(?:site|page|main|top|global)[_-])?(?:{_HEADER_NAMES}){_LAYOUT}", re.I)
_REPLIES = re.compile(rf"{_CLASS}(?:{_REPLY_NAMES}){_LAYOUT}", re.I)
_HEADER = re.compile(rf"(?:\w+[_-])?(?:{_HEADER_NAMES}){_LAYOUT}", re.I)
# An id may name what a section is about, such as "binary-search".
_WHOLE = re.compile(rf"(?:{_NAMES}|{_HEADER_NAMES}){_LAYOUT}", re.I)


def _boilerplate_names(attributes: str) -> list[str]:
    """Those of an element's class names, id and role that tell boilerplate."""
    found = []
    for kind, *value in _MARKS.findall(attributes):
        rule = _BOILERPLATE if kind.lower() == "class" else _WHOLE
        found += [name for name in "".join(value).split() if rule.fullmatch(name)]
    return found


def page_blocks(html: str) -> tuple[list[str], bool]:
    """The text blocks of a page without marked boilerplate, and whether its article is marked.

    If it is, the blocks are those of the article. White space within a block
    is one space, and character references are decoded.
    """
    blocks, _, marked = _split_page(html)
    return blocks, marked


def _split_page(html: str) -> tuple[list[str], list[str], bool]:
    """The blocks of ``page_blocks``, all other text blocks of the page, and whether its article is marked."""
    # Each block, whether it is of an article, and whether that stands in an element named like boilerplate.
    every: list[tuple[str, bool, bool]] = []
    left_out: list[str] = []
    parts: list[str] = []
    skipped_parts: list[str] = []
    # Open elements with their changes to the four counters below.
    stack: list[tuple[str, int, bool, bool, bool]] = []
    opened: Counter[str] = Counter()
    # An article ends the skipping by name or form, but not that by ``firm`` elements.
    skipped = firm = articles = wrapped = at = 0
    marked = plain = False

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            every.append((text, articles > 0, wrapped > 0))
        if skipped_parts:
            text = " ".join(unescape("".join(skipped_parts)).split())
            skipped_parts.clear()
            if text:
                left_out.append(text)

    def close(tags: frozenset[str]) -> None:
        """Close the innermost open element of these names, with all in it."""
        nonlocal skipped, firm, articles, wrapped
        while stack:
            name, skip, firmly, article, wrap = stack.pop()
            opened[name] -= 1
            skipped -= skip
            firm -= firmly
            articles -= article
            wrapped -= wrap
            if name in tags:
                break

    # No tag ends after this place, so none is looked for.
    last = html.rfind(">") + 1
    cut_off = _OPEN_END.search(html, last)
    if cut_off:
        html = html[:cut_off.start()]
    while at < len(html):
        found = _TOKEN.search(html, at, last)
        (skipped_parts if skipped else parts).append(html[at:found.start() if found else len(html)])
        if not found:
            break
        at = found.end()
        if found.group() == "<!--":
            at = html.find("-->", at) + 3
            if at < 3:
                break
            continue
        end, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            (skipped_parts if skipped else parts).append(" ")
            continue
        if tag not in _INLINE:
            close_block()
        if end:
            if opened[tag]:
                close(frozenset((tag,)))
        elif tag in _RAW:
            at = _RAW[tag].search(html, at).end()
        elif tag not in _VOID:
            # A new paragraph, list item or cell ends the last one; any block ends a paragraph.
            for ended, shelter in filter(None, (_ENDS.get(tag), None if tag in _INLINE else _PARAGRAPH)):
                if any(opened[name] for name in ended):
                    inner = next(name for name, *_ in reversed(stack) if name in ended or name in shelter)
                    if inner in ended:
                        close(ended)
            article = tag in _ARTICLE
            skip = int(tag in _LEFT_OUT or tag == "header" and not articles)
            firmly = skip > 0 and tag != "form"
            if attributes and not article and not skip and tag != "body" and tag not in _HEADINGS:
                names = _boilerplate_names(attributes)
                if articles:
                    # The header of an article is its title.
                    names = [name for name in names if not _HEADER.fullmatch(name)]
                skip = int(bool(names))
                # Replies to an article may be marked as articles themselves.
                firmly = skip > 0 and articles > 0 and any(map(_REPLIES.fullmatch, names))
            wrap = False
            if article and skipped and not firm:
                skip, wrap = -skipped, tag == "article"
            stack.append((tag, skip, firmly, article, wrap))
            opened[tag] += 1
            skipped += skip
            firm += firmly
            articles += article
            wrapped += wrap
            marked |= article and not skipped
            plain |= tag == "article" and not skipped and not wrapped
    close_block()
    # Next to an article that stands free, those in a sidebar are teasers.
    kept = [not marked or article and not (plain and wrap) for _, article, wrap in every]
    return ([text for (text, *_), keep in zip(every, kept) if keep],
            left_out + [text for (text, *_), keep in zip(every, kept) if not keep], marked)


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks, around, marked = zip(*[_split_page(html or "") for html in batch.column("html").to_pylist()]) if batch.num_rows else [()] * 3
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(["\n\n".join(b) for b in blocks], pa.string()),
                               pa.array(["\n\n".join(b) for b in around], pa.string()), pa.array(marked, pa.bool_())],
                              ["page_id", "url", "text", "around", "marked"])


_WINDOWS = "scope long, text_key long, key long, at long"


def _window_batch(found: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Rows of ``_WINDOWS`` from the hashes and first words of each text's windows."""
    columns = [np.concatenate([np.zeros(0, np.int64), *column]) for column in (
        [np.full(len(key), scope) for scope, _, key, _ in found], [np.full(len(key), own) for _, own, key, _ in found],
        [key.view(np.int64) for *_, key, _ in found], [at for *_, at in found])]
    return pa.record_batch([pa.array(column.astype(np.int64)) for column in columns], ["scope", "text_key", "key", "at"])


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every few words in a row that lie in repeated strings, by their hash."""
    for batch in batches:
        out = []
        for scope, own, text, found in zip(*(batch.column(c).to_pylist() for c in ("scope", "text_key", "text", "runs"))):
            data = np.frombuffer(text.encode(), np.uint8)
            pairs = np.concatenate([np.frombuffer(x, np.int64).reshape(2, -1) for x in found], axis=1)
            open_bytes = np.concatenate([[0], np.cumsum(~covered(len(data), pairs[0], pairs[1] + REPEATED - 1))])
            start, end, _ = word_bounds(data, np.array([0, len(data)]))
            hashes = word_hashes(data, np.array([0, len(data)]))[0]
            for first, stop in zip(*runs(open_bytes[end] == open_bytes[start])):
                width = min(_WINDOW, stop - first)
                key, _, at = windows(hashes[first:stop], np.array([0, stop - first]), width)
                out.append((scope, own, key, at + first))
        yield _window_batch(out)


def _host_repeats(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeated windows of ``scope, text_key, text``, and those that a real share of the scope's pages hold.

    Rows of one ``text_key`` are one page, reached by several addresses.
    """
    distinct = texts.groupBy("scope", "text_key").agg(F.min("text").alias("text")).withColumn("doc_id", F.col("scope"))
    places = repeated_places(distinct, REPEATED, 24).withColumnRenamed("doc_id", "scope")
    listed = (distinct.join(places, ["scope", "text_key"]).select("scope", "text_key", "text", "runs")
              .mapInArrow(_repeated_windows, _WINDOWS))
    pages_of = texts.groupBy("scope").agg(F.countDistinct("text_key").alias("pages"))
    common = (listed.select("scope", "key", "text_key").distinct().groupBy("scope", "key").agg(F.count("*").alias("holders"))
              .filter(F.col("holders") >= _LEAST_PAGES).join(pages_of, "scope")
              .filter(F.col("holders") >= _SHARE * F.col("pages")).select("scope", "key"))
    return listed, common


def _boilerplate_in_articles(articles: DataFrame, common: DataFrame) -> DataFrame:
    """Where several articles of a host hold windows that are common around its articles: ``scope, text_key, places``."""
    def keys(batch: pa.RecordBatch) -> np.ndarray:
        # The sketch tells keys that it has met twice.
        return np.repeat(_scoped(batch.column("key").to_numpy(), batch.column("scope").to_numpy()), 2)

    sketch = repeated_keys(common, keys, 24)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            hashes, before = word_hashes(data, offsets)
            key, _, at = windows(hashes, before, _WINDOW)
            row = np.searchsorted(before, at, side="right") - 1
            scope, own = (batch.column(c).to_numpy()[row] for c in ("scope", "text_key"))
            held = maybe_repeated(sketch.value, _scoped(key, scope))
            yield pa.record_batch([pa.array(c[held]) for c in (scope, own, key.view(np.int64), at - before[row])],
                                  ["scope", "text_key", "key", "at"])

    met = articles.select("scope", "text_key", "text").mapInArrow(search, _WINDOWS).join(common, ["scope", "key"])
    several = (met.select("scope", "key", "text_key").distinct().groupBy("scope", "key").agg(F.count("*").alias("holders"))
               .filter(F.col("holders") >= _LEAST_PAGES).select("scope", "key"))
    return met.join(several, ["scope", "key"]).groupBy("scope", "text_key").agg(F.collect_set("at").alias("places"))


def _scoped(key: np.ndarray, scope: np.ndarray) -> np.ndarray:
    return key.view(np.uint64) ^ mix(scope.view(np.uint64))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words at their places; a marked article loses whole blocks only."""
    for batch in batches:
        texts = []
        for text, found, marked in zip(*(batch.column(c).to_pylist() for c in ("text", "places", "marked"))):
            if found:
                blocks = [block.split() for block in text.split("\n\n")]
                at = np.array(found)
                gone = iter(covered(sum(map(len, blocks)) + _WINDOW, at, at + _WINDOW).tolist())
                left = [[word for word in block if not next(gone)] for block in blocks]
                text = "\n\n".join(" ".join(block if marked else rest) for block, rest in zip(blocks, left) if rest)
            texts.append(text)
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page; blocks are joined by an empty line.

    Null and empty pages, and those that hold boilerplate alone, have an
    empty text. Pages of a null or unreadable address share one host.
    """
    spark = pages.sparkSession
    path = work_folder(spark, "pages")
    (pages.select("page_id", "url", "html")
     .mapInArrow(_read_pages, "page_id long, url string, text string, around string, marked boolean")
     .write.option("compression", "zstd").parquet(path))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//([^/?#]*)", 1))
    keyed = spark.read.parquet(path).withColumns({"scope": F.xxhash64(host), "text_key": F.xxhash64("text")})
    doubtful, articles = keyed.filter("not marked"), keyed.filter("marked")

    listed, common = _host_repeats(doubtful.select("scope", "text_key", "text"))
    places = listed.join(common, ["scope", "key"]).groupBy("scope", "text_key").agg(F.collect_set("at").alias("places"))
    around = snapshot(spark, _host_repeats(articles.select("scope", "text_key", F.col("around").alias("text")))[1], "page_repeats")
    # Few articles hold boilerplate; as a stored table of known size they spare the other texts a shuffle.
    in_articles = snapshot(spark, _boilerplate_in_articles(articles, around), "article_repeats")

    def cleaned(texts: DataFrame, found: DataFrame) -> DataFrame:
        return (texts.join(found, ["scope", "text_key"], "left").select("page_id", "url", "text", "places", "marked")
                .mapInArrow(_cut, "page_id long, url string, text string"))

    return cleaned(articles, in_articles).unionAll(cleaned(doubtful, places))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return page_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
