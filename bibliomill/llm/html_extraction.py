"""Extract the main text of web pages using a wrapper inferred from all pages of the same host."""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomill.llm.batches import decode_texts, iter_text_blocks, slice_texts_by_size
from bibliomill.llm.columns import join_annotations, text_or_empty
from bibliomill.llm.markup import (
    BOILERPLATE_PREFIX,
    LINKS_LABEL,
    TEXT_LABEL,
    parse_html,
    get_tag,
)
from bibliomill.llm.wrappers import (
    Term,
    limit_sequence_lengths,
    match_to_wrapper,
    dumps,
    generalize,
    loads,
    prune_singletons,
)
from bibliomill.operators.joins import salted_join
from bibliomill.session import materialize

MAX_BROADCAST_BYTES = 32 << 20

# Number of salt buckets per host at each level of the tree aggregation.
_MERGE_PARTS = (4096, 64, 1)
_MAX_BUFFERED_TERMS = 100_000
_EXPRESSION_SCHEMA = "host string, shape string, wrapper string"

_MIN_TEMPLATE_PAGES = 3
_TEMPLATE_FRACTION = 0.8
_TEMPLATE_WEIGHT = 0.02
_LANDMARK_WEIGHT = 8
_OWN_PROSE_FRACTION = 0.2
_PROSE_TAGS = {
    TEXT_LABEL,
    *"blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre ul".split(),
}


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or an empty string if the URL is null or has no host."""
    return F.regexp_extract(
        F.lower(text_or_empty(url)),
        r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)",
        1,
    )


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Infer a union-free regular expression matching all pages of each host, as ``(host, wrapper)`` with JSON wrappers.

    Pages with the same shape are pre-aggregated before the shuffle. Shapes are then aligned in a fixed
    order in a salted tree aggregation, which spreads large hosts across tasks and makes the result
    independent of partitioning. Null pages are treated as empty, and pages without a host form one site.
    """
    texts = pages.select(
        extract_host(url).alias("host"), text_or_empty(html).alias("text")
    )
    expressions = texts.mapInArrow(_aggregate_page_shapes, _EXPRESSION_SCHEMA)
    for num_buckets in _MERGE_PARTS:
        salted = expressions.withColumn(
            "part", F.pmod(F.xxhash64("shape"), F.lit(num_buckets)).cast("string")
        )
        ordered = salted.repartition("host", "part").sortWithinPartitions(
            "host", "part", "shape"
        )
        expressions = ordered.mapInArrow(
            partial(_merge_parts, is_last=num_buckets == 1), _EXPRESSION_SCHEMA
        )
    return materialize(expressions.drop("shape"))


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Extract each page's article into ``text``, replacing any existing column of that name.

    Each page is aligned with its host's wrapper, by default from :func:`infer_wrappers` on these pages.
    The article is the element whose slots hold most of the site's variable text, plus its headline.
    It excludes site-wide template text, link lists, boxes between paragraphs, trailing comments,
    and boilerplate that the markup identifies as a menu, header, advert or similar.
    Character references are decoded, and whitespace within and between blocks collapses to one space.

    Null, empty and boilerplate-only pages produce an empty string. A page whose host has no wrapper is
    analyzed on its own. Page length is unlimited. Text extraction and boilerplate removal work at any depth,
    but plain containers over 60 levels deep are flattened into their parent. Duplicate rows are preserved
    and get the same text, ties go to the first element, and empty input produces empty output.

    Wrappers are broadcast if their total size is at most ``broadcast_bytes``. Otherwise a shuffle join
    is used, with salting for large hosts.
    """
    wrappers = infer_wrappers(pages, url, html) if wrappers is None else wrappers
    total_bytes = (
        wrappers.agg(F.sum(F.octet_length("host") + F.octet_length("wrapper"))).first()[
            0
        ]
        or 0
    )
    host_wrappers = wrappers.select(F.col("host").alias("key"), "wrapper")

    def extract_articles(texts: pa.Array, serialized_wrappers: pa.Array) -> pa.Array:
        articles = []
        for row_slice in slice_texts_by_size(texts, 1 << 21):
            payloads = serialized_wrappers[row_slice].to_pylist()
            wrapper_cache = {
                payload: loads(payload) for payload in set(payloads) if payload
            }
            articles += [
                extract_page_text(page, wrapper_cache.get(payload))
                for page, payload in zip(decode_texts(texts[row_slice]), payloads)
            ]
        return pa.array(articles, pa.string())

    extract_udf = F.arrow_udf(extract_articles, "string").asNondeterministic()
    host_wrappers, join_func = (
        (F.broadcast(host_wrappers), type(pages).join)
        if total_bytes <= broadcast_bytes
        else (host_wrappers, salted_join)
    )
    page = text_or_empty(html)
    return join_annotations(
        pages,
        extract_host(url),
        host_wrappers,
        lambda annotation: {"text": extract_udf(page, annotation["wrapper"])},
        join_func,
    )


def extract_page_text(page: str, wrapper: Term | None = None) -> str:
    """Extract the article text from a single HTML page."""
    root, blocks = parse_html(page)
    return " ".join(
        blocks[index]
        for index in sorted(_PageLayout(root, wrapper or root).article_blocks())
    )


def _aggregate_page_shapes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate expressions by host and page shape. Only statistics are combined, so order doesn't matter."""
    buffer, num_buffered_terms = {}, 0
    for block in iter_text_blocks(batches):
        for host, page in zip(block["host"].to_pylist(), decode_texts(block["text"])):
            expression = limit_sequence_lengths(parse_html(page)[0])
            key = (host, expression.pattern())
            terms = list(expression.walk())
            for term in terms:
                term.blocks.clear()
            if key in buffer:
                generalize(buffer[key], expression)
            else:
                buffer[key], num_buffered_terms = expression, num_buffered_terms + len(
                    terms
                )
        if num_buffered_terms > _MAX_BUFFERED_TERMS:
            yield from _to_record_batches(buffer.items())
            buffer, num_buffered_terms = {}, 0
    yield from _to_record_batches(buffer.items())


def _merge_parts(
    batches: Iterator[pa.RecordBatch], is_last: bool
) -> Iterator[pa.RecordBatch]:
    """Merge sorted rows into one expression per host and salt bucket, reducing pairwise to bound memory."""

    def merge(expressions: Iterable[Term]) -> Term:
        return reduce(
            lambda acc, expression: limit_sequence_lengths(generalize(acc, expression)),
            expressions,
        )

    def merge_shapes(rows: Iterable[dict]) -> Term:
        shape_groups = groupby(rows, lambda row: row["shape"])
        wrapper = merge(
            merge(loads(row["wrapper"]) for row in shape_rows)
            for _, shape_rows in shape_groups
        )
        return prune_singletons(wrapper) if is_last else wrapper

    buckets = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        lambda row: (row["host"], row["part"]),
    )
    return _to_record_batches((key, merge_shapes(rows)) for key, rows in buckets)


def _to_record_batches(
    expressions: Iterable[tuple[tuple[str, str], Term]],
) -> Iterator[pa.RecordBatch]:
    rows = (
        {"host": host, "shape": shape, "wrapper": dumps(term)}
        for (host, shape), term in expressions
    )
    return (pa.RecordBatch.from_pylist(list(chunk)) for chunk in batched(rows, 256))


class _PageLayout:
    """A page's terms, annotated with site-wide statistics from the matching wrapper terms."""

    def __init__(self, root: Term, wrapper: Term):
        self._root = root
        self._known: dict[Term, Term] = {}
        self._slots: dict[Term, list[Term]] = {}
        self._tags: dict[Term, set[str]] = {}
        self._weights: dict[Term, float] = {}
        self._take_stock(root, wrapper)

    def article_blocks(self) -> set[int]:
        """Return the indices of the text blocks that belong to the article."""
        article = self._root
        while get_tag(article) != "article" and (
            main_child := self._main_child(article)
        ):
            article = main_child
        slots = [
            slot
            for child in self._article_parts(article)
            for slot in self._slots[child]
            if slot.label != LINKS_LABEL
        ]
        variable_chars = sum(
            self._known[slot].chars for slot in slots if not self._is_template(slot)
        )
        # If almost no text varies, the site's pages are duplicates of one article.
        are_duplicates = 10 * variable_chars < sum(
            self._known[slot].chars for slot in slots
        )

        def filter_content(candidates: list[Term]) -> list[Term]:
            return [
                slot
                for slot in candidates
                if are_duplicates or not self._is_template(slot)
            ]

        has_container = get_tag(article) not in ("page", "html", "body")
        headlines = chain(
            self._headlines(article, inside=has_container),
            self._headlines(self._root, inside=False),
        )
        return {
            index
            for slot in filter_content(slots)
            + next(filter(None, map(filter_content, headlines)), [])
            for index in slot.blocks
        }

    def _article_parts(self, article: Term) -> list[Term]:
        """Return the article's children, excluding trailing comments and, if paragraphs outweigh them, named leaf divs."""
        children = self._children(article)
        comments = set(filter(self._holds_comments, children))
        prose_indices = (
            index
            for index, child in enumerate(children)
            if "p" in self._tags[child] and child not in comments
        )
        excluded = comments.intersection(
            children[max(prose_indices, default=len(children)) :]
        )
        leaf_divs = [
            child
            for child in children
            if child.label.startswith("div.") and _is_leaf(child)
        ]
        paragraphs = [child for child in children if get_tag(child) == "p"]
        if sum(map(self._weights.get, leaf_divs)) < sum(
            map(self._weights.get, paragraphs)
        ):
            excluded.update(leaf_divs)
        return [child for child in children if child not in excluded]

    def _take_stock(self, term: Term, wrapper_term: Term) -> None:
        """Recursively record a term's slots, tags and weight (its amount of variable text on a typical page)."""
        self._known[term] = wrapper_term
        pairs = match_to_wrapper(term.items, wrapper_term.items)
        term.items = [page_item for page_item, _ in pairs]
        for page_item, wrapper_item in pairs:
            self._take_stock(page_item, wrapper_item)
        children = self._children(term)
        self._tags[term] = {get_tag(term)}.union(
            *(self._tags[child] for child in children)
        )
        self._slots[term] = (
            [term]
            if term.blocks
            else [slot for child in children for slot in self._slots[child]]
        )
        if term.blocks:
            is_boilerplate = term.label == LINKS_LABEL or (
                wrapper_term.digest is not None and wrapper_term.pages > 1
            )
            self._weights[term] = (
                wrapper_term.chars
                / wrapper_term.places
                * (_TEMPLATE_WEIGHT if is_boilerplate else 1)
            )
        else:
            avg_repeats = (
                wrapper_term.occurrences / wrapper_term.places
                if self._is_record(term)
                else 1
            )
            self._weights[term] = (
                sum(self._weights[child] for child in children) / avg_repeats
            )

    def _children(self, term: Term) -> list[Term]:
        """Return child terms with groups flattened, skipping boilerplate unless it wraps the whole article."""
        children = []
        for item in term.items:
            if item.is_group:
                children += self._children(item)
            elif (
                not item.label.startswith(BOILERPLATE_PREFIX)
                or "main" in self._tags[item]
                or self._frames_article(item)
            ):
                children.append(item)
        return children

    def _frames_article(self, term: Term) -> bool:
        tags = self._tags[term]
        repeated_paragraphs = (
            node
            for node in term.walk()
            if get_tag(node) == "p" and self._known[node].repeated
        )
        return "h1" in tags and (
            "article" in tags or {"form", "p"} <= tags or any(repeated_paragraphs)
        )

    def _main_child(self, term: Term) -> Term | None:
        """Return the child container that holds the article, or ``None`` if ``term`` itself is the article."""

        def score(child: Term) -> float:
            tags = self._tags[child]
            is_landmark = "article" in tags or "main" in tags or {"h1", "p"} <= tags
            return self._weights[child] * (_LANDMARK_WEIGHT if is_landmark else 1)

        children = self._children(term)
        containers = [
            child
            for child in children
            if get_tag(child) not in _PROSE_TAGS and child.items
        ]
        best = max(containers, key=score, default=None)
        if best is None:
            return None
        siblings = [
            child
            for child in children
            if child is not best and not self._holds_comments(child)
        ]
        prose_siblings = [
            child
            for child in siblings
            if get_tag(child) in _PROSE_TAGS or self._continues(child, best)
        ]
        return (
            best
            if sum(self._weights[child] for child in prose_siblings)
            < _OWN_PROSE_FRACTION * score(best)
            else None
        )

    def _continues(self, term: Term, other: Term) -> bool:
        """Return whether two containers look like paragraphs or sections of the same text."""
        if term.label != other.label or get_tag(term) in ("td", "tr"):
            return False
        return (_is_leaf(term) and _is_leaf(other)) or (
            term.label != "div" and "p" in self._tags[term]
        )

    def _headlines(self, term: Term, inside: bool) -> Iterator[list[Term]]:
        """Yield the slots of each ``h1`` outside boilerplate. Headers are also searched when ``inside`` the article."""
        if get_tag(term) == "h1":
            yield self._slots[term]
        for item in term.items:
            if not item.label.startswith(BOILERPLATE_PREFIX) or (
                inside and "header" in item.label
            ):
                yield from self._headlines(item, inside)

    def _is_template(self, slot: Term) -> bool:
        """Return whether a slot's text is identical across most of the site, not just in duplicates of one article."""
        wrapper_term = self._known[slot]
        wrapper_root = self._known[self._root]
        return wrapper_term.digest is not None and wrapper_term.pages >= max(
            _MIN_TEMPLATE_PAGES, _TEMPLATE_FRACTION * wrapper_root.pages
        )

    def _is_record(self, term: Term) -> bool:
        """Return whether a term is a repeated multi-field record with no heading, such as a comment or teaser."""
        is_repeated = self._known[term].repeated and get_tag(term) in (
            "article",
            "div",
            "li",
        )
        return (
            is_repeated
            and len(self._slots[term]) > 1
            and self._tags[term].isdisjoint(("h1", "h2", "h3", "ol", "ul"))
        )

    def _holds_comments(self, term: Term) -> bool:
        """Return whether a term contains records, or variable text under a site-wide template heading."""
        children = self._children(term)
        if children and get_tag(children[0]) in ("h2", "h3", "h4"):
            if self._is_fixed(children[0]) and not self._is_fixed(term):
                return True
        return self._is_record(term) or any(map(self._holds_comments, children))

    def _is_fixed(self, term: Term) -> bool:
        return all(map(self._is_template, self._slots[term]))


def _is_leaf(term: Term) -> bool:
    return not any(item.items for item in term.items)
