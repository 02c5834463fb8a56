"""Main text extraction from web pages using wrapper induction.

Pages are grouped by host and their DOM trees are aligned, assigning a slot id to each shared
position. Slots with constant text are template, and slots with varying text are content. Ads and
user comments also vary, so the content is filtered further: by markup or, if no article is marked
up, to the slot that contains the host's headlines and most of its text.
"""

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    lower,
    regexp_extract,
    struct,
    xxhash64,
)

from footfall.llm.batches import (
    Columns,
    map_partitions,
    map_slices,
    build_output_schema,
    sanitize_text,
    iter_tuples,
)
from footfall.llm.dom import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADLINE,
    MAIN,
    Node,
    TreeShapeIndex,
    parse,
)
from footfall.llm.tables import hash_bucket, count_buckets

# Only hosts with over 1 / MAX_LARGE_HOSTS of all pages are salted, which bounds the broadcast table.
MAX_LARGE_HOSTS = 100_000
# A cohort is full once its compressed trees reach this size, regardless of its page count.
MAX_COHORT_BYTES = 2**22
# A slot is template if over this fraction of its text recurs across pages, e.g. a rotating notice.
RECURRING_SHARE = 0.7
# A block in a content slot is template if it appears on at least this fraction and number of pages.
CONSTANT_SHARE, CONSTANT_PAGES = 0.9, 5
# A slot with the headlines is the host's article slot if it has over this fraction of the body text.
ARTICLE_SHARE = 0.6
MENU_LINK_SHARE = 0.7
WHOLE_PAGE_SLOT = 0
_HOST_PATTERN = r"^\s*(?:[^:/?#]*:)?(?://)?(?:[^/?#@]*@)?([^:/?#]*)"


class BlockRun(NamedTuple):
    """A page's text blocks in one slot, with their markup roles, such as article or main."""

    slot: int
    blocks: list[str]
    roles: frozenset[str]
    is_menu: bool


def _count_chars(blocks: Iterable[str]) -> int:
    return sum(map(len, blocks))


def _count_subtree_chars(node: Node) -> int:
    return sum(_count_chars(descendant.blocks) for descendant in node.walk())


def _filter_boilerplate(runs: list[BlockRun]) -> list[BlockRun]:
    """Drop boilerplate, keeping only the article or main section if it has at least 25% of the text."""
    runs = [run for run in runs if FURNITURE not in run.roles]
    total_chars = sum(_count_chars(run.blocks) for run in runs if not run.is_menu)
    for role in (ARTICLE, MAIN):
        role_runs = [
            run
            for run in runs
            if role in run.roles and (role == ARTICLE or not run.is_menu)
        ]
        if (
            role_runs
            and 4 * sum(_count_chars(run.blocks) for run in role_runs) >= total_chars
        ):
            return role_runs
    return [run for run in runs if HEADER not in run.roles and not run.is_menu]


class PageTemplate:
    """A cohort's shared template, induced by aligning each page with the most common tree shape."""

    def __init__(self, trees: list[Node]):
        self._shapes, self._slots = TreeShapeIndex(), {}
        shapes = list(map(self._shapes.number, trees))
        ref_shape = Counter(shapes).most_common(1)[0][0]
        self._pages = [
            self._aligned(tree, shape, ref_shape) for tree, shape in zip(trees, shapes)
        ]
        self._enclosing = {WHOLE_PAGE_SLOT: (WHOLE_PAGE_SLOT,)}
        for (parent, _), slot in self._slots.items():
            self._enclosing[slot] = (*self._enclosing[parent], slot)
        self._sightings: dict[int, Counter[str]] = defaultdict(Counter)
        self._witnesses = 0
        for runs in self._pages:
            self._observe(runs)
        self._template_slots = set(filter(self._mostly_recurs, self._sightings))

    def texts(self) -> Iterator[str]:
        """Yield the main text of each page, in input order."""
        contents = list(map(self._content, self._pages))
        article_slot = self._story_slot(run for runs in contents for run in runs)
        for runs in contents:
            article_runs = [
                x
                for x in runs
                if ARTICLE in x.roles or article_slot in self._enclosing[x.slot]
            ]
            # A page with no headline in its article has a different layout, so keep all its content.
            selected_runs = (
                article_runs
                if any(HEADLINE in run.roles for run in article_runs)
                else runs
            )
            yield "\n".join(block for run in selected_runs for block in run.blocks)

    def _content(self, runs: list[BlockRun]) -> list[BlockRun]:
        varying_runs = [run._replace(blocks=self._varying(run)) for run in runs]
        return [run for run in _filter_boilerplate(varying_runs) if run.blocks]

    def _story_slot(self, runs: Iterable[BlockRun]) -> int:
        """Return the innermost (highest id) slot containing most of the headline and body text."""
        headline_chars, body_chars = Counter(), Counter()
        for run in runs:
            char_counts = headline_chars if HEADLINE in run.roles else body_chars
            char_counts.update(
                dict.fromkeys(self._enclosing[run.slot], _count_chars(run.blocks))
            )
        candidates = (
            slot
            for slot, size in headline_chars.items()
            if 2 * size > headline_chars[WHOLE_PAGE_SLOT]
        )
        threshold = ARTICLE_SHARE * body_chars[WHOLE_PAGE_SLOT]
        return max(
            (slot for slot in candidates if body_chars[slot] > threshold),
            default=WHOLE_PAGE_SLOT,
        )

    def _aligned(self, tree: Node, shape: int, ref_shape: int) -> list[BlockRun]:
        iter_runs = partial(
            self._runs, tree, shape, ref_shape, WHOLE_PAGE_SLOT, frozenset()
        )
        runs = list(iter_runs(container=None))
        if any(FURNITURE not in run.roles for run in runs) or len(runs) < 2:
            return runs
        # Some sites wrap the whole page in a form, or in a container with a name like "sidebar-left".
        container = max(
            (node for node in tree.walk() if node.role == FURNITURE),
            key=_count_subtree_chars,
        )
        wraps_page = len(container.children) > 1 and container.label.startswith(
            ("form", "div", "article")
        )
        return list(iter_runs(container)) if wraps_page else runs

    def _runs(
        self,
        node: Node,
        shape: int,
        ref_shape: int | None,
        slot: int,
        roles: frozenset[str],
        container: Node | None,
    ) -> Iterator[BlockRun]:
        if node.role == MAIN:
            roles -= {FURNITURE}
        if node.role and node is not container:
            roles |= {node.role}
        if node.blocks:
            is_menu = node.linked_chars > MENU_LINK_SHARE * _count_chars(node.blocks)
            yield BlockRun(slot, node.blocks, roles, is_menu and HEADLINE not in roles)
        matches = {} if ref_shape is None else self._shapes.match(shape, ref_shape)[1]
        unmatched: Counter[str] = Counter()
        for index, child in enumerate(node.children):
            child_shape = self._shapes.children[shape][index]
            if index in matches:
                child_key = matches[index]
                child_ref_shape = self._shapes.children[ref_shape][matches[index]]
            else:
                unmatched[child.label] += 1
                child_key = (child.label, unmatched[child.label])
                child_ref_shape = None
            child_slot = self._slots.setdefault((slot, child_key), len(self._slots) + 1)
            yield from self._runs(
                child, child_shape, child_ref_shape, child_slot, roles, container
            )

    def _observe(self, runs: list[BlockRun]) -> None:
        """Count a page's blocks, skipping duplicate pages so articles are not mistaken for template."""
        content = _filter_boilerplate(runs)
        total_chars = sum(_count_chars(run.blocks) for run in content)
        new_chars = _count_chars(
            b
            for run in content
            for b in run.blocks
            if b not in self._sightings[run.slot]
        )
        is_article = all(ARTICLE in run.roles for run in content)
        if new_chars > (total_chars / 2 if is_article else 0):
            self._witnesses += 1
            for run in runs:
                self._sightings[run.slot].update(set(run.blocks))

    def _mostly_recurs(self, slot: int) -> bool:
        block_stats = [
            (len(block) * count, count)
            for block, count in self._sightings[slot].items()
        ]
        recurring_chars = sum(size for size, count in block_stats if count > 1)
        return recurring_chars > RECURRING_SHARE * sum(size for size, _ in block_stats)

    def _varying(self, run: BlockRun) -> list[str]:
        if run.slot in self._template_slots and ARTICLE not in run.roles:
            return []
        template_threshold = max(CONSTANT_SHARE * self._witnesses, CONSTANT_PAGES)
        return [
            block
            for block in run.blocks
            if self._sightings[run.slot][block] < template_threshold
        ]


def _parse_pages(batch: pa.RecordBatch) -> Columns:
    compress = zstandard.ZstdCompressor().compress
    trees = [compress(pickle.dumps(parse(html))) for html in batch["html"].to_pylist()]
    return {**{name: batch[name] for name in batch.schema.names}, "tree": trees}


def _iter_cohorts(pages: Iterable[tuple], cohort_pages: int) -> Iterator[list[tuple]]:
    """Batch consecutive pages into bounded cohorts, merging any remainder into the last full one."""
    previous, current, num_bytes = [], [], 0
    for page in pages:
        current.append(page)
        num_bytes += len(page[-1])
        if len(current) >= cohort_pages or num_bytes >= MAX_COHORT_BYTES:
            if previous:
                yield previous
            previous, current, num_bytes = current, [], 0
    yield previous + current


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    cohort_pages: int = 64,
) -> DataFrame:
    """Return each row's id, URL and main ``text``, with one block per line in document order.

    All pages are used for wrapper induction. Large hosts are split into cohorts of about
    ``cohort_pages``, each with its own template, so no task holds a whole host in memory. Null or
    empty pages produce empty text. Pages without a host are grouped under an empty host name, and
    single-page hosts rely on markup alone. Duplicate rows are preserved; other columns are dropped.
    """
    host = lower(regexp_extract(sanitize_text(url_col), _HOST_PATTERN, 1))
    df = pages.select(id_col, url_col, host, sanitize_text(html_col)).toDF(
        "id", "url", "host", "html"
    )
    pages_per_bucket = max(cohort_pages, df.count() // MAX_LARGE_HOSTS + 1)
    bucket_counts = df.groupBy("host").agg(
        count_buckets(F.count("*"), pages_per_bucket).alias("lanes")
    )
    df = df.join(broadcast(bucket_counts.filter("lanes > 1")), "host", "left")
    salt = hash_bucket(coalesce("lanes", lit(1)), "id", "url", "html").alias("part")
    df = df.select(struct("host", salt).alias("lane"), "id", "url", "html")
    tree_schema = build_output_schema(df, ["lane", "id", "url"], "tree binary")
    trees = map_slices(df, "html", _parse_pages, tree_schema)

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, bucket in groupby(
            iter_tuples(batches, "lane", "id", "url", "tree"), itemgetter(0)
        ):
            for cohort in _iter_cohorts(bucket, cohort_pages):
                _, ids, urls, compressed = zip(*cohort)
                template = PageTemplate(
                    [pickle.loads(zstandard.decompress(tree)) for tree in compressed]
                )
                yield {
                    "id": list(ids),
                    "url": list(urls),
                    "text": list(template.texts()),
                }

    partitioned = trees.repartition("lane").sortWithinPartitions(
        "lane", xxhash64("id", "url", "tree")
    )
    extracted = map_partitions(
        partitioned,
        extract_partition,
        build_output_schema(df, ["id", "url"], "text string"),
    )
    return extracted.toDF(id_col, url_col, "text")
