"""Main-text extraction by wrapper induction over the pages of each host.

DOM trees are aligned incrementally with a wrapper using simple tree matching (Yang 1991). Text that
occurs in the same wrapper slot on nearly all pages is template text; slots that vary are content.
Adverts, menus and comments also vary, so content is narrowed to the article: the region around the
slot with the most text, excluding links, repeated records and elements marked up as boilerplate.

A host's distinct pages are parsed and aligned in cohorts, which spreads a hot host across tasks.
The cohort wrappers are merged into one per host, and slot statistics are aggregated over all the
host's pages before any block is classified. Pages and texts are identified by 128-bit digests.
Intermediate results store digests instead of text, so the pages are parsed again for the output.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yardlake.functions.quoting import sql_name
from yardlake.llm import landmarks, tasks
from yardlake.llm.dom import Element, Page, Shape
from yardlake.operators.joins import broadcast_if_small
from yardlake.storage.scratch import short_lived_shuffles, stored, temporary

_HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)"
_CONSTANT_SHARE = 0.8
_MENU_LINK_SHARE = 0.7
_HEADED_WEIGHT = 3
_DIGEST_BYTES = 16
_BLOCK_TYPE = pa.struct(
    {
        "slot": pa.int64(),
        "digest": pa.binary(),
        "chars": pa.int64(),
        "linked_chars": pa.int64(),
        "tag": pa.string(),
        **dict.fromkeys(["element", "box", "box_end"], pa.int64()),
    }
)
_ALIGNED_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "cohort": pa.int64(),
        "outline": pa.string(),
        "page": pa.binary(),
        "size": pa.int64(),
        "kin": pa.binary(),
        "is_marked": pa.bool_(),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)


def extract_text(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    cohort_pages: int = 48,
) -> DataFrame:
    """Replace the HTML column with ``text``, the article's blocks joined by newlines.

    Null or empty HTML yields an empty string. A page with no host, or the only page of its host,
    has no template and is classified by its own structure. Duplicate articles do not count towards
    template detection. All rows are preserved, and an existing ``text`` column is overwritten.
    """
    passthrough_columns = pages.drop(html_column, "text").columns
    columns_by_alias = {
        f"carried_{i}": name for i, name in enumerate(passthrough_columns)
    }
    host = F.lower(F.regexp_extract(F.make_valid_utf8(url_column), _HOST_PATTERN, 1))
    pages_with_host = pages.select(
        *(
            pages[sql_name(name)].alias(alias)
            for alias, name in columns_by_alias.items()
        ),
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(F.make_valid_utf8(html_column), F.lit("")).alias("html"),
    )
    with short_lived_shuffles(pages.sparkSession):
        content_blocks = _select_content_blocks(
            with_cohorts(pages_with_host, cohort_pages)
        )

    # The join has its own shuffle, so AQE can split partitions skewed by heavily duplicated pages.
    joined = pages_with_host.withColumn("page", _page_digest()).join(
        content_blocks.hint("merge"), "page"
    )
    text = tasks.batched_udf(pages.sparkSession, _join_block_texts, "string")(
        F.struct("html", "kept")
    )
    return joined.select(*columns_by_alias, text).toDF(*passthrough_columns, "text")


def _select_content_blocks(pages_with_cohort: DataFrame) -> DataFrame:
    """Return each distinct ``page`` with the indices of its content blocks in ``kept``."""
    cohorts = pages_with_cohort.groupBy("host", "cohort")
    with temporary(
        cohorts.applyInArrow(_align_cohort, from_arrow_schema(_ALIGNED_SCHEMA))
    ) as aligned:
        slot_stats = _aggregate_host_slot_stats(aligned, _map_host_slots(aligned))
        page_blocks = aligned.select("host", "cohort", "page", "is_marked", "blocks")
        cogrouped = page_blocks.groupBy("host", "cohort").cogroup(
            slot_stats.groupBy("host", "cohort")
        )
        return stored(
            cogrouped.applyInArrow(
                _select_cohort_blocks, "page binary, kept array<int>"
            )
        )


def _join_block_texts(rows: pa.Array) -> pa.Array:
    @cache
    def parse_texts(html: str) -> list[str]:
        return [block.text for block in landmarks.candidates(Page(html))[0]]

    pages = zip(*(column.to_pylist() for column in rows.flatten()))
    return pa.array(
        ["\n".join(parse_texts(html)[i] for i in indices) for html, indices in pages],
        pa.string(),
    )


def with_cohorts(pages: DataFrame, cohort_pages: int) -> DataFrame:
    """Deduplicate pages within each partition, adding a digest and a per-host ``cohort`` number.

    Duplicates do not affect the number of cohorts. A page without a host gets its own cohort.
    """
    synthetic_host = F.when(F.col("host") == "", F.concat(F.lit("/"), F.hex("page")))
    pages = pages.select("host", "html", _page_digest().alias("page"))
    pages = pages.withColumn("host", F.coalesce(synthetic_host, "host"))
    n_cohorts = F.ceil(F.count_distinct("page") / cohort_pages).alias("cohorts")
    large_hosts = broadcast_if_small(
        stored(pages.groupBy("host").agg(n_cohorts).filter("cohorts > 1"))
    )
    return (
        tasks.map_partitions(
            pages, _deduplicate_pages, "host string, html string, page binary"
        )
        .join(large_hosts, "host", "left")
        .withColumn(
            "cohort", F.pmod(F.xxhash64("page"), F.coalesce("cohorts", F.lit(1)))
        )
        .drop("cohorts")
    )


def extract_main_texts(htmls: Sequence[str]) -> list[str]:
    """Extract one host's texts in memory, like ``extract_text``, regardless of page order."""
    wrapper, pages = _align_pages({_digest(html): html for html in htmls})
    slot_stats = {
        i: _SlotStats(slot.is_record) for i, slot in enumerate(wrapper.descendants())
    }
    digests_by_group: dict[bytes, set[bytes]] = defaultdict(set)
    for page in pages:
        lengths = {block.digest: block.chars for block in page.blocks}
        seen = digests_by_group[page.kin] if page.kin else set()
        if 2 * sum(lengths[digest] for digest in lengths if digest in seen) <= sum(
            lengths.values()
        ):
            blocks_by_slot = defaultdict(list)
            for block in page.blocks:
                blocks_by_slot[block.slot].append(block)
            for slot, blocks in blocks_by_slot.items():
                slot_stats[slot].add_page(blocks)
        seen.update(lengths)
    texts = {
        page.page: "\n".join(
            page.texts[i]
            for i in _select_article_blocks(page.blocks, page.is_marked, slot_stats)
        )
        for page in pages
    }
    return [texts[_digest(html)] for html in htmls]


@dataclass(eq=False)
class Slot:
    """A node of the wrapper tree."""

    label: str
    children: list[Slot] = field(default_factory=list)
    is_record: bool = False

    @classmethod
    def from_outline(cls, outline: list) -> Slot:
        label, children, is_record = outline
        return cls(label, list(map(cls.from_outline, children)), is_record)

    def outline(self) -> list:
        return [
            self.label,
            [child.outline() for child in self.children],
            self.is_record,
        ]

    def descendants(self) -> Iterator[Slot]:
        """Yield this slot and its descendants in preorder, which defines the slot IDs."""
        yield self
        for child in self.children:
            yield from child.descendants()

    def mark_as_record(self) -> None:
        """Mark this subtree as a record on all pages, even those where it occurs only once."""
        for slot in self.descendants():
            slot.is_record = True


class Matching(NamedTuple):
    """A tree matching: the matched node count, the shape's slot and the child matchings."""

    size: int
    slot: Slot
    children: dict[Shape | Slot, Matching]


def simple_tree_matching(slot: Slot, shape: Shape | Slot) -> Matching:
    """Find the maximum matching under matched roots, preserving labels, depth and sibling order."""
    indices_by_label: dict[str, list[int]] = {}
    for i, child in enumerate(shape.children):
        indices_by_label.setdefault(child.label, []).append(i)
    # best[i] holds the maximum size for the shape's first i children and a linked list of pairs.
    best = [(0, None)] * (len(shape.children) + 1)
    for candidate in slot.children:
        for i in reversed(indices_by_label.get(candidate.label, ())):
            child, (size, pairs) = shape.children[i], best[i]
            child_matching = simple_tree_matching(candidate, child)
            for j in range(i + 1, len(best)):
                if best[j][0] >= size + child_matching.size:
                    break
                best[j] = size + child_matching.size, (child, child_matching, pairs)
    (size, pairs), children = best[-1], {}
    while pairs:
        child, children[child], pairs = pairs
    return Matching(size + 1, slot, children)


def _add_unmatched_slots(shape: Shape | Slot, matching: Matching) -> Matching:
    """Insert a new slot for each unmatched node, after the slot of its left sibling."""
    slots, index = matching.slot.children, 0
    for child in shape.children:
        if child not in matching.children:
            slots.insert(index, Slot(child.label))
            matching.children[child] = Matching(0, slots[index], {})
        index = (
            slots.index(
                _add_unmatched_slots(child, matching.children[child]).slot, index
            )
            + 1
        )
    return matching


class _Block(NamedTuple):
    """A text block. Its container spans element indices ``box`` to ``box_end``, inclusive."""

    slot: int
    digest: bytes
    chars: int
    linked_chars: int
    tag: str
    element: int
    box: int
    box_end: int

    def is_in_box_of(self, other: _Block) -> bool:
        return other.box <= self.element <= other.box_end


class _AlignedPage(NamedTuple):
    """An aligned page with the candidate blocks that its markup does not exclude.

    ``kin`` is the grouping key for near-duplicate detection. A page is left out of the slot
    statistics if larger pages in its group contain most of its text. Marked-up articles share one
    group. Other pages are grouped by title, since their shared text may just be template text.
    """

    page: bytes
    size: int
    kin: bytes | None
    is_marked: bool
    texts: list[str]
    blocks: list[_Block]


@dataclass
class _SlotStats:
    """A slot's text statistics across distinct articles. ``pages_by_text`` may omit rare texts."""

    is_record: bool = False
    n_pages: int = 0
    n_texts: int = 0
    n_held: int = 0
    chars: int = 0
    linked_chars: int = 0
    varying_chars: int = 0
    pages_by_text: Counter = field(default_factory=Counter)

    def add_page(self, blocks: list[_Block]) -> None:
        lengths = {block.digest: block.chars for block in blocks}
        new_lengths = [
            chars
            for digest, chars in lengths.items()
            if digest not in self.pages_by_text
        ]
        self.n_pages += 1
        self.n_texts += len(new_lengths)
        self.n_held += len(lengths)
        self.chars += sum(block.chars for block in blocks)
        self.linked_chars += sum(block.linked_chars for block in blocks)
        self.varying_chars += sum(new_lengths)
        self.pages_by_text.update(lengths.keys())

    def is_content(self, block: _Block, in_article: bool) -> bool:
        """Return whether the block is neither a menu nor template text.

        The page threshold for template text is higher inside an article, and higher still in a
        slot whose text varies.
        """
        is_menu = (
            self.linked_chars > _MENU_LINK_SHARE * self.chars and block.tag != "h1"
        )
        is_varying = self.n_texts * self.n_pages > 2 * self.n_held
        threshold = max(
            5 if is_varying else 3 if in_article else 2, _CONSTANT_SHARE * self.n_pages
        )
        return not is_menu and self.pages_by_text[block.digest] < threshold


def _digest(text: str) -> bytes:
    return hashlib.sha256(text.encode(errors="surrogatepass")).digest()[:_DIGEST_BYTES]


def _page_digest() -> Column:
    return F.unhex(F.sha2(F.concat_ws("/", "host", "html"), 256)).substr(
        1, _DIGEST_BYTES
    )


def _deduplicate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[bytes] = set()
    for batch in batches:
        new_pages = {
            page: i
            for i, page in enumerate(batch["page"].to_pylist())
            if page not in seen
        }
        seen.update(new_pages)
        if new_pages:
            yield batch.take(list(new_pages.values()))


def _align_pages(htmls: Mapping[bytes, str]) -> tuple[Slot, list[_AlignedPage]]:
    """Align HTML pages keyed by digest. Return the wrapper and the aligned pages, largest first."""
    wrapper = Slot("body")
    alignments = {}
    parsed_pages = []
    for digest, html in sorted(
        htmls.items(), key=lambda item: (-len(item[1]), item[1])
    ):
        page = Page(html)
        shape = page.elements[0].shape
        if shape not in alignments:
            alignments[shape] = _add_unmatched_slots(
                shape, simple_tree_matching(wrapper, shape)
            )
        matchings = {page.elements[0]: alignments[shape]}
        for element in page.elements[1:]:
            matchings[element] = matchings[element.parent].children[element.shape]
        for element in landmarks.records(page):
            matchings[element].slot.mark_as_record()
        parsed_pages.append((digest, page, matchings))
    slot_ids = {slot: i for i, slot in enumerate(wrapper.descendants())}
    aligned = []
    for digest, page, matchings in parsed_pages:
        slots = {
            element: slot_ids[matching.slot] for element, matching in matchings.items()
        }
        aligned.append(_build_aligned_page(page, digest, len(htmls[digest]), slots))
    return wrapper, aligned


def _build_aligned_page(
    page: Page, digest: bytes, size: int, slots: dict[Element, int]
) -> _AlignedPage:
    (candidates, is_marked), containers = landmarks.candidates(
        page
    ), landmarks.find_containers(page)
    indices = {element: i for i, element in enumerate(page.elements)}
    subtree_ends, blocks = {}, []
    for element in reversed(page.elements):
        subtree_ends[element] = (
            subtree_ends[element.children[-1]] if element.children else indices[element]
        )
    for element, text, linked_chars in candidates:
        position = (
            indices[element],
            indices[containers[element]],
            subtree_ends[containers[element]],
        )
        blocks.append(
            _Block(
                slots[element],
                _digest(text),
                len(text),
                linked_chars,
                element.tag,
                *position,
            )
        )
    group_key = b"marked" if is_marked else _digest(page.title) if page.title else None
    return _AlignedPage(
        digest, size, group_key, is_marked, [block.text for block in candidates], blocks
    )


def _align_cohort(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one aligned row per distinct page. Only the first holds the wrapper's ``outline``."""
    htmls = {}
    for batch in batches:
        htmls.update(zip(batch["page"].to_pylist(), batch["html"].to_pylist()))
    wrapper, pages = _align_pages(htmls)
    rows = [
        {"host": key[0].as_py(), "cohort": key[1].as_py(), **page._asdict()}
        for page in pages
    ]
    rows[0]["outline"] = json.dumps(wrapper.outline())
    yield pa.RecordBatch.from_pylist(rows, _ALIGNED_SCHEMA)


def _map_host_slots(aligned: DataFrame) -> DataFrame:
    """Map each cohort's slots to the slot IDs and record flags of the merged host wrapper."""
    outlines = aligned.filter("outline IS NOT NULL").select("host", "cohort", "outline")
    schema = "host string, cohort long, slots array<long>, records array<boolean>"
    return stored(outlines.groupBy("host").applyInArrow(_merge_wrappers, schema))


def _merge_wrappers(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_slots(slot: Slot, matching: Matching) -> Iterator[Slot]:
        matching.slot.is_record |= slot.is_record
        yield matching.slot
        for child in slot.children:
            yield from merge_slots(child, matching.children[child])

    wrapper = Slot("body")
    cohorts = defaultdict(list)
    slots = {}
    for batch in batches:
        for outline, cohort in zip(
            batch["outline"].to_pylist(), batch["cohort"].to_pylist()
        ):
            cohorts[outline].append(cohort)
    for outline in sorted(cohorts, key=lambda outline: (-len(outline), outline)):
        root = Slot.from_outline(json.loads(outline))
        slots[outline] = list(
            merge_slots(
                root, _add_unmatched_slots(root, simple_tree_matching(wrapper, root))
            )
        )
    slot_ids = {slot: i for i, slot in enumerate(wrapper.descendants())}
    for outline, host_slots in slots.items():
        mapping = {
            "slots": [slot_ids[s] for s in host_slots],
            "records": [s.is_record for s in host_slots],
        }
        rows = [
            {"host": key[0].as_py(), "cohort": cohort, **mapping}
            for cohort in cohorts[outline]
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _drop_near_duplicate_pages(aligned: DataFrame) -> DataFrame:
    """Return the digests of pages that are not near-duplicates, comparing across cohorts."""
    texts = F.expr(
        "array_distinct(transform(blocks, block -> struct(block.digest, block.chars)))"
    )
    total_chars = F.expr(
        "aggregate(held, 0L, (total, text) -> total + text.chars)"
    ).alias("total")
    source_page = F.struct((-F.col("size")).alias("rank"), "page", total_chars).alias(
        "holder"
    )
    originals = (
        aligned.filter("kin IS NOT NULL")
        .withColumn("held", texts)
        .select("host", "kin", source_page, "held")
        .select("host", "kin", "holder", F.inline("held"))
        .groupBy("host", "kin", "digest", "chars")
        .agg(F.min("holder").alias("holder"))
        .groupBy("holder.page", "holder.total")
        .agg(F.sum("chars").alias("new"))
        .filter("2 * new >= total")
    )
    return originals.select("page").union(aligned.filter("kin IS NULL").select("page"))


def _aggregate_host_slot_stats(aligned: DataFrame, slots: DataFrame) -> DataFrame:
    """Compute the host-wide ``_SlotStats`` fields for each ``slot`` of each cohort."""
    blocks = (
        aligned.join(slots, ["host", "cohort"])
        .join(_drop_near_duplicate_pages(aligned).hint("merge"), "page", "left_semi")
        .select("host", "page", "slots", F.inline("blocks"))
        .withColumn("host_slot", F.get("slots", F.col("slot").cast("int")))
        .withColumn("varying_chars", F.col("chars"))
    )
    slot_key = ["host", "host_slot"]
    text_key = ["digest", "varying_chars"]
    sums = [F.sum(name).alias(name) for name in ("chars", "linked_chars")]
    page_texts = blocks.groupBy(*slot_key, "page", *text_key).agg(*sums)
    is_first = (
        F.row_number().over(Window.partitionBy("page", "host_slot").orderBy("digest"))
        == 1
    )
    counts = F.count("*").alias("n"), F.count_if("is_first").alias("firsts")
    text_stats = stored(
        page_texts.withColumn("is_first", is_first)
        .groupBy(*slot_key, *text_key)
        .agg(*sums, *counts)
    )
    totals = text_stats.groupBy(*slot_key).agg(
        *sums,
        F.sum("firsts").alias("n_pages"),
        F.count("*").alias("n_texts"),
        F.sum("n").alias("n_held"),
        F.sum("varying_chars").alias("varying_chars"),
    )
    frequent_texts = (
        text_stats.filter("n > 1")
        .join(totals.select(*slot_key, "n_pages"), slot_key)
        .filter(F.col("n") >= _CONSTANT_SHARE * F.col("n_pages"))
        .groupBy(*slot_key)
        .agg(F.collect_list(F.struct("digest", "n")).alias("common"))
    )
    cohort_slots = slots.select("*", F.posexplode("slots").alias("slot", "host_slot"))
    cohort_slots = cohort_slots.select(
        *slot_key, "cohort", "slot", F.get("records", "slot").alias("is_record")
    )
    slot_stats = cohort_slots.join(
        stored(totals.join(frequent_texts, slot_key, "left")), slot_key, "left"
    )
    return stored(
        slot_stats.filter("is_record OR n_pages > 0").fillna(0).drop("host_slot")
    )


def _select_cohort_blocks(pages: pa.Table, slots: pa.Table) -> pa.Table:
    slot_stats = defaultdict(_SlotStats)
    for row in slots.drop_columns(["host", "cohort"]).to_pylist():
        slot, frequent_texts = row.pop("slot"), row.pop("common") or ()
        pages_by_text = Counter({text["digest"]: text["n"] for text in frequent_texts})
        slot_stats[slot] = _SlotStats(**row, pages_by_text=pages_by_text)
    block_indices = [
        _select_article_blocks(
            [_Block(**block) for block in blocks], is_marked, slot_stats
        )
        for blocks, is_marked in zip(
            pages["blocks"].to_pylist(), pages["is_marked"].to_pylist()
        )
    ]
    return pa.table(
        {"page": pages["page"], "kept": pa.array(block_indices, pa.list_(pa.int32()))}
    )


def _select_article_blocks(
    blocks: list[_Block], is_marked: bool, slots: Mapping[int, _SlotStats]
) -> list[int]:
    """Return the indices of the page's blocks that belong to the article."""
    content = [
        i
        for i, block in enumerate(blocks)
        if slots[block.slot].is_content(block, is_marked)
    ]
    non_records = [i for i in content if not slots[blocks[i].slot].is_record]
    if any(blocks[i].tag == "p" for i in non_records):
        content = non_records
    return (
        _select_main_slot_blocks(blocks, content, slots)
        if content and not is_marked
        else content
    )


def _select_main_slot_blocks(
    blocks: list[_Block], content: list[int], slots: Mapping[int, _SlotStats]
) -> list[int]:
    """Select blocks in the container of the slot with the most varying text, plus its headline."""
    headlines = [i for i in content if blocks[i].tag == "h1"]

    def score_block(block: _Block) -> int:
        chars = slots[block.slot].varying_chars + block.chars
        in_headline_container = headlines and block.is_in_box_of(blocks[headlines[0]])
        return chars * _HEADED_WEIGHT if in_headline_container else chars

    main_block = max((blocks[i] for i in content), key=score_block)
    region = [i for i in content if blocks[i].is_in_box_of(main_block)]
    if all(blocks[i].tag != "h1" for i in region):
        region[:0] = [i for i in headlines if i < region[0]][-1:]
    return region
