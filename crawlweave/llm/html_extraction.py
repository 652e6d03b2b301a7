"""Extract the main text of web pages using per-host wrapper induction.

1. Merge a sample of each host's pages into a wrapper, a tree of slots.
2. Parse every page once and align it with the wrapper to assign each text block to a slot.
3. Aggregate slot contents across all pages. Text that is constant in its slot is template text,
   and slots whose text varies are content.
4. Remove menus and ads, which can also vary, if the markup identifies them or if they are outside
   the slot where the host's non-template text is concentrated.

A host's pages are never collected into a single task. The wrapper has bounded size, and templates
and regions are DataFrames joined to the pages, so a host may have any number of layouts.
"""

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from crawlweave.functions.addresses import extract_host
from crawlweave.functions.arrays import let, prefix_scan
from crawlweave.llm.page_trees import FLOW_TAGS, Element, Page, parse_page
from crawlweave.llm.tree_matching import Slot, assign_slots, fingerprint, induce_wrapper
from crawlweave.llm.workers import ship_library, iter_slices
from crawlweave.plans.lineage import materialize
from crawlweave.plans.ordering import top_k_per_group
from crawlweave.plans.skew import lookup_join

WRAPPER_PAGES = 6
# Text is constant if it appears in a slot in at least this fraction of the stories with that slot.
# It must also appear in at least two stories, or four inside an element marked up as the article.
CONSTANT_SHARE = 0.8

_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "print": pa.int64(),
        "chars": pa.int32(),
        "headline": pa.bool_(),
    }
    | {"slot": pa.int64()}
)
_CONTAINER_TYPE = pa.struct(
    {"slot": pa.int64(), "depth": pa.int32(), "first": pa.int32(), "last": pa.int32()}
)
_ALIGNED_SCHEMA = pa.schema(
    {"story": pa.int64(), "marked": pa.bool_()}
    | {"blocks": pa.list_(_BLOCK_TYPE), "containers": pa.list_(_CONTAINER_TYPE)}
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. A line break ends a block, and the headline is included in the
    text. All rows are preserved and other columns are ignored. Null or empty HTML yields an empty
    string. If a page has no host, or is its host's only page, extraction relies on markup alone.
    Duplicates of a story count once, so they do not cause it to be classified as template text.
    """
    ship_library(pages.sparkSession)
    fallback_host = F.concat(F.lit("/"), F.xxhash64("html").cast("string"))
    host = F.coalesce(extract_host("url"), fallback_host).alias("host")
    pages = pages.select("page_id", "url", host, "html")
    aligned = _align_pages(
        lookup_join(pages, materialize(_induce_host_wrappers(pages)), "host")
    )
    # Page ids may be duplicated or null. Materialize a surrogate key before use to keep it stable.
    aligned = materialize(aligned.withColumn("row_id", F.monotonically_increasing_id()))
    templates = materialize(_find_template_positions(aligned))
    regions = materialize(
        _find_page_regions(materialize(_container_shares(aligned, templates)))
    )

    positions = "transform(blocks, (block, place) -> place)"
    region_positions = f"""array_union(
        filter({positions}, place -> blocks[place].headline),
        flatten(transform(filter(containers, c -> c.slot = region),
            c -> sequence(c.first, c.last))))"""
    content_positions = f"array_except(if(region IS NULL, {positions}, {region_positions}), coalesce(template, array()))"
    text = f"array_join(transform(sort_array({content_positions}), place -> blocks[place].text), '\\n') AS text"
    annotated = aligned.join(templates, "row_id", "left").join(
        regions, "row_id", "left"
    )
    return annotated.selectExpr("page_id", "url", text)


def _induce_host_wrappers(pages: DataFrame) -> DataFrame:
    def induce_host_wrapper(sample: pa.Table) -> pa.Table:
        roots = (
            parse_page(html.as_py()).root for html in sample.sort_by("position")["html"]
        )
        wrapper = json.dumps(induce_wrapper(roots))
        return pa.table({"host": sample["host"][:1], "wrapper": [wrapper]})

    hashed_pages = pages.select("host", "html", F.xxhash64("html").alias("draw"))
    sample = top_k_per_group(hashed_pages, ["host"], ["draw"], WRAPPER_PAGES)
    return sample.groupBy("host").applyInArrow(
        induce_host_wrapper, "host string, wrapper string"
    )


def _align_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` and ``wrapper`` by ``blocks``, ``containers``, ``marked`` and ``story``."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_wrapper = lru_cache(256)(
            lambda wrapper: Slot.from_lists(json.loads(wrapper))
        )
        for batch in batches:
            for html_chunk in iter_slices(batch["html"]):
                chunk = batch[: len(html_chunk)]
                batch = batch[len(html_chunk) :]
                wrappers = map(load_wrapper, chunk["wrapper"].to_pylist())
                rows = list(map(_align_page, html_chunk.to_pylist(), wrappers))
                passthrough = chunk.drop_columns(["html", "wrapper"])
                aligned = pa.RecordBatch.from_pylist(rows, _ALIGNED_SCHEMA)
                yield pa.record_batch(
                    passthrough.columns + aligned.columns, names=schema.names
                )

    schema = StructType(
        [*pages.drop("html", "wrapper").schema, *from_arrow_schema(_ALIGNED_SCHEMA)]
    )
    return pages.mapInArrow(align_batches, schema)


def _align_page(html: str | None, wrapper: Slot) -> dict:
    """Parse a page and align its text blocks with the wrapper's slots.

    The ``story`` fingerprint uses only the headlines if the page has both article markup and a
    headline. Otherwise it also includes the longest block.
    """
    page = parse_page(html)
    slots = assign_slots(wrapper, page.root)
    blocks = [
        {
            "text": text,
            "print": fingerprint(f"{slots[element]}/{text}"),
            "chars": len(text),
            "headline": element.tag == "h1",
            "slot": slots[element],
        }
        for element, text in page.blocks
    ]
    story_key_parts = [block["text"] for block in blocks if block["headline"]]
    if not (page.marked and story_key_parts):
        story_key_parts.append(
            max((text for _, text in page.blocks), key=len, default="")
        )
    return {
        "story": fingerprint("\n".join(story_key_parts)),
        "marked": page.marked,
        "blocks": blocks,
        "containers": [] if page.marked else _extract_containers(page, slots),
    }


def _extract_containers(page: Page, slots: dict[Element, int]) -> list[dict]:
    """Return the container elements with the positions of their ``first`` and ``last`` blocks.

    Similar siblings missing from the wrapper share a slot, so they are disambiguated by order.
    """
    first, last = {}, {}
    for position, (element, _) in enumerate(page.blocks):
        first.setdefault(element, position)
        last[element] = position
    for element in reversed(slots):
        if element in first:
            first[element.parent] = min(
                first.get(element.parent, len(page.blocks)), first[element]
            )
            last[element.parent] = max(last.get(element.parent, 0), last[element])
    path_hashes, sibling_counts = {None: 0}, Counter()
    for element, slot in slots.items():
        sibling_counts[element.parent, slot] += element.tag not in FLOW_TAGS
        path_hashes[element] = fingerprint(
            f"{path_hashes[element.parent]}/{slot}/{sibling_counts[element.parent, slot]}"
        )
    return [
        dict(
            slot=path_hashes[element],
            depth=element.depth,
            first=first[element],
            last=last[element],
        )
        for element in slots
        if element in first and element.tag not in FLOW_TAGS and element.children
    ]


def _templates(aligned: DataFrame) -> DataFrame:
    """Return the ``host`` and fingerprint (``print``) of each text that is constant in its slot."""
    blocks = aligned.selectExpr(
        "host",
        "story",
        "marked",
        "inline(arrays_zip(blocks.slot, blocks.print)) AS (slot, print)",
    )
    slot_counts = blocks.groupBy("host", "slot").agg(
        F.count_distinct("story").alias("with_slot")
    )
    repeated_texts = (
        blocks.groupBy("host", "slot", "print", "marked")
        .agg(F.count_distinct("story").alias("with_text"))
        .where("with_text >= if(marked, 4, 2)")
    )
    return (
        lookup_join(repeated_texts, slot_counts, ["host", "slot"])
        .where(f"with_text >= {CONSTANT_SHARE} * with_slot")
        .select("host", "print")
    )


def _find_template_positions(aligned: DataFrame) -> DataFrame:
    """Return the ``template`` block positions for each ``row_id`` that has template text."""
    blocks = aligned.selectExpr(
        "row_id", "host", "posexplode(blocks.print) AS (place, print)"
    )
    template_blocks = lookup_join(
        blocks, materialize(_templates(aligned)), ["host", "print"], "semi"
    )
    return template_blocks.groupBy("row_id").agg(
        F.collect_list("place").alias("template")
    )


def _container_shares(aligned: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute each container's ``share`` of its page's non-template text and a ``headline`` flag.

    Only pages without article markup are included. Pages with the same non-template text have the
    same ``page`` hash and container ``start`` offsets.
    """

    def mask_template(values: str) -> str:
        return f"transform({values}, (x, place) -> if(array_contains(template, place), 0, int(x)))"

    def sum_in_container(prefix_sums: str) -> str:
        return f"({prefix_sums}[c.last + 1] - {prefix_sums}[c.first])"

    shares = let(
        f"""transform(containers, c -> named_struct(
            'slot', c.slot, 'depth', c.depth, 'start', chars_before[c.first],
            'share', try_divide({sum_in_container("chars_before")}, element_at(chars_before, -1)),
            'headline', int({sum_in_container("headlines_before")} > 0)))""",
        lengths=mask_template("chars"),
        headlines=mask_template("headline"),
        chars_before=f"concat(array(0), {prefix_scan('lengths')})",
        headlines_before=f"concat(array(0), {prefix_scan('headlines')})",
    )
    page_hash = "xxhash64(filter(print, (x, place) -> array_contains(template, place) IS NOT TRUE))"
    metadata_columns = ("blocks.print", "blocks.chars", "blocks.headline")
    return (
        aligned.where("NOT marked AND size(containers) > 0")
        .select("row_id", "host", "story", "containers", *metadata_columns)
        .join(templates, "row_id", "left")
        .withColumn("page", F.expr(page_hash))
        .selectExpr("row_id", "host", "story", "page", f"inline_outer({shares})")
        .where("share > 0")
    )


def _find_host_regions(shares: DataFrame) -> DataFrame:
    """Return the ``host``, ``slot`` and mean ``share`` of the main content containers.

    A slot qualifies if it averages over 75% of the non-template text, or over 40% and usually
    contains the headline.
    """
    return (
        shares.drop("row_id")
        .distinct()
        .groupBy("host", "slot", "story", "page")
        .agg(F.sum("share").alias("share"), F.max("headline").alias("headline"))
        .groupBy("host", "slot")
        .agg(
            F.avg("share").alias("share"),
            F.avg("headline").alias("headline"),
            F.count_distinct("story").alias("seen"),
        )
        .where("seen >= 2 AND (share > 0.75 OR share > 0.4 AND headline > 0.5)")
        .select("host", "slot", "share")
    )


def _find_page_regions(shares: DataFrame) -> DataFrame:
    """Return the slot of the innermost content ``region`` for each ``row_id`` that has one."""
    candidates = lookup_join(
        shares.drop("share"), materialize(_find_host_regions(shares)), ["host", "slot"]
    )
    return candidates.groupBy("row_id").agg(
        F.expr("max((depth, share, slot)).slot AS region")
    )
