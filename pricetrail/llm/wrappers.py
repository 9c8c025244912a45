"""Main-text extraction by wrapper induction, which infers each host's template from its pages.

A host's most common DOM outline is used as its template, and every page is aligned with it. Each
template node is a slot that groups text blocks from many pages. Blocks that are constant within their
slot are boilerplate. The main content is the subtree where the varying text is concentrated.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from pricetrail.llm.dom import Block, Outline, align, parse
from pricetrail.llm.frames import (
    map_text_batches,
    join_by_document_key,
    with_struct_fields,
)
from pricetrail.session import materialise

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"

# Share of its parent's varying text a child must exceed to become the content node; lower if it contains the title.
_DOMINANCE, _TITLED_SHARE = 0.6, 0.25

_BLOCKS_SCHEMA = "array<struct<node: int, digest: long, chars: long, link_chars: long>>"
_ROWS_PER_BATCH = 256


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the main content of ``html`` into ``text``, calling `induce_wrappers` if no wrappers are given.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null or empty HTML yields an empty text, and malformed markup is parsed on a best-effort
    basis. Pages that have no host in their ``url``, have no wrapper, or don't match their host's template
    fall back to single-page heuristics. Duplicate rows get the same text.
    Empty input yields empty output. Other columns pass through unless they share a name with an output column.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    wrapper = F.struct("template", "content", "constants", "menus")
    # Store the wrapper temporarily in the text column, which the result overwrites anyway.
    joined = join_by_document_key(
        pages,
        wrappers.select(F.col("host").alias("key"), wrapper.alias("text")),
        _extract_host(),
    )
    text = _map_rows(_main_text, "string", F.col("html").cast("binary"), "text")
    return with_struct_fields(joined, F.struct(text.alias("text")))


def induce_wrappers(
    pages: DataFrame, min_share: float = 0.8, min_pages: int = 3
) -> DataFrame:
    """Infer one wrapper per ``host``: its ``template``, ``content`` slot, ``constants`` and ``menus``.

    A block is constant (boilerplate) if it appears in its slot on at least ``min_pages`` pages and at least
    ``min_share`` of the pages that populate the slot. A menu is a slot whose varying text is mostly links.
    All pages are used, deduplicated by their blocks so that a repeated article isn't mistaken for boilerplate.
    """
    host_pages = pages.select(
        _extract_host().alias("host"), F.col("html").alias("text")
    ).where(F.col("host") != "")
    page = map_text_batches(f"outline string, blocks {_BLOCKS_SCHEMA}", _parse_outlines)
    parsed = host_pages.select("host", page.alias("page")).select("host", "page.*")
    canonical_page = F.min(F.struct("outline", "blocks")).alias("page")
    deduped = parsed.groupBy("host", F.xxhash64("blocks.digest")).agg(canonical_page)
    deduped = materialise(deduped.select("host", "page.*"), "outlines")

    top_outline = F.max(F.struct("count", F.length("outline"), "outline"))["outline"]
    templates = (
        deduped.groupBy("host", "outline")
        .count()
        .groupBy("host")
        .agg(top_outline.alias("template"))
    )
    templates = materialise(templates, "templates")

    aligned = _map_rows(
        _blocks_in_slots,
        _BLOCKS_SCHEMA,
        _map_rows(_assign_slots, "array<int>", "outline", "template"),
        "blocks",
    )
    blocks = materialise(
        deduped.join(templates, "host").select("host", aligned.alias("blocks")),
        "aligned",
    )
    summary = (
        _slot_summaries(blocks, min_share, min_pages)
        .groupBy("host")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("node", F.col("chars") - F.col("link_chars")))
            ).alias("varying"),
            F.flatten(F.collect_list("constants")).alias("constants"),
            F.collect_list(
                F.when(2 * F.col("link_chars") > F.col("chars"), F.col("node"))
            ).alias("menus"),
        )
    )
    content = _map_rows(_content_slot, "int", "template", "varying")
    wrappers = (
        templates.join(summary, "host").withColumn("content", content).drop("varying")
    )
    return materialise(wrappers, "wrappers")


def _extract_host() -> Column:
    return F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1)


def _slot_summaries(blocks: DataFrame, min_share: float, min_pages: int) -> DataFrame:
    """Return the boilerplate hashes and the non-boilerplate character and link character counts per host and slot."""
    slot_keys = ["host", "node"]
    size_cols = ["chars", "link_chars"]
    sums = [F.sum(name).alias(name) for name in size_cols]
    all_blocks = blocks.select("host", F.inline("blocks"))
    slot_counts = (
        blocks.select("host", F.explode(F.array_distinct("blocks.node")).alias("node"))
        .groupBy(slot_keys)
        .count()
    )
    block_counts = all_blocks.groupBy(*slot_keys, "digest").agg(
        F.count("*").alias("pages"), *sums
    )
    boilerplate = block_counts.where(F.col("pages") >= min_pages).join(
        materialise(slot_counts, "slots"), slot_keys
    )
    boilerplate = boilerplate.where(F.col("pages") / F.col("count") >= min_share)
    # Subtract boilerplate from the totals to avoid shuffling all the blocks in a large host's slot to one task.
    negated = boilerplate.select(
        *slot_keys, "digest", *((-F.col(name)).alias(name) for name in size_cols)
    )
    combined = all_blocks.drop("digest").unionByName(negated, allowMissingColumns=True)
    return combined.groupBy(slot_keys).agg(
        F.collect_list(F.col("digest").bitwiseXOR(F.col("node"))).alias("constants"),
        *sums,
    )


def _map_rows(function: Callable, result_ddl: str, *columns: Column | str) -> Column:
    """Apply ``function`` row by row in an Arrow UDF. Results are cached per batch if all inputs are strings."""
    result_type = DataType.fromDDL(result_ddl)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            row_fn = (
                lru_cache(256)(function)
                if all(field.type == pa.string() for field in batch.type)
                else function
            )
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                values = [
                    field.to_pylist()
                    for field in batch.slice(offset, _ROWS_PER_BATCH).flatten()
                ]
                yield pa.array(list(map(row_fn, *values)), to_arrow_type(result_type))

    return F.arrow_udf(evaluate, result_type).asNondeterministic()(F.struct(*columns))


def _parse_outlines(batches: Iterator[list[bytes]]) -> Iterator[tuple]:
    for batch in batches:
        pages = [parse(html.decode(errors="replace")) for html in batch]
        blocks = [
            [(b.node, _digest(b), len(b.text), b.link_chars) for b in page_blocks]
            for _, page_blocks in pages
        ]
        yield [outline.to_text() for outline, _ in pages], blocks


def _digest(block: Block) -> int:
    return xxh3_64_intdigest(block.text.encode()) >> 1


def _assign_slots(outline: str, template: str) -> list[int]:
    """Map each page node to a template slot. Unmatched nodes inherit their parent's slot."""
    page = Outline.from_text(outline)
    matched = align(page, Outline.from_text(template))
    slots = []
    for node, parent in enumerate(page.parents):
        slots.append(matched[node] if node in matched else slots[parent])
    return slots


def _blocks_in_slots(slots: list[int], blocks: list[dict]) -> list[dict]:
    """Replace each block's node with its slot and deduplicate by slot and text digest."""
    remapped = (block | {"node": slots[block["node"]]} for block in blocks)
    return list(
        {(block["node"], block["digest"]): block for block in remapped}.values()
    )


def _content_slot(template: str, varying_chars: list[tuple[int, int]]) -> int:
    return _content_node(Outline.from_text(template), dict(varying_chars))


def _content_node(outline: Outline, varying_chars: dict[int, int]) -> int:
    """Find the content root by descending into the child with the title and enough text, or else most of the text.

    Stops at an ``article`` element. Preferring the title avoids selecting a long comment thread after a short article.
    """
    chars, children, node = outline.totals(varying_chars), outline.children(), 0
    title_chars = outline.totals(
        {
            node_id: n
            for node_id, n in varying_chars.items()
            if outline.tag(node_id) == "h1"
        }
    )
    while outline.tag(node) != "article":
        containers = [
            child for child in children[node] if not outline.is_passage(child)
        ]
        titled = [
            c
            for c in containers
            if title_chars[c]
            and chars[c] - title_chars[c] > _TITLED_SHARE * chars[node]
        ]
        candidates = (
            titled
            if len(titled) == 1
            else [c for c in containers if chars[c] > _DOMINANCE * chars[node]]
        )
        if not candidates:
            break
        (node,) = candidates
    return node


def _main_text(html: bytes | None, wrapper: dict | None) -> str:
    outline, blocks = parse((html or b"").decode(errors="replace"))
    content_root = None
    if wrapper and wrapper["template"]:
        slots = _assign_slots(outline.to_text(), wrapper["template"])
        boilerplate_hashes = set(wrapper["constants"])
        menu_slots = set(wrapper["menus"])
        blocks = [
            block
            for block in blocks
            if _digest(block) ^ slots[block.node] not in boilerplate_hashes
        ]
        blocks = [
            block
            for block in blocks
            if slots[block.node] not in menu_slots or not _is_link(outline, block)
        ]
        if wrapper["content"] in slots:
            node = slots.index(wrapper["content"])
            if (
                outline.labels[node]
                == Outline.from_text(wrapper["template"]).labels[wrapper["content"]]
            ):
                content_root = node
    if content_root is None:
        blocks, chars_by_node = [
            block for block in blocks if not _is_link(outline, block)
        ], Counter()
        for block in blocks:
            chars_by_node[block.node] += len(block.text) - block.link_chars
        content_root = _content_node(outline, chars_by_node)

    content_nodes = outline.below({content_root})
    titles = [block.node for block in blocks if outline.tag(block.node) == "h1"]
    if titles and content_nodes.isdisjoint(titles):
        content_nodes.add(
            max(
                (title for title in titles if title < content_root),
                default=content_root,
            )
        )
    return "\n".join(block.text for block in blocks if block.node in content_nodes)


def _is_link(outline: Outline, block: Block) -> bool:
    return 2 * block.link_chars > len(block.text) and outline.tag(block.node) != "h1"
