"""Main text extraction from web pages by diffing each page against its nearest neighbours on the same host.

Pages with similar paths on a host share a template. Their visible lines are aligned by longest common subsequence
(LCS) and the shared lines are removed. The remaining lines locate the page body. Markup heuristics handle only what
diffing cannot detect: boilerplate that varies between pages, such as comments and rotating adverts, and the template
of a single-page host. They never remove an element that contains the body.

Pages are sorted by host and path and split into balanced range partitions (``stretches``), so a large host is spread
over many tasks and each task holds only a few pages in memory. Each page is parsed once and shuffled once, compressed.
"""

import pickle
from bisect import bisect_left, bisect_right
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import chain, groupby, islice, repeat, starmap
from operator import lshift
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.frames import get_shuffle_partitions
from funnelwright.llm.html_lines import ARTICLE, MAIN, PLAIN, Line, text_lines
from funnelwright.llm.words import iter_chunk_slices

# Each page is compared with this many pages on either side of it.
NEIGHBOUR_RADIUS = 2

# A line is removed from a marked-up article only if this share of the pages within this radius also contain it.
CONTEXT_RADIUS = 8
TEMPLATE_THRESHOLD = 0.8

# A neighbour containing this share of a page's text is a duplicate, rather than another page with the same template.
DUPLICATE_THRESHOLD = 0.9

# Weights for locating the page body, applied to text next to the page's own title, in each zone, in suspected
# boilerplate and in boilerplate. A boilerplate element counts only if diffing shows that it holds the page's title.
TITLE_WEIGHT = 5
ZONE_WEIGHTS = {PLAIN: 1, MAIN: 1.5, ARTICLE: 2}
SUSPECTED_BOILERPLATE_WEIGHT = 0.25
BOILERPLATE_WEIGHT = 0.1

_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_ROWS_PER_BATCH = 256


class _PartitionBounds(NamedTuple):
    """Each range partition's first key, and the lowest and highest keys that its pages need as context."""

    firsts: list[bytes]
    lows: list[bytes]
    highs: list[bytes]


class ExtractionResult(NamedTuple):
    """A page's ``kept`` lines and the number of ``shared`` template lines that were removed."""

    kept: list[Line]
    shared: int


class _Page(NamedTuple):
    row: dict
    lines: list[Line]


def extract_main_text(
    pages: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row per page with ``page_id``, ``url`` and ``text``: its content lines in order, joined by spaces.

    ``n_shared`` counts the lines removed as template, and ``n_set_apart`` those removed based on their markup.

    Null, empty and malformed HTML is accepted, and a page without content gets an empty string. Long pages are not
    truncated. Pages without a URL have no neighbours. Pages with the same URL are ordered by id, duplicate rows are
    preserved, and duplicates of an article are not treated as each other's template. Other columns are ignored, and
    empty input gives empty output.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    keyed = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        F.lower(host).alias("host"),
        _sort_key(F.lower(host), path, F.col(id_col).cast("string")).alias("key"),
        F.col(html_col).alias("html"),
    )
    id_schema = f"page_id {keyed.schema['page_id'].dataType.simpleString()}, url string"
    bounds = _compute_partition_bounds(keyed.select("key"))
    parsed = keyed.mapInArrow(
        partial(_parse_pages, bounds),
        f"{id_schema}, host string, key binary, stretch long, is_own boolean, lines binary",
    )
    partitioned = parsed.repartitionById(
        max(1, len(bounds.firsts)), F.col("stretch").cast("int")
    )
    output_schema = f"{id_schema}, text string, n_shared long, n_set_apart long"
    return partitioned.sortWithinPartitions("key", "lines").mapInArrow(
        _extract_partition, output_schema
    )


def find_common_lines(lines: Sequence, other_lines: Sequence) -> set[int]:
    """Return the indices in ``lines`` of a longest common subsequence, using Hyyrö's bit-parallel method (2004)."""
    shared, masks = set(lines) & set(other_lines), {}
    columns = [item for item in other_lines if item in shared]
    for column, item in enumerate(columns):
        bits, offset = masks.get(item, (0, column))
        masks[item] = bits | 1 << column - offset, offset
    rows = [index for index, item in enumerate(lines) if item in shared]
    return {
        rows[row]
        for row in _align_lcs([masks[lines[index]] for index in rows], len(columns))
    }


def remove_boilerplate(
    lines: Sequence[Line],
    neighbours: Iterable[Sequence[Line]],
    context_pages: Sequence[Sequence[Line]] = (),
) -> ExtractionResult:
    """Remove the lines that a page shares with its neighbours, then the lines outside its body.

    Two articles may quote the same sentence, so a line within the body counts as template only if every neighbour
    contains it. In a marked-up article, this requires at least two neighbours and most of the host's ``context_pages``.
    """
    templates = _find_template_lines(lines, neighbours)
    match_counts = Counter(chain(*templates))
    unique_lines = [line for index, line in enumerate(lines) if not match_counts[index]]
    body = _find_body_line(lines, unique_lines, is_compared=bool(templates))
    if body is None:
        return ExtractionResult([], len(lines) - len(unique_lines))

    body_containers = {
        body.box,
        *(
            line.box
            for line in unique_lines
            if body.article and line.article == body.article
        ),
    }
    get_page_counts = cache(
        lambda: Counter(
            text for page in context_pages for text in {line.text for line in page}
        )
    )

    def is_template(line: Line, match_count: int) -> bool:
        if line.box not in body_containers:
            return match_count > 0
        if match_count < max(len(templates), 2 if body.article else 1):
            return False
        return not body.article or get_page_counts()[
            line.text
        ] >= TEMPLATE_THRESHOLD * len(context_pages)

    remaining = {
        index: line
        for index, line in enumerate(lines)
        if not is_template(line, match_counts[index])
    }
    content = {
        index: line
        for index, line in remaining.items()
        if line.zone == body.zone and not _is_boilerplate(line, body)
    }
    return ExtractionResult(
        _select_body_lines(content, body), len(lines) - len(remaining)
    )


def _find_body_line(
    lines: Sequence[Line], unique_lines: Sequence[Line], is_compared: bool
) -> Line | None:
    """Return a line from the container with the most text in ``unique_lines``, weighted by markup."""
    title_containers = {
        line.article or line.box
        for line in unique_lines
        if line.is_title and (is_compared or not line.furniture)
    }

    def weight(line: Line) -> float:
        has_title = (line.article or line.box) in title_containers
        discount = (
            BOILERPLATE_WEIGHT * (has_title and line.furniture in title_wrappers)
            if line.furniture
            else 1
        )
        return (
            discount
            * (SUSPECTED_BOILERPLATE_WEIGHT if line.suspect else 1)
            * ZONE_WEIGHTS[line.zone]
            * TITLE_WEIGHT**has_title
        )

    title_wrappers = {
        line.furniture for line in unique_lines if line.is_title and is_compared
    }
    scores = Counter()
    for line in unique_lines:
        is_text = not line.furniture if line.is_title else not line.in_links
        scores[line.box] += is_text * len(line.text) * weight(line)
    return max(
        filter(weight, lines),
        key=lambda line: (scores[line.box], weight(line)),
        default=None,
    )


def _is_boilerplate(line: Line, body: Line) -> bool:
    return any(
        element and body.box.start not in element
        for element in (line.furniture, line.suspect)
    )


def _select_body_lines(content: dict[int, Line], body: Line) -> list[Line]:
    """Return the marked-up article containing the body, or else the consecutive runs related to the body or title.

    Other runs, such as comments under a shared heading, are dropped. So are links, and bare text outside a body made
    of paragraphs.
    """
    title = next((line for line in content.values() if line.is_title), None)
    if body.article:
        containers = {
            body.box,
            *(
                line.box
                for line in content.values()
                if line.is_title or not line.in_links
            ),
        }
        articles = body.article, (title or body).article
        return [
            line
            for line in content.values()
            if line.article in articles and line.box in containers
        ]

    has_paragraphs = any(
        line.box == body.box and not (line.is_bare or line.is_title)
        for line in content.values()
    )

    def is_prose(line: Line) -> bool:
        is_bare_outside_body = (
            has_paragraphs and line.is_bare and line.box.start not in body.box
        )
        return not is_bare_outside_body and (line is title or not line.in_links)

    def belongs_to_body(line: Line) -> bool:
        return (
            line is title
            or line.path == body.path
            or line.box.start in body.box
            or body.box.start in line.box
        )

    prose_indices = enumerate(
        index for index, line in content.items() if is_prose(line)
    )
    runs = (
        [content[index] for _, index in run]
        for _, run in groupby(prose_indices, lambda pair: pair[1] - pair[0])
    )
    return [line for run in runs if any(map(belongs_to_body, run)) for line in run]


def _find_template_lines(
    lines: Sequence[Line], neighbours: Iterable[Sequence[Line]]
) -> list[set[int]]:
    """Return the indices of the lines shared with each neighbour that is not a duplicate of the page.

    A duplicate has the same title or nearly all of the non-boilerplate text. There are two exceptions. A title shared
    by every neighbour may be the site name, unless it is in a marked-up article. If every neighbour has nearly all of
    the text, the page may be a short one in a large template, which is detected by a container with no shared lines.
    """

    def content_length(indices: Iterable[int]) -> int:
        return sum(len(lines[index].text) for index in content.intersection(indices))

    def has_unique_container(shared: set[int]) -> bool:
        return bool(
            {lines[index].box for index in content}
            - {lines[index].box for index in content & shared}
        )

    texts = [line.text for line in lines]
    titles = {index for index, line in enumerate(lines) if line.is_title}
    content_wrappers = {range(0), *(lines[index].furniture for index in titles)}
    content = {
        index for index, line in enumerate(lines) if line.furniture in content_wrappers
    }
    alignments = [
        find_common_lines(texts, [line.text for line in other]) for other in neighbours
    ]
    headlines = {index for index in titles if not lines[index].furniture}
    different_title = [
        shared for shared in alignments if not headlines or titles - shared
    ]
    candidates = (
        different_title
        if different_title or any(lines[index].article for index in headlines)
        else alignments
    )
    templates = [
        shared
        for shared in candidates
        if content_length(shared) < DUPLICATE_THRESHOLD * content_length(content)
    ]
    return templates or list(filter(has_unique_container, different_title))


def _align_lcs(masks: Sequence[tuple[int, int]], width: int) -> Iterator[int]:
    """Yield the row indices of an LCS, given each row's matching columns as a (bitmask, column offset) pair.

    A zero bit in a row's state marks a column where the LCS length increases. To limit memory use on long pages, the
    forward pass stores only periodic checkpoints, and the states in between are recomputed during backtracking.
    """

    def iter_states(state: int, rows: Sequence[tuple[int, int]]) -> Iterator[int]:
        yield state
        for mask in starmap(lshift, rows):
            state = ((state + (state & mask)) | (state & ~mask)) & full_mask
            yield state

    full_mask = (1 << width) - 1
    column = width
    stride = int(len(masks) ** 0.5) + 1
    for block, checkpoint in reversed(
        list(enumerate(islice(iter_states(full_mask, masks), 0, None, stride)))
    ):
        states = list(
            iter_states(checkpoint, masks[block * stride : (block + 1) * stride])
        )
        for step in reversed(range(len(states) - 1)):
            prefix_mask = (1 << column) - 1
            if (states[step + 1] & prefix_mask).bit_count() < (
                states[step] & prefix_mask
            ).bit_count():
                column = (
                    lshift(*masks[block * stride + step]) & prefix_mask
                ).bit_length() - 1
                yield block * stride + step


def _sort_key(*parts: Column) -> Column:
    """Build a binary key that sorts identically in Spark and Python."""
    return F.concat_ws("\0", *parts).cast("binary")


def _compute_partition_bounds(keys: DataFrame) -> _PartitionBounds:
    """Range-partition only the keys and derive the bounds from the first and last few keys of each partition."""

    def extract_edge_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_keys = (key for batch in batches for key in batch["key"].to_pylist())
        if head := list(islice(sorted_keys, CONTEXT_RADIUS)):
            yield pa.record_batch(
                {"ends": [head + list(deque(sorted_keys, CONTEXT_RADIUS))]}
            )

    partitioned = keys.repartitionByRange(
        get_shuffle_partitions(keys), "key"
    ).sortWithinPartitions("key")
    edges = sorted(
        [bytes(key) for key in row.ends]
        for row in partitioned.mapInArrow(
            extract_edge_keys, "ends array<binary>"
        ).collect()
    )
    edge_keys = list(chain(*edges))
    bounds = _PartitionBounds([], [], [])
    offset = 0
    for partition_keys in edges:
        bounds.firsts.append(partition_keys[0])
        bounds.lows.append(edge_keys[max(0, offset - CONTEXT_RADIUS)])
        offset += len(partition_keys)
        bounds.highs.append(edge_keys[min(len(edge_keys), offset + CONTEXT_RADIUS) - 1])
    return bounds


def _parse_pages(
    stretches: _PartitionBounds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each page into lines and route it to its own partition and any others that need it as context."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["html"])
    ):
        records = []
        for row, (key, html) in enumerate(
            zip(batch["key"].to_pylist(), batch["html"].to_pylist())
        ):
            lines = compress(pickle.dumps(list(map(tuple, text_lines(html)))))
            own_partition = bisect_right(stretches.firsts, key) - 1
            target_partitions = range(
                bisect_left(stretches.highs, key), bisect_right(stretches.lows, key)
            )
            records += [
                (row, partition, partition == own_partition, lines)
                for partition in target_partitions
            ]
        if records:
            row_indices, *new_columns = map(pa.array, zip(*records))
            metadata = batch.drop_columns("html").take(row_indices)
            yield pa.record_batch(
                [*metadata.columns, *new_columns],
                [*metadata.schema.names, "stretch", "is_own", "lines"],
            )


def _extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slide a window over one sorted partition and extract the main text of each page that the partition owns."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    results = {"text": pa.string(), "n_shared": pa.int64(), "n_set_apart": pa.int64()}
    schema = pa.schema(
        [
            first_batch.schema.field("page_id"),
            first_batch.schema.field("url"),
            *results.items(),
        ]
    )
    decompress = zstandard.ZstdDecompressor().decompress
    pages = (
        _Page(row, list(map(Line._make, pickle.loads(decompress(row.pop("lines"))))))
        for batch in chain([first_batch], batches)
        for row in batch.to_pylist()
    )
    results = _with_main_text(pages)
    while rows := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _with_main_text(pages: Iterator[_Page]) -> Iterator[dict]:
    window = deque(repeat(None, 2 * CONTEXT_RADIUS), 2 * CONTEXT_RADIUS + 1)
    for next_page in chain(pages, repeat(None, CONTEXT_RADIUS)):
        window.append(next_page)
        page = window[CONTEXT_RADIUS]
        if page and page.row["is_own"]:
            others = (
                (offset, other)
                for offset, other in enumerate(window, -CONTEXT_RADIUS)
                if offset and other and other.row["host"]
            )
            context_pages = {
                offset: other.lines
                for offset, other in others
                if other.row["host"] == page.row["host"]
            }
            neighbours = [
                lines
                for offset, lines in context_pages.items()
                if abs(offset) <= NEIGHBOUR_RADIUS
            ]
            main_lines, n_shared = remove_boilerplate(
                page.lines, neighbours, list(context_pages.values())
            )
            counts = {
                "n_shared": n_shared,
                "n_set_apart": len(page.lines) - len(main_lines) - n_shared,
            }
            yield page.row | counts | {
                "text": " ".join(line.text for line in main_lines)
            }
