"""Extract the main text of web pages by inferring per-host templates from equivalence classes.

See Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003). Tokens with the same
occurrence counts across a host's pages come from the same template fragment. Spark computes these
equivalence classes over all pages, along with the amount of page-specific text in each box
(container element). Within a page, the classes that are consistently ordered and properly nested
form the template, and the article is extracted from the slots between their tokens.

A host can have many layouts (sets of boxes), which may use the same role for different purposes. A
layout gets its own template once two distinct pages share it. A page with a unique layout falls
back to the host-wide template, restricted to the entries keyed by its own boxes. The template data
joined to a page is therefore bounded by page size rather than host size.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from panelsmith.llm import arrays
from panelsmith.llm.page_template import REPEAT_WEIGHT, Template
from panelsmith.llm.page_tokens import build_page_outline, page_tokens
from panelsmith.llm.tables import store, sanitize_utf8
from panelsmith.llm.url_filter import url_parts
from panelsmith.operators.skew import look_up, sharded_join

HOST_WIDE_LAYOUT = 0

_BATCH_BYTES = 1 << 20
_TEMPLATE_KEY = ["host", "layout"]
_OCCURRENCE_COLUMNS = ["token", "count", "position", "box", "weight", "is_paragraph"]
_CONTENT_STATS_COLUMNS = ["text", "paragraphs", "repeats"]


def infer_templates(pages: DataFrame) -> DataFrame:
    """Return the equivalence classes and box content statistics supported by at least two distinct pages.

    Rows are keyed by the hashes ``host``, ``layout`` and ``tag``, where layout 0 is host-wide. The
    tag identifies a box, and ``support`` counts the distinct pages that contain it. A class stores
    its ``tokens`` under one of its boxes; classes without a box are treated as content. A box's
    statistics are its ``text`` weight and distinct ``paragraphs`` across those pages, and whether it
    ``repeats`` on any of them. Occurrence vectors are compared by an additive hash, so no step has
    to collect all pages of a host.
    """
    return _build_templates(_parse_pages(pages))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row, with one line per block.

    Templates are inferred from ``pages`` unless ``templates`` from an earlier crawl are provided. A
    page with no host, or the only page on its host, is treated as a single slot and scored on its
    own markup. Ties between boxes go to the earlier one. Null HTML or a page without an article
    yields an empty string. Very long pages are processed in full by a single task. Duplicate rows
    and null IDs are preserved. Other columns are ignored, and empty input yields an empty result.
    """
    parsed = _parse_pages(pages)
    templates = store(_build_templates(parsed) if templates is None else templates)
    layout_templates = store(_collect_templates_by_layout(parsed, templates))
    n_tokens = array_size(flatten("classes.tokens")) + array_size("boxes")
    (max_tokens,) = layout_templates.agg(F.max(n_tokens)).first()

    @arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for keys, outlines, *fields in batches:
            for batch_slice in arrays.text_batch_slices(outlines, _BATCH_BYTES):
                template_cache, texts = {}, []
                for row_idx, key in enumerate(
                    keys[batch_slice].to_pylist(), batch_slice.start
                ):
                    if key not in template_cache:
                        template_cache[key] = Template(
                            *[field[row_idx].as_py() for field in fields]
                        )
                    texts.append(
                        template_cache[key].main_text(
                            page_tokens(outlines[row_idx].as_py())
                        )
                    )
                yield pa.array(texts, pa.string())

    df = parsed.select("page_id", "url", *_TEMPLATE_KEY, "outline")
    df = look_up(df, layout_templates, _TEMPLATE_KEY, "n_rows", 64 * (max_tokens or 1))
    text = extract(xxhash64(*_TEMPLATE_KEY), "outline", "classes", "boxes")
    return df.select("page_id", "url", text.alias("text"))


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into its ``outline``, ``layout``, box ``tags`` and token occurrence arrays.

    This is the only step that reads HTML. Pages without a host use their content hash as the host key.
    """
    hostname = url_parts()["host"]
    html = sanitize_utf8("html")
    df = pages.select(
        "page_id", "url", html.alias("html"), xxhash64(html).alias("page")
    )
    df = df.withColumn(
        "host", when(hostname != "", xxhash64(hostname)).otherwise(col("page"))
    )
    array_fields = [f"{name} array<long>" for name in ("tags", *_OCCURRENCE_COLUMNS)]
    passthrough_ddl = df.drop("html").schema.toNullable().toDDL()
    schema = ", ".join(
        [passthrough_ddl, "outline string", "layout long", *array_fields]
    )
    return store(df.mapInArrow(_parse_batches, schema), compression="zstd")


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in arrays.text_batch_slices(batch["html"], _BATCH_BYTES):
            outlines = [
                build_page_outline(html)
                for html in batch["html"][batch_slice].to_pylist()
            ]
            rows, offsets, tags = [], [0], []
            for tokens in map(page_tokens, outlines):
                counts = Counter(token.key for token in tokens)
                for position, token in enumerate(tokens):
                    if count := counts.pop(token.key, 0):
                        box = token.element.box.role
                        rows.append(
                            (
                                token.key,
                                count,
                                position,
                                box,
                                token.weight,
                                token.is_paragraph(),
                            )
                        )
                tags.append(
                    np.array(
                        sorted({token.element.box.role for token in tokens}), "<i8"
                    )
                )
                offsets.append(len(rows))
            layouts = [xxhash.xxh3_64_intdigest(roles.tobytes()) >> 1 for roles in tags]
            list_arrays = [
                pa.ListArray.from_arrays(offsets, column)
                for column in np.array(rows, np.int64).T
            ]
            passthrough = batch[batch_slice].drop_columns(["html"])
            yield pa.record_batch(
                dict(zip(passthrough.schema.names, passthrough.columns))
                | {"outline": outlines, "layout": layouts, "tags": tags}
                | dict(zip(_OCCURRENCE_COLUMNS, list_arrays))
            )


def _count_tokens(parsed: DataFrame) -> DataFrame:
    """Aggregate token occurrences over distinct pages, both per layout and per host."""

    def aggregate_by_token(df: DataFrame) -> DataFrame:
        return df.groupBy(*_TEMPLATE_KEY, "token").agg(
            *[F.sum(name).alias(name) for name in ("support", "total", "vector")],
            F.min("page").alias("page"),
            min_by("position", "page").alias("position"),
            *[F.max(name).alias(name) for name in ("box", "weight", "is_paragraph")],
        )

    distinct_pages = parsed.select(
        *_TEMPLATE_KEY, "page", *_OCCURRENCE_COLUMNS
    ).dropDuplicates(["host", "page"])
    occurrences = distinct_pages.select(
        *_TEMPLATE_KEY, "page", inline(arrays_zip(*_OCCURRENCE_COLUMNS))
    )
    sum_columns = {
        "support": lit(1),
        "total": col("count"),
        "vector": F.hash("page", "count"),
    }
    by_layout = store(aggregate_by_token(occurrences.withColumns(sum_columns)))
    by_host = store(
        aggregate_by_token(
            by_layout.withColumn("layout", lit(HOST_WIDE_LAYOUT).cast("long"))
        )
    )
    return by_layout.unionByName(by_host)


def _build_templates(parsed: DataFrame) -> DataFrame:
    tokens = _count_tokens(parsed)
    is_box = col("token") == col("box")
    classes = (
        tokens.where("support > 1")
        .groupBy(*_TEMPLATE_KEY, "support", "total", "vector")
        .agg(
            sort_array(collect_list(struct("position", "token")))["token"].alias(
                "tokens"
            ),
            # A page contains either all of a class's tokens or none, so one box suffices as the join key.
            F.max(when(is_box, col("token"))).alias("tag"),
        )
    )
    repeated_text = F.sum(col("weight") * (col("support") - 1))
    boxes = tokens.groupBy(*_TEMPLATE_KEY, col("box").alias("tag")).agg(
        F.max(when(is_box, col("support"))).alias("support"),
        (F.sum("weight") + REPEAT_WEIGHT * repeated_text).alias("text"),
        F.sum("is_paragraph").alias("paragraphs"),
        bool_or(is_box & (col("total") > col("support"))).alias("repeats"),
    )
    entries = classes.unionByName(boxes, allowMissingColumns=True)
    supported = entries.where("support > 1 AND tag IS NOT NULL")
    return supported.select(
        *_TEMPLATE_KEY, "tag", "support", "tokens", *_CONTENT_STATS_COLUMNS
    )


def _collect_templates_by_layout(parsed: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each layout's template ``classes`` and ``boxes``, along with its row count ``n_rows``."""
    layouts = parsed.groupBy(*_TEMPLATE_KEY, "tags").agg(F.count("*").alias("n_rows"))
    layouts_with_template = templates.groupBy(*_TEMPLATE_KEY).agg(
        F.max("layout").alias("source")
    )
    lookup_keys = store(
        layouts.join(layouts_with_template, _TEMPLATE_KEY, "left")
        .fillna(HOST_WIDE_LAYOUT, ["source"])
        .select(*_TEMPLATE_KEY, "n_rows", "source", explode("tags").alias("tag"))
    )

    def collect_entries(*fields: str) -> Column:
        entry = struct("tag", "support", *fields)
        return collect_list(when(col(fields[0]).isNotNull(), entry))

    entries = templates.withColumnRenamed("layout", "source")
    joined = sharded_join(
        lookup_keys, entries, ["host", "source", "tag"], ["layout"], "left"
    )
    return joined.groupBy(*_TEMPLATE_KEY, "n_rows").agg(
        collect_entries("tokens").alias("classes"),
        collect_entries(*_CONTENT_STATS_COLUMNS).alias("boxes"),
    )
