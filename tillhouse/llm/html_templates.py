"""Infer each host's page template from equivalence classes of tokens.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (SIGMOD 2003). Tokens
that occur equally often on every page of a host are generated by the same part of its template.
Such a class is valid if it is frequent, consistently ordered across pages, and nested in another.

Occurrence vectors are never materialized. They are compared by a sum of hashes, which is partially
aggregated before the shuffle, so even a host with a third of all pages needs no skew handling.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.batches import map_partition_rows
from tillhouse.llm.documents import or_empty
from tillhouse.llm.html_tree import parse_page
from tillhouse.llm.url_filter import extract_host_and_path
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.scratch import materialize, workspace

# The minimum share of a class's pages on which its tokens must appear in the same order.
ORDERED_SHARE = 0.9

_LONG = pa.int64()
_TOKEN_FIELDS = {"token": _LONG, "parent": _LONG, "is_text": pa.bool_()}
_OCCURRENCES_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "page": _LONG,
        **_TOKEN_FIELDS,
        "at": _LONG,
        "times": _LONG,
        "prose": _LONG,
    }
)
_TEMPLATE_TYPE = pa.list_(
    pa.struct({**_TOKEN_FIELDS, "class_id": _LONG, "slot_chars": pa.float64()})
)


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Infer (host, template) rows from (url, html) pages, omitting hosts with too few pages.

    A template lists its elements and fixed texts as (token, parent, is_text, class_id, slot_chars),
    where `slot_chars` is the mean length of an element's variable prose. A class is frequent if it
    appears on at least `min_pages` pages and `min_share` of its host's pages, which limits a template
    to the size of a few pages. Pages without a host are ignored, and duplicate pages each count.
    """
    host = extract_host_and_path("url")[0]
    html = or_empty("html")
    with_host = pages.select(
        host.alias("host"), xxhash64(html).alias("page"), html.alias("html")
    )
    with workspace(pages.sparkSession, "templates") as store:
        tokens = store(
            map_partition_rows(
                with_host.where("host <> ''"), _tokenise_pages, _OCCURRENCES_SCHEMA
            )
        )
        members = store(_find_frequent_classes(tokens, min_pages, min_share))
        valid_members = members.join(
            _find_ordered_classes(tokens, members), "class_id", "left_semi"
        )
        member = struct(*_TOKEN_FIELDS, "class_id", "pages", "prose")
        members_by_host = valid_members.groupBy("host").agg(
            collect_list(member).alias("members")
        )

        @arrow_udf(from_arrow_type(_TEMPLATE_TYPE))
        def prune_udf(member_lists: pa.Array) -> pa.Array:
            return pa.array(
                [_prune_disconnected(members.as_py()) for members in member_lists],
                _TEMPLATE_TYPE,
            )

        return materialize(
            members_by_host.select("host", prune_udf("members").alias("template"))
        )


def _tokenise_pages(pages: Iterable[tuple]) -> Iterator[tuple]:
    """Yield one row per page and token, with its first position, count and prose length."""
    for host, page, html in pages:
        nodes_by_token = defaultdict(list)
        for node in parse_page(html, host):
            nodes_by_token[node.token].append(node)
        for pos, (token, nodes) in enumerate(nodes_by_token.items()):
            parent = nodes[0].parent and nodes[0].parent.token
            is_text = bool(nodes[0].text)
            yield host, page, token, parent, is_text, pos, len(nodes), sum(
                n.prose for n in nodes
            )


def _find_frequent_classes(
    tokens: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return the frequent tokens, with a `class_id` shared by those with equal occurrence vectors."""
    vectors = tokens.groupBy("host", *_TOKEN_FIELDS).agg(
        count("*").alias("pages"),
        F.sum(F.hash("page", "times")).alias("vector"),
        F.sum("prose").alias("prose"),
    )
    page_counts = (
        tokens.where("parent IS NULL")
        .groupBy("host")
        .agg(count("*").alias("host_pages"))
    )
    candidates = vectors.where(col("pages") >= min_pages).join(page_counts, "host")
    frequent = candidates.where(col("pages") >= min_share * col("host_pages"))
    return frequent.withColumn("class_id", xxhash64("host", "pages", "vector"))


def _find_ordered_classes(tokens: DataFrame, members: DataFrame) -> DataFrame:
    positions = tokens.select("token", "page", "at")
    with_class = lookup_join(
        positions, members.select("token", "class_id"), "token", ["page"], "inner"
    )
    order_hash = xxhash64(sort_array(collect_set(struct("at", "token")))["token"])
    page_orders = with_class.groupBy("class_id", "page").agg(order_hash.alias("order"))
    top_order_share = (F.max("count") / F.sum("count")).alias("usual")
    shares = (
        page_orders.groupBy("class_id", "order")
        .count()
        .groupBy("class_id")
        .agg(top_order_share)
    )
    return shares.where(col("usual") >= ORDERED_SHARE)


def _prune_disconnected(members: list[dict]) -> list[dict]:
    """Keep only the members reachable from the root.

    A text is fixed only if it has an ancestor in its own class: paragraphs shared by some articles
    also form a class, but one with no enclosing element. If no prose varies, the pages are
    duplicates of one article and the template is empty.
    """
    children = defaultdict(list)
    for member in sorted(members, key=lambda member: member["token"]):
        children[member["parent"]].append(member)
    template = []
    stack = [(root, ()) for root in children[None]]
    while stack:
        member, ancestors = stack.pop()
        if not member["is_text"]:
            template.append(member)
            stack += [
                (child, (*ancestors, member)) for child in children[member["token"]]
            ]
        elif any(element["class_id"] == member["class_id"] for element in ancestors):
            template.append(member)
            for element in (*ancestors, member):
                element["prose"] -= member["prose"]
    if not template or template[0]["prose"] == 0:
        return []
    return [
        member | {"slot_chars": member["prose"] / member["pages"]}
        for member in template
    ]
