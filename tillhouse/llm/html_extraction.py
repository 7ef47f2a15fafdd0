"""Extract each page's article text from the slots (variable regions) of its host's template."""

from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.documents import pack_rows, or_empty, unpack_rows
from tillhouse.llm.html_tree import CONTAINERS, HEADINGS, Node, parse_page
from tillhouse.llm.url_filter import extract_host_and_path
from tillhouse.operators.lookup import lookup_join

# A child counts as the main content if it holds more than this share of its parent's variable prose.
MAIN_CONTENT_SHARE = 2 / 3

_PARAGRAPH_TAGS = HEADINGS | {"p"}

# Child tags that indicate an element contains body text. Text nodes have an empty tag.
_BODY_TEXT_TAGS = {"", "p", "section"}


class Template(NamedTuple):
    """A host's fixed text tokens and the mean length of variable prose per element."""

    fixed: frozenset[int]
    slot_chars: dict[int, float]

    @classmethod
    def of(cls, members: list[dict]) -> "Template":
        """Build a template from a member list produced by `infer_templates`."""
        fixed = frozenset(member["token"] for member in members if member["is_text"])
        return cls(fixed, {member["token"]: member["slot_chars"] for member in members})


def extract_articles(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the article `text` from each row's full `html`, using the template for its `url` host.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. A null or empty page yields an empty string. Without a host or template, all
    text is treated as variable and only the page's own prose is scored. Duplicate rows get the
    same text.
    """

    @arrow_udf("string")
    def extract_text_udf(
        htmls: pa.Array, hosts: pa.Array, host_templates: pa.Array
    ) -> pa.Array:
        template_cache, texts = {}, []
        for html, host, members in zip(htmls, hosts.to_pylist(), host_templates):
            if host not in template_cache:
                template_cache[host] = Template.of(members.as_py() or [])
            texts.append(extract_article_text(html.as_py(), host, template_cache[host]))
        return pa.array(texts, pa.string())

    with_host = pack_rows(pages).withColumn("host", extract_host_and_path("row.url")[0])
    with_template = lookup_join(with_host, templates, "host", ["row.url"])
    return unpack_rows(
        with_template, text=extract_text_udf(or_empty("row.html"), "host", "template")
    )


def extract_article_text(html: str, host: str, template: Template) -> str:
    """Return the main element's variable text, prepending the headline if it precedes the element."""
    nodes = parse_page(html, host)
    slots = [
        n for n in nodes if n.text and not n.furniture and n.token not in template.fixed
    ]
    main = _find_main_element(nodes, slots, template)
    main_subtree = {main}
    for node in nodes:
        if node.parent in main_subtree:
            main_subtree.add(node)

    # Outside an explicit <article>, a link-only block is treated as navigation.
    blocks = [
        slot
        for slot in slots
        if slot in main_subtree
        and (slot.prose or slot.parent.tag in _PARAGRAPH_TAGS or main.tag == "article")
    ]
    if blocks and all(block.parent.tag != "h1" for block in blocks):
        preceding = slots[: slots.index(blocks[0])]
        blocks[:0] = [
            slot for slot in preceding if slot.parent.tag == "h1" and slot.prose
        ][-1:]
    return "\n\n".join(block.text for block in blocks)


def _find_main_element(
    nodes: list[Node], slots: list[Node], template: Template
) -> Node:
    """Descend into the container holding most of the variable prose until body text is reached.

    Weights add the host's mean prose lengths to the page's own, so even a very short article can
    outrank a longer advert. The search starts at an explicit <article> or <main>, if there is one.
    """
    prose_chars = _count_prose_by_node(nodes, slots)
    headline_chars = _count_prose_by_node(
        nodes, [slot for slot in slots if slot.parent.tag == "h1"]
    )
    with_headline = {
        node
        for node, length in headline_chars.items()
        if 0 < length < prose_chars[node]
    }

    articles = [node for node in with_headline if node.tag == "article"]
    main_nodes = (node for node in nodes if node.tag == "main" and prose_chars[node])
    element = articles[0] if len(articles) == 1 else next(main_nodes, nodes[0])
    while element.tag != "article":
        weights = {
            n: prose_chars[n] + template.slot_chars.get(n.token, 0)
            for n in element.children
        }
        stop_tags = _PARAGRAPH_TAGS if element.parent else {"h1"}
        if any(prose_chars[child] and child.tag in stop_tags for child in weights):
            break
        # Comments and teasers each wrap their paragraphs in a separate container. If only one child
        # has direct body text and it also has a headline, a lower share of the prose is enough.
        with_body = [
            n
            for n in weights
            if any(prose_chars[c] and c.tag in _BODY_TEXT_TAGS for c in n.children)
        ]
        if (
            len(with_body) == 1
            and with_body[0] in with_headline
            and with_body[0].tag in CONTAINERS
        ):
            if weights[with_body[0]] >= (1 - MAIN_CONTENT_SHARE) * sum(
                weights.values()
            ):
                return with_body[0]
        best_child = max(weights, key=weights.get, default=None)
        if not best_child or best_child.tag not in CONTAINERS:
            break
        sections = [
            child for child in weights if prose_chars[child] and child.tag == "section"
        ]
        is_dominant = weights[best_child] > MAIN_CONTENT_SHARE * sum(weights.values())
        if not is_dominant or (best_child in sections and len(sections) > 1):
            break
        element = best_child
    return element


def _count_prose_by_node(nodes: list[Node], slots: list[Node]) -> Counter[Node]:
    """Sum the prose characters of `slots` within each node's subtree."""
    totals = Counter({slot: slot.prose for slot in slots})
    for node in reversed(nodes[1:]):
        if node in totals:
            totals[node.parent] += totals[node]
    return totals
