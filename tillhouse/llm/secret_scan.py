"""Detect credentials in text by regex matching and by decoding and parsing candidates.

Long base64 or hex strings are usually checksums, images or public keys. Apart from the three plain
patterns, a candidate is therefore reported only if it decodes to a private key, a signed token, or
text that contains a secret. The scan is a single pass with no shuffle, and only texts that contain
a candidate are sent from the JVM to Python.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from tillhouse.llm.documents import pack_rows, unpack_rows
from tillhouse.llm.key_formats import (
    from_base64,
    is_encrypted_pem,
    is_signed_jwt,
    detect_private_key_type,
)

# Each plain pattern and the minimum length of its last group (or of the match, if it has no groups).
PLAIN_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 24),
}

# Safe as a prefilter: every match of a detection pattern contains a match of this one.
_PREFILTER_PATTERN = r"[:=]|(?<![\w+/-])[\w+/-]{20}"

_CANDIDATE_PATTERN = re.compile(
    r"""-----BEGIN[A-Z0-9 ]+-----
        (?P<headers>(?:(?:\s|\\+[nr])++[A-Za-z-]+:\ (?:(?!-----)[^\r\n\\])*+)*+)
        (?P<armoured>[A-Za-z0-9+/=\s\\]++)
        -----END[A-Z0-9 ]+-----
      | (?<![\w-])(?P<token>e[wy][\w-]{8,}+\.[\w-]*+\.[\w-]{40,})
      | (?<![\w+/-])(?P<run>[\w+/-]{24,}+={0,2})(?!\.e[wy])""",
    re.ASCII | re.VERBOSE,
)
_LINE_BREAKS = re.compile(r"\s|\\+[nr]")
_ARMOUR_CHECKSUM = re.compile("=[A-Za-z0-9+/]{4}$")
_HEX = re.compile("(?:0x)?((?:[0-9A-Fa-f]{2})++)")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A secret's kind and code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add `secrets`: the (kind, start, end) spans from `find_secrets` on each row's full `text`.

    Null or empty text has no spans. Rows are scanned independently, ignoring other columns.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text.as_py() or "") for text in texts], _SPANS_TYPE
        )

    text = col("row.text")
    return unpack_rows(
        pack_rows(docs),
        secrets=find_secrets_udf(when(text.rlike(_PREFILTER_PATTERN), text)),
    )


def find_secrets(text: str) -> list[Span]:
    """Return all secret spans, sorted by start offset.

    On ties, plain kinds come first in `PLAIN_PATTERNS` order, followed by a confirmed kind. Spans
    of different kinds may overlap. The confirmed kinds are `signed_token`, `encoded_secret` and
    those ending in `_private_key`.
    """
    return sorted(
        [*_find_plain_spans(text), *_find_confirmed_spans(text)],
        key=lambda span: span.start,
    )


def _find_plain_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in PLAIN_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_length:
                yield Span(kind, *match.span())


def _find_confirmed_spans(text: str) -> Iterator[Span]:
    for match in _CANDIDATE_PATTERN.finditer(text):
        if match["token"]:
            kind = "signed_token" if is_signed_jwt(match["token"]) else None
        elif match["run"]:
            kind = _classify_encoded_secret(match["run"])
        else:
            body = _ARMOUR_CHECKSUM.sub("", _LINE_BREAKS.sub("", match["armoured"]))
            kind = _classify_encoded_secret(body, match["headers"])
        if kind:
            yield Span(kind, *match.span())


def _classify_encoded_secret(encoded: str, headers: str = "") -> str | None:
    """Decode a hex or base64 string and return its secret kind, or None.

    Decoded text is scanned recursively. This terminates because each decode shortens the text.
    """
    hex_match = _HEX.fullmatch(encoded)
    try:
        data = bytes.fromhex(hex_match[1]) if hex_match else from_base64(encoded)
        if is_encrypted_pem(headers, data):
            return "encrypted_private_key"
        if kind := detect_private_key_type(data):
            return kind
        decoded_text = data.decode()
    except ValueError:
        return None
    return (
        "encoded_secret"
        if any(span.kind != "hex" for span in find_secrets(decoded_text))
        else None
    )
