"""Detect private keys and signed tokens by validating their structure."""

import json
import re
from base64 import b64decode

# Maps DER tags to the one-letter codes used in the layout strings below.
_DER_TAG_CODES = {
    0x02: "i",
    0x04: "o",
    0x06: "n",
    0x30: "s",
    0xA0: "x",
    0xA1: "x",
    0x81: "x",
}

# OID prefixes of the password-based encryption schemes (PKCS #5 and #12).
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_RSA_ALGORITHM = bytes.fromhex("2a864886f70d010101")
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# The OpenPGP secret key packet type and its versions (RFC 9580).
_PGP_SECRET_KEY = 5
_PGP_KEY_VERSIONS = range(3, 7)

# The signature sizes in bytes of the JSON Web Signature algorithms (RFC 7518, 8037 and 8812).
_SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{scheme}{bits}": range(128, 2049)
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, padded or not. Raise ValueError on invalid input."""
    unpadded = text.rstrip("=").replace("-", "+").replace("_", "/")
    return b64decode(unpadded + "=" * (-len(unpadded) % 4), validate=True)


def detect_private_key_type(data: bytes) -> str | None:
    """Return the key type if `data` as a whole is a private key, otherwise None."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_key_type(data.removeprefix(_OPENSSH_MAGIC))
        return (
            _detect_openpgp_key_type(data)
            if data[:1] >= b"\x80"
            else _detect_der_key_type(data)
        )
    except ValueError:
        return None


def is_encrypted_pem(headers: str, data: bytes) -> bool:
    """Check that the headers specify an IV and the data length is a multiple of the IV length."""
    iv_match = re.search(r"DEK-Info: *[\w-]+,((?:[0-9A-Fa-f]{16}){1,2})\b", headers)
    return bool(iv_match and data) and len(data) % len(bytes.fromhex(iv_match[1])) == 0


def is_signed_jwt(token: str) -> bool:
    """Check that a header.payload.signature token's signature size matches its declared algorithm."""
    try:
        header, _, signature = map(from_base64, token.split("."))
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else None
    return len(signature) in _SIGNATURE_BYTES.get(algorithm, ())


def _detect_der_key_type(data: bytes) -> str | None:
    layout, fields = _parse_der_sequence(data)
    if _is_rsa_key(layout, fields):
        return "rsa_private_key"
    if layout == "iiiiii" and fields[0] == b"\0":
        prime, order = map(int.from_bytes, fields[1:3])
        return "dsa_private_key" if order > 1 and prime % order == 1 else None
    if (
        re.fullmatch("iox*", layout)
        and fields[0] == b"\1"
        and 20 <= len(fields[1]) <= 72
    ):
        return "ec_private_key"
    if re.fullmatch("isox*", layout) and fields[0] in (b"\0", b"\1"):
        if _parse_algorithm_oid(fields[1]) == _RSA_ALGORITHM:
            is_valid = _is_rsa_key(*_parse_der_sequence(fields[2]))
        else:
            is_valid = _parse_der_items(fields[2])[0] in ("i", "o", "s")
        return "pkcs8_private_key" if is_valid else None
    if layout == "so" and _parse_algorithm_oid(fields[0]).startswith(_PASSWORD_SCHEMES):
        return "encrypted_private_key"
    return None


def _is_rsa_key(layout: str, fields: list[bytes]) -> bool:
    """Check for nine integer fields in which the modulus is the product of the two primes."""
    if layout != "i" * 9:
        return False
    _, modulus, _, _, p, q, *_ = map(int.from_bytes, fields)
    return min(p, q) > 1 and modulus == p * q


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    layout, fields = _parse_der_items(identifier)
    if not layout.startswith("n"):
        raise ValueError("no object identifier")
    return fields[0]


def _parse_der_sequence(data: bytes) -> tuple[str, list[bytes]]:
    layout, items = _parse_der_items(data)
    if layout != "s":
        raise ValueError("not one sequence")
    return _parse_der_items(items[0])


def _parse_der_items(data: bytes) -> tuple[str, list[bytes]]:
    """Return the tag codes and contents of consecutive DER items, which must span all of `data`."""
    layout, contents, offset = "", [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length > 0x7F:
            n_octets = length & 0x7F
            length = int.from_bytes(data[offset : offset + n_octets])
            offset = offset + n_octets
        if offset + length > len(data):
            raise ValueError("an item is longer than what holds it")
        layout += _DER_TAG_CODES.get(tag, "?")
        contents.append(data[offset : offset + length])
        offset += length
    return layout, contents


def _detect_openpgp_key_type(data: bytes) -> str | None:
    """Detect a secret key packet plus any user id, signature or subkey packets spanning `data`."""
    packet_type, start, end = _parse_openpgp_packet(data, 0)
    if (
        packet_type != _PGP_SECRET_KEY
        or end - start < 64
        or data[start] not in _PGP_KEY_VERSIONS
    ):
        return None
    while end < len(data):
        _, _, end = _parse_openpgp_packet(data, end)
    return "openpgp_private_key"


def _parse_openpgp_packet(data: bytes, offset: int) -> tuple[int, int, int]:
    """Return (type, body start, body end) for the packet at `offset`, in either header format."""
    tag_byte, length_byte = data[offset : offset + 2]
    if tag_byte < 0xC0:
        packet_type = (tag_byte >> 2) & 0x0F
        start = offset + 1 + (1 << (tag_byte & 3))
        length = int.from_bytes(data[offset + 1 : start])
    elif length_byte < 192:
        packet_type = tag_byte & 0x3F
        start = offset + 2
        length = length_byte
    elif length_byte < 255:
        packet_type, start = tag_byte & 0x3F, offset + 3
        length = int.from_bytes(data[offset + 1 : start].ljust(2)) - (192 << 8) + 192
    else:
        packet_type, start = tag_byte & 0x3F, offset + 6
        length = int.from_bytes(data[offset + 2 : start])
    if tag_byte < 0x80 or start + length > len(data):
        raise ValueError("no whole packet")
    return packet_type, start, start + length


def _detect_openssh_key_type(data: bytes) -> str | None:
    """Detect the OpenSSH layout: cipher, KDF, KDF options, key count of 1, public and private key."""
    (cipher, _, _), rest = _parse_ssh_strings(data, 3)
    (public, private), _ = _parse_ssh_strings(rest[4:], 2)
    (key_type,), _ = _parse_ssh_strings(public, 1)
    checkints_ok = cipher != b"none" or private[:4] == private[4:8]
    is_valid = int.from_bytes(rest[:4]) == 1 and key_type and private and checkints_ok
    return "openssh_private_key" if is_valid else None


def _parse_ssh_strings(data: bytes, count: int) -> tuple[list[bytes], bytes]:
    strings = []
    for _ in range(count):
        end = 4 + int.from_bytes(data[:4])
        if end > len(data):
            raise ValueError("a string is longer than what holds it")
        strings.append(data[4:end])
        data = data[end:]
    return strings, data
