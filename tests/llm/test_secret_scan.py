"""Tests for secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

import json
from base64 import b64encode, encodebytes, urlsafe_b64encode
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    with_conflicting_columns,
)
from tillhouse.llm.key_formats import detect_private_key_type
from tillhouse.llm.queries import document_secrets
from tillhouse.llm.secret_scan import PLAIN_PATTERNS, find_secrets, scan_secrets


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def integers(*values):
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_algorithm_id(oid_hex):
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)))


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def token(header, signature_length):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        bytes(range(signature_length)),
    )
    return ".".join(urlsafe_b64encode(part).decode().rstrip("=") for part in parts)


def armoured(data):
    return (
        f"-----BEGIN TEST KEY-----\n{encodebytes(data).decode()}-----END TEST KEY-----"
    )


def find_validated_secrets(text):
    spans = find_secrets(text)
    return [
        (kind, text[start:end])
        for kind, start, end in spans
        if kind not in PLAIN_PATTERNS
    ]


P = 2**521 - 1
Q = 2**607 - 1
SEED = bytes(range(100, 132))
RSA = encode_der(0x30, integers(0, P * Q, 65537, 7, P, Q, 3, 5, 9))
KEYS = [
    ("rsa", RSA),
    ("dsa", encode_der(0x30, integers(0, 6 * P + 1, P, 2, 3, 4))),
    (
        "ec",
        encode_der(
            0x30,
            integers(1),
            encode_der(4, SEED),
            encode_der(0xA0, encode_der(6, b"\x2b\x81\x04\x00\x0a")),
        ),
    ),
    (
        "pkcs8",
        encode_der(
            0x30,
            integers(0),
            encode_algorithm_id("2a864886f70d010101"),
            encode_der(4, RSA),
        ),
    ),
    (
        "pkcs8",
        encode_der(
            0x30,
            integers(0),
            encode_algorithm_id("2b6570"),
            encode_der(4, encode_der(4, SEED)),
        ),
    ),
    (
        "encrypted",
        encode_der(
            0x30, encode_algorithm_id("2a864886f70d01050d"), encode_der(4, SEED)
        ),
    ),
    ("openpgp", b"\x94\x61\4" + SEED * 3 + b"\xb4\6nobody"),
    (
        "openpgp",
        b"\xc5\xc0\x41\6" + SEED * 8 + b"\xcd\6nobody\xc2\xff\0\0\0\x20" + SEED,
    ),
    (
        "openssh",
        b"openssh-key-v1\0"
        + encode_ssh_strings(b"none", b"none", b"")
        + b"\0\0\0\1"
        + encode_ssh_strings(
            encode_ssh_strings(b"ssh-ed25519", SEED), b"samesame" + SEED
        ),
    ),
]


@pytest.mark.parametrize(("kind", "key"), KEYS, ids=[kind for kind, _ in KEYS])
def test_key_is_detected_in_every_encoding_unless_truncated(kind, key):
    def encode_all_formats(data):
        json_escaped = armoured(data).replace("\n", "\\n")
        return (
            armoured(data),
            json_escaped,
            b64encode(data).decode(),
            data.hex(),
            data.hex().upper(),
        )

    for encoded in encode_all_formats(key):
        assert find_validated_secrets(f"é 𝄞 {encoded}, and so on") == [
            (f"{kind}_private_key", encoded)
        ]
    for encoded in encode_all_formats(key[:-3]):
        assert find_validated_secrets(encoded) == []


def test_ascii_armour_allows_headers_and_checksum():
    def with_headers(data, headers):
        return armoured(data).replace("\n", f"\n{headers}\n\n", 1)

    cipher_headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0A' * 16}"
    pgp_block = with_headers(dict(KEYS)["openpgp"], "Comment: made up")
    pgp_block = pgp_block.replace("-----END", "=abcd\n-----END")
    for kind, text in [
        ("encrypted", with_headers(SEED * 3, cipher_headers)),
        ("openpgp", pgp_block),
    ]:
        for variant in (text, text.replace("\n", "\r\n"), text.replace("\n", "\\n")):
            assert find_validated_secrets(variant) == [(f"{kind}_private_key", variant)]
    assert find_validated_secrets(with_headers(SEED * 3 + b"cut", cipher_headers)) == []


def test_public_keys_invalid_moduli_and_noise_are_not_reported():
    public_key = encode_der(
        0x30, encode_algorithm_id("2b6570"), encode_der(3, b"\0" + SEED)
    )
    bad_modulus_key = encode_der(0x30, integers(0, P * Q + 2, 65537, 7, P, Q, 3, 5, 9))
    noise = [Random(seed).randbytes(30 + seed) for seed in range(500)]
    assert (
        find_validated_secrets(
            " ".join(map(armoured, [public_key, bad_modulus_key, *noise]))
        )
        == []
    )


def test_jwt_header_algorithm_must_match_signature_length():
    jwt = token({"alg": "HS256", "typ": "JWT"}, 32)
    assert find_validated_secrets(f"Bearer {jwt}.") == [("signed_token", jwt)]
    assert find_validated_secrets(f"https://a.example/confirm/{jwt}") == [
        ("signed_token", jwt)
    ]
    for header, size in [
        ({"alg": "HS256"}, 40),
        ({"alg": "none"}, 32),
        ({"alg": ["x"]}, 32),
    ]:
        assert find_validated_secrets(token(header, size)) == []


def test_secrets_are_detected_in_nested_encodings():
    double_encoded = b64encode(b"password = made-up-value").hex()
    encoded_pem = b64encode(armoured(RSA).encode()).decode()
    harmless = b64encode(b"nothing to see in this sentence").decode()
    actual = find_validated_secrets(f"{double_encoded} {harmless} {encoded_pem}")
    assert actual == [
        ("encoded_secret", double_encoded),
        ("encoded_secret", encoded_pem),
    ]


@given(
    st.sampled_from([key for _, key in KEYS]), st.integers(0, 60), st.binary(max_size=4)
)
def test_corrupted_keys_do_not_crash_parser(key, offset, replacement):
    detect_private_key_type(key[:offset] + replacement + key[offset + 1 :])


def test_query_counts_and_hashes_plain_pattern_matches(spark, tmp_path):
    text = f"𝄞 Api_Key': \"{'ab' * 12}\" token=short AKIA{'X' * 16} AKIA{'X' * 15} {'f' * 23}"
    rows = [(1, text), (2, None), (3, "ſecret=abcdefgh")]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:37,hex:13:37,access:51:71"
    assert sorted(document_secrets(spark, str(tmp_path)).collect()) == [
        (1, 1, 1, 1, sha256(spans.encode()).hexdigest(), spans),
        *((doc_id, 0, 0, 0, sha256().hexdigest(), "") for doc_id in (2, 3)),
    ]


def test_spark_scan_matches_python_scan_on_edge_cases(spark):
    line_wrapped_pem = armoured(RSA).replace("A", "A\n")
    texts = [
        None,
        "",
        line_wrapped_pem,
        RSA.hex(),
        "eyJ" * 100_000,
        "word " * 200_000 + "secret:abcdef",
    ] * 2
    scanned = scan_secrets(
        with_conflicting_columns(make_documents(spark, [(None, t) for t in texts]))
    )
    assert scanned.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "secrets"]
    assert [row.secrets for row in scanned.collect()] == [
        find_secrets(t or "") for t in texts
    ]
    assert scan_secrets(make_documents(spark, [])).collect() == []
