"""Secret scan with structural confirmation.

Patterns report what looks like an assigned credential, an access key or a long
hex string.  Encoded candidates are decoded as well, and reported only if their
structure holds: a private key's nested lengths must add up, and a signed
token's header must name its algorithm.
"""

from __future__ import annotations

import binascii
import json
import re
from base64 import b64decode, urlsafe_b64decode

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "private_key", "signed_token")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# In JSON, the line breaks of a key stand as \n.
PEM = re.compile(r"-----BEGIN ([A-Z ]{0,20})PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]|\\[nr])+)-----END \1PRIVATE KEY-----")
ESCAPED_BREAK = re.compile(r"\\[nr]")
ENCODED = re.compile(r"[A-Za-z0-9+/]{40,}={0,2}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# No access key, hex string, bare key or token is shorter.
SHORTEST = 20

INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the items that fill ``data`` exactly, or None if their lengths don't add up."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 0x80:
            more = size - 0x80
            size, at = int.from_bytes(data[at : at + more], "big"), at + more
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """Whether these bytes are an RSA, EC or wrapped private key in DER."""
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    parts = der_items(outer[0][1])
    if not parts or parts[0][0] != INTEGER or len(parts[0][1]) != 1:
        return False
    tags = [tag for tag, _ in parts]
    if tags == [INTEGER] * 9:
        return True
    return tags[1:2] == [OCTETS] or tags[1:3] == [SEQUENCE, OCTETS] and bool(der_items(parts[1][1]))


def is_openssh_key(data: bytes) -> bool:
    """Whether these bytes are an OpenSSH private key: a mark, then fields with their lengths."""
    mark = b"openssh-key-v1\0"
    if not data.startswith(mark):
        return False
    at, fields = len(mark), 0
    while at + 4 <= len(data):
        if fields == 3:  # the number of keys stands between the options and the keys
            at += 4
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        fields += 1
    return at == len(data) and fields >= 5


def is_key(text: str) -> bool:
    """Whether a base64 or hex text holds a private key."""
    text = "".join(ESCAPED_BREAK.sub("", text).split())
    for decode in (lambda t: b64decode(t + "=" * (-len(t) % 4), validate=True), bytes.fromhex):
        try:
            data = decode(text)
        except (ValueError, binascii.Error):
            continue
        if is_der_key(data) or is_openssh_key(data):
            return True
    return False


def is_token(header: str, claims: str) -> bool:
    """Whether these are the first parts of a signed token: JSON objects, the first naming an algorithm."""
    try:
        parts = [json.loads(urlsafe_b64decode(p + "=" * (-len(p) % 4))) for p in (header, claims)]
    except (ValueError, RecursionError):
        return False
    return all(isinstance(p, dict) for p in parts) and isinstance(parts[0].get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Secrets of a text as (start, place in KINDS, end), in order; positions count code points."""
    found = []
    folded = text.lower()
    if any(word in folded for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "PRIVATE KEY-----" in text:
        found += [(m.start(), 3, m.end()) for m in PEM.finditer(text) if is_key(m[2])]
    if max(map(len, text.split()), default=0) >= SHORTEST:
        blocks = [(start, end) for start, _, end in found if text.startswith("-----BEGIN", start)]
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        found += [
            (m.start(), 3, m.end())
            for m in ENCODED.finditer(text)
            if not any(start <= m.start() < end for start, end in blocks) and is_key(m[0])
        ]
        found += [(m.start(), 4, m.end()) for m in TOKEN.finditer(text) if is_token(m[1], m[2])]
    return sorted(found)


def secrets(text: Column) -> Column:
    """``array<struct(kind, start, end)>`` of the secrets in a text, in order; empty for a null text."""

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(t or "")])

    return scan(text)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
