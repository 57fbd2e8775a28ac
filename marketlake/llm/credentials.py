"""Secret scans with structural confirmation.

Patterns find assignments, access keys and long hex strings.  Further candidates in
base64 or hex are decoded and reported only if the bytes have the structure of a key or a
signed token: nested lengths that add up, or a header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import Column

from marketlake.llm.spans import Span, spans_of

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")

_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_HEX_BYTES = re.compile(r"[0-9A-Fa-f]{32,}")
#: Keys in JSON and settings files have their line breaks, and sometimes slashes, escaped.
_PEM = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:(?:\s|\\+[nr])*[A-Za-z-]+:[^\n\\]*)*)"
                  r"((?:[A-Za-z0-9+/=\s]|\\+[nr/])+)-----END \1-----")
_ESCAPE = re.compile(r"\\+(?:[nr]|(?=/))")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
_SSH_MAGIC = b"openssh-key-v1\0"
#: Object identifiers of password-based encryption start with one of these.
_PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def _decoded(text: str) -> bytes:
    """Bytes of base64 text in either alphabet, with or without padding; empty if it is none."""
    plain = "".join(text.split()).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the consecutive DER elements in ``data``; None if lengths do not add up."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        out.append((tag, data[at:at + size]))
        at += size
    return out


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is one DER sequence laid out as an RSA, EC or PKCS#8 private key, encrypted or not."""
    integer, octets, sequence, oid = 0x02, 0x04, 0x30, 0x06
    outer = _elements(data) if data[:1] == b"\x30" else None
    parts = _elements(outer[0][1]) if outer and len(outer) == 1 else None
    if parts and [t for t, _ in parts] == [sequence, octets]:
        scheme = _elements(parts[0][1])
        return bool(scheme) and scheme[0][0] == oid and scheme[0][1].startswith(_PASSWORD_BASED)
    if not parts or parts[0][0] != integer or len(parts[0][1]) != 1:
        return False
    tags = [t for t, _ in parts]
    if tags[1:3] == [sequence, octets]:
        algorithm = _elements(parts[1][1])
        return bool(algorithm) and algorithm[0][0] == oid
    return tags[:9] == [integer] * 9 or (tags[1:2] == [octets] and parts[0][1] == b"\x01" and len(parts[1][1]) >= 16)


def is_ssh_key(data: bytes) -> bool:
    """Whether ``data`` is an OpenSSH private key: its magic, then length-prefixed fields to the end."""
    if not data.startswith(_SSH_MAGIC):
        return False
    at, fields = len(_SSH_MAGIC), 0
    while at + 4 <= len(data):
        size = 1 if fields == 3 else int.from_bytes(data[at:at + 4], "big")
        at, fields = at + 4 + (0 if fields == 3 else size), fields + 1
    return at == len(data) and fields >= 6


def is_encrypted_body(headers: str, data: bytes) -> bool:
    """Whether a key's headers declare encryption and name a cipher, and ``data`` fills whole blocks of it."""
    return "ENCRYPTED" in headers and re.search(r"DEK-Info:\s*[A-Z0-9-]+,[0-9A-Fa-f]+", headers) is not None \
        and len(data) >= 64 and len(data) % 8 == 0


def is_signed_token(text: str) -> bool:
    """Whether the first two of three parts are JSON objects and the first names an algorithm."""
    try:
        header, claims = (json.loads(_decoded(p)) for p in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def find_secrets(text: str) -> list[Span]:
    """All spans of ``KINDS`` in one text."""
    out: list[Span] = []
    lower = text.lower()
    if any(w in lower for w in _ASSIGN_WORDS):
        out += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        out += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    out += [("hex", *m.span()) for m in _HEX.finditer(text)]
    for m in _HEX_BYTES.finditer(text):
        data = bytes.fromhex(m[0][:len(m[0]) // 2 * 2])
        if is_der_key(data) or is_ssh_key(data):
            out.append(("private_key", *m.span()))
    if "-----BEGIN" in text:
        for m in _PEM.finditer(text):
            data = _decoded(_ESCAPE.sub("", m[3]))
            if is_der_key(data) or is_ssh_key(data) or is_encrypted_body(m[2], data):
                out.append(("private_key", *m.span()))
    pems = [(s, e) for k, s, e in out if k == "private_key"]
    for m in _BASE64.finditer(text):
        if any(s <= m.start() < e for s, e in pems):
            continue
        data = _decoded(m[0])
        if is_der_key(data) or is_ssh_key(data):
            out.append(("private_key", *m.span()))
    if "eyJ" in text:
        out += [("signed_token", *m.span()) for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
    return out


def secrets(text: Column) -> Column:
    """Spans of secrets in a text column, by start; null and empty texts have none."""
    return spans_of(text, find_secrets, KINDS)
