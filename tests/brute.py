"""Plain-Python versions of some jobs, written for clarity, used to check the Spark plans."""

from __future__ import annotations

import base64
import binascii
import json
import re

B64_URL = re.compile(r"^(?:[A-Za-z0-9_-]{4})*(?:[A-Za-z0-9_-]{2}==|[A-Za-z0-9_-]{3}=)?$")
B64_STD = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")


def b64url(s):
    if s is None or not B64_URL.match(s):
        return None
    return base64.urlsafe_b64decode(s)


def b64std(s):
    if s is None or not B64_STD.match(s):
        return None
    try:
        return base64.b64decode(s, validate=True)
    except binascii.Error:
        return None


def decode(payload):
    """(address, fee, program, signature, sigkey, error) of a payload."""
    parts = payload.split(",")
    address = parts[1] if len(parts) >= 2 else None
    if len(parts) != 4:
        return address, None, None, None, None, "fields"
    raw = b64url(parts[0])
    if raw is None:
        return address, None, None, None, None, "base64"
    try:
        doc = json.loads(raw.decode("utf-8"))
        vals = [doc["lsig"]["l"], doc["lsig"]["sig"], doc["sigkey"]]
        strings = all(isinstance(v, str) for v in vals)
    except (UnicodeDecodeError, ValueError, KeyError, TypeError):
        return address, None, None, None, None, "json"
    decoded = [b64url(v) if isinstance(v, str) else None for v in vals]
    if any(isinstance(v, str) and d is None for v, d in zip(vals, decoded)):
        return address, None, None, None, None, "base64"
    if not strings:
        return address, None, None, None, None, "json"
    fee = parts[3]
    if not re.fullmatch(r"[0-9]+", fee) or int(fee) > 2**63 - 1:
        return address, None, None, None, None, "fee"
    return address, int(fee), *decoded, None


def parse_policy(body):
    lines = [x.strip() for x in body.split("\n")]

    def after(name, prefix):
        if name not in lines:
            return None
        i = lines.index(name) + 1
        if i < len(lines) and lines[i].startswith(prefix):
            return lines[i][len(prefix):]
        return None

    receivers = [
        lines[i + 1][5:]
        for i, x in enumerate(lines)
        if x == "txn Receiver" and i + 1 < len(lines) and lines[i + 1].startswith("addr ")
    ]

    def to_int(s):
        try:
            return int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) else None
        except ValueError:
            return None

    return after("txn Sender", "addr "), receivers, to_int(after("txn Amount", "int ")), to_int(after("txn Fee", "int "))


def settle(requests, opening, reserve=100_000):
    """requests: (scan_id, sender, amount, fee, scanned_at) -> {scan_id: (status, balance_after)}."""
    out = {}
    by_sender = {}
    for r in requests:
        by_sender.setdefault(r[1], []).append(r)
    for sender, rs in by_sender.items():
        bal = opening.get(sender, 0)
        for scan_id, _, amount, fee, _ in sorted(rs, key=lambda r: (r[4], r[0])):
            if bal - amount - fee >= reserve:
                bal -= amount + fee
                out[scan_id] = ("accepted", bal)
            else:
                out[scan_id] = ("rejected", bal)
    return out
