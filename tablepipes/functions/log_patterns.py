"""Named field patterns and the three activity-log line formats.

A line format is a template in which ``%{NAME:field}`` stands for the named
pattern ``NAME`` captured as ``field``.  :func:`compile_format` turns a
template into one anchored Java regular expression whose capture groups are
numbered in field order, so a whole line is validated and split by a single
``regexp_replace`` on the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# The named patterns the log formats use.  Each body holds only non-capturing
# groups, so captures stay numbered by field.
NAMED_PATTERNS = {
    "TIMESTAMP_ISO8601": r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})",
    "UUID": r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}",
    "WORD": r"[A-Za-z0-9_]+",
    "URIPATHPARAM": r"/\S*",
    "DATA": r"[^\"]*",
    "NUMBER": r"-?\d+(?:\.\d+)?",
    "INT": r"-?\d+",
}

_COMMON = ("%{TIMESTAMP_ISO8601:timestamp} event_id=%{UUID:event_id} "
           "type=%{WORD:type} user_id=%{WORD:user_id} ")

# Line formats of the three activity streams: the shared prefix, then the
# stream's own fields, one space apart.
LINE_FORMATS = {
    "web": _COMMON + 'path=%{URIPATHPARAM:path} referrer=%{URIPATHPARAM:referrer} '
                     'user_agent="%{DATA:user_agent}"',
    "cart": _COMMON + "cart_id=%{WORD:cart_id} action=%{WORD:action} "
                      "product_id=%{INT:product_id} quantity=%{INT:quantity} price=%{NUMBER:price}",
    "purchase": _COMMON + "cart_id=%{WORD:cart_id} order_id=%{WORD:order_id} total=%{NUMBER:total} "
                          "currency=%{WORD:currency} payment_method=%{WORD:payment_method}",
}

# Captures renamed on output.
RENAMES = {"type": "event_type", "action": "cart_action", "total": "total_amount"}

# Output types of captures that are not text.
FIELD_TYPES = {"product_id": "int", "quantity": "int", "price": "double", "total_amount": "double"}

# File-name prefixes (last path segment) that select each stream.
STREAM_FILE_PREFIXES = {
    "web": "web_activity.log",
    "cart": "cart_activity.log",
    "purchase": "purchase_activity.log",
}

_FIELD = re.compile(r"%\{(\w+):(\w+)\}")


@dataclass(frozen=True)
class CompiledFormat:
    regex: str
    fields: tuple[str, ...]


def compile_format(template: str) -> CompiledFormat:
    """Anchored regex (whole line) plus the captured field names in group order."""
    fields: list[str] = []
    out: list[str] = []
    pos = 0
    for m in _FIELD.finditer(template):
        out.append(re.escape(template[pos:m.start()]).replace("\\ ", " "))
        out.append("(" + NAMED_PATTERNS[m.group(1)] + ")")
        fields.append(m.group(2))
        pos = m.end()
    out.append(re.escape(template[pos:]).replace("\\ ", " "))
    return CompiledFormat("^" + "".join(out) + r"\z", tuple(fields))
