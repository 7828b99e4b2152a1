"""Plain-Python statements of what the jobs compute, for checking them row by row."""

from __future__ import annotations

import json
import re
import string
from collections import Counter

NON_SPACE = "[^ \t\n\x0b\f\r\x1c-\x1f\x85\xa0]"
STEPS = ("s1_unescaped", "s2_urls", "s3_ascii", "s4_mentions", "s5_no_rt", "s6_lower", "s7_alnum", "s8_clean")


def unescaped(text):
    def decode(match):
        escape = match[0][1:]
        if escape in ("", "x", "u", "U"):
            raise ValueError("incomplete escape")
        if escape[0] in "01234567":
            number = int(escape, 8)
        elif len(escape) > 1:
            number = int(escape[1:], 16)
        else:
            return {"n": "\n", "t": "\t", "\\": "\\", "'": "'", '"': '"'}.get(escape, match[0])
        return "\ufffd" if 0xD800 <= number < 0xE000 else chr(number)

    escapes = r"(?s)\\(?:[0-7]{1,3}|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|.|$)"
    try:
        return re.sub(escapes, decode, text)
    except (ValueError, OverflowError):
        return text


def clean_steps(text):
    if text is None:
        return [None] * 8
    t = unescaped(text.encode("utf-8").decode("latin-1"))
    out = [t]
    t = re.sub("(?:www\\.|https?://)" + NON_SPACE + "+", "URL", t)
    out.append(t)
    t = re.sub("[^\x00-\x7f]", "", t)
    out.append(t)
    t = re.sub("@" + NON_SPACE + "+", "USER", t)
    out.append(t)
    t = t.replace("RT", "")
    out.append(t)
    t = t.lower()
    out.append(t)
    t = re.sub("[^a-z1-9]+", " ", t)
    out.append(t)
    out.append(t.strip(" "))
    return out


def clean(text):
    return clean_steps(text)[-1]


def words(text, stop):
    cleaned = clean(text)
    if cleaned is None:
        return []
    table = str.maketrans("", "", string.punctuation)
    out = []
    for w in cleaned.split(" "):
        w = w.translate(table)
        if w and w not in stop:
            out.append(w)
    return out


def word_counts(texts, stop):
    c = Counter()
    for t in texts:
        c.update(words(t, stop))
    return c


COUNTS = ("retweet_count", "favorite_count", "followers_count")
TEXTS = ("id_str", "username", "tweet", "location", "created_at", "lang", "coordinates")


def decode_post(value: bytes | None):
    """The decoded post of a topic record, or None when the record is bad."""
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    for c in COUNTS:
        v = obj.get(c)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int)):
            return None
    post = {}
    for c in TEXTS:
        v = obj.get(c)
        if v is None or isinstance(v, str):
            post[c] = v
        else:
            post[c] = json.dumps(v)
    for c in COUNTS:
        post[c] = obj.get(c)
    return post


KEYS = ("id_str", "username", "tweet", "location", "created_at", "retweet_count",
        "favorite_count", "followers_count", "lang", "coordinates")


def archive_reason(line: str):
    if line.strip() == "":
        return "blank"
    try:
        obj = json.loads(line)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    if any(k not in obj for k in KEYS):
        return "missing_key"
    return None
