"""Post-text cleaning as native Spark column expressions.

The cleaner prepares post text for word counting.  Each step is its own ``Column ->
Column`` function so that it can be tested, audited and reused alone; ``clean_text``
chains them in their required order:

1. ``unescape``: non-ASCII characters become their UTF-8 bytes read as Latin-1, then
   backslash escapes written into the text are decoded.
2. ``mask_urls``: ``www.``, ``http://`` or ``https://`` plus the following non-space run
   becomes ``URL``.
3. ``strip_non_ascii``: characters above U+007F are deleted.
4. ``mask_mentions``: ``@`` plus the following non-space run becomes ``USER``.
5. ``drop_retweet_marker``: every ``RT`` is deleted, even inside words.
6. ``fold_case``: lower-case.
7. ``keep_alnum``: each run of other characters than letters and the digits 1-9 becomes
   one space, so ``0`` separates words.
8. ``trim_ends``: spaces at the ends go.

All steps are built-in expressions.  Escape decoding takes a text apart at its backslashes
and maps each escape, which only rows with a backslash pay for.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that does not end a URL or mention: anything but ASCII white space
# (space, tab, newline, vertical tab, form feed, carriage return), the separators
# U+001C-U+001F, U+0085 and the no-break space U+00A0.
NON_SPACE = r"[^ \t\n\x0b\f\r\x1c-\x1f\x85\xa0]"

URL_PATTERN = r"(?:www\.|https?://)" + NON_SPACE + "+"
MENTION_PATTERN = "@" + NON_SPACE + "+"
NON_ASCII_PATTERN = r"[^\x00-\x7f]"
# What separates words in lower-cased text: anything but a-z and the digits 1 to 9.
SEPARATOR_PATTERN = "[^a-z1-9]+"
RETWEET_MARKER = "RT"

# A text in parts: plain stretches, whole escapes (octal, \\xhh, \\uXXXX, \\UXXXXXXXX), other
# backslash pairs, and a backslash at the very end.
ESCAPE_PARTS_PATTERN = (
    r"(?s)[^\\]+|\\(?:[0-7]{1,3}|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|.)|\\"
)
ESCAPED_CHARACTERS = {"\\n": "\n", "\\t": "\t", "\\\\": "\\", "\\'": "'", '\\"': '"'}


def latin1_reinterpret(c: Column) -> Column:
    """Each non-ASCII character becomes its UTF-8 bytes, each read as a Latin-1 character."""
    return F.decode(F.encode(c, "UTF-8"), "ISO-8859-1")


def _decoded_part(part: Column) -> Column:
    """One part of a text with its escape decoded; plain stretches and other backslash pairs
    stay as they are."""
    octal = F.lpad(F.conv(F.substring(part, 2, 3), 8, 16), 8, "0")
    code = F.when(part.rlike(r"^\\[0-7]"), octal).when(
        part.rlike(r"^\\[xuU]."), F.lpad(F.upper(F.substring(part, 3, 8)), 8, "0"))
    character = F.decode(F.unhex(F.when(code.rlike("^0000D[89A-F]"), "0000FFFD").otherwise(code)), "UTF-32")
    decoded = F.when(~part.startswith("\\"), part)
    for escape, plain in ESCAPED_CHARACTERS.items():
        decoded = decoded.when(part == escape, F.lit(plain))
    return decoded.otherwise(F.coalesce(character, part))


def decode_escapes(c: Column) -> Column:
    """Decode ``\\n``, ``\\t``, ``\\\\``, quotes, octal, ``\\xhh``, ``\\uXXXX`` and ``\\UXXXXXXXX``.

    Other backslash pairs are kept and surrogates become U+FFFD.  A text with an incomplete
    escape (such as a backslash at its end) or a number beyond Unicode stays undecoded.
    """
    incomplete = lambda part: part.isin("\\", "\\x", "\\u", "\\U") | part.rlike(r"^\\U(?!000[0-9a-fA-F]|0010).")
    parts = F.regexp_extract_all(c, F.lit(ESCAPE_PARTS_PATTERN), 0)
    # Bound as a lambda variable, the parts are extracted once.
    whole = lambda p: F.when(F.exists(p, incomplete), c).otherwise(F.array_join(F.transform(p, _decoded_part), ""))
    return F.transform(F.array(parts), whole)[0]


def unescape(c: Column) -> Column:
    """Step 1: Latin-1 reinterpretation plus backslash-escape decoding."""
    plain = latin1_reinterpret(c)
    return F.when(F.instr(c, "\\") > 0, decode_escapes(plain)).otherwise(plain)


def mask_urls(c: Column) -> Column:
    """Step 2: URLs become ``URL`` (case-sensitive, anywhere in the text)."""
    return F.regexp_replace(c, URL_PATTERN, "URL")


def strip_non_ascii(c: Column) -> Column:
    """Step 3: delete every character above U+007F."""
    return F.regexp_replace(c, NON_ASCII_PATTERN, "")


def mask_mentions(c: Column) -> Column:
    """Step 4: ``@`` plus the following non-space run becomes ``USER``."""
    return F.regexp_replace(c, MENTION_PATTERN, "USER")


def drop_retweet_marker(c: Column) -> Column:
    """Step 5: delete every upper-case ``RT``."""
    return F.replace(c, F.lit(RETWEET_MARKER), F.lit(""))


def fold_case(c: Column) -> Column:
    """Step 6: lower-case."""
    return F.lower(c)


def keep_alnum(c: Column) -> Column:
    """Step 7: each run of characters outside a-z and 1-9 becomes one space."""
    return F.regexp_replace(c, SEPARATOR_PATTERN, " ")


def trim_ends(c: Column) -> Column:
    """Step 8: drop the spaces at both ends."""
    return F.trim(c)


CLEANING_STEPS = (
    ("s1_unescaped", unescape),
    ("s2_urls", mask_urls),
    ("s3_ascii", strip_non_ascii),
    ("s4_mentions", mask_mentions),
    ("s5_no_rt", drop_retweet_marker),
    ("s6_lower", fold_case),
    ("s7_alnum", keep_alnum),
    ("s8_clean", trim_ends),
)


def clean_text(c: Column) -> Column:
    """The whole cleaner; NULL stays NULL."""
    for _, step in CLEANING_STEPS:
        c = step(c)
    return c


def cleaning_audit(c: Column) -> list[Column]:
    """The text after each cleaning step, applied cumulatively, as named columns."""
    out = []
    for name, step in CLEANING_STEPS:
        c = step(c)
        out.append(c.alias(name))
    return out


def strip_punctuation(c: Column) -> Column:
    """Delete ASCII punctuation characters."""
    return F.translate(c, string.punctuation, "")


def split_words(c: Column) -> Column:
    """Array of the space-separated non-empty words of cleaned text (empty for NULL)."""
    return F.filter(F.split(F.coalesce(c, F.lit("")), " "), lambda w: w != "")


def whole_word_pattern(keyword: str) -> str:
    """Case-insensitive regex for ``keyword`` as a whole word: not preceded or followed
    by a Unicode letter, digit or underscore."""
    quoted = "\\Q" + keyword.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return r"(?iu)(?<![\p{L}\p{N}_])" + quoted + r"(?![\p{L}\p{N}_])"


def contains_whole_word(c: Column, keyword: str) -> Column:
    """True when the text holds ``keyword`` as a whole word, ignoring case."""
    return F.coalesce(c.rlike(whole_word_pattern(keyword)), F.lit(False))


# A mention: '@' not preceded by an ASCII letter, digit or underscore (so e-mail
# addresses do not count), then the longest run of ASCII letters, digits, '_' and '.'.
MENTION_HANDLE_PATTERN = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_.]+)"
# A hashtag: '#' not preceded by a letter, digit or underscore, then the longest run of
# Unicode letters, digits and '_'.
HASHTAG_PATTERN = r"(?<![\p{L}\p{N}_])#([\p{L}\p{N}_]+)"


def mentioned_handles(c: Column) -> Column:
    """The accounts mentioned in raw text, in order: trailing dots removed, lower-cased,
    empty handles dropped."""
    handles = F.regexp_extract_all(c, F.lit(MENTION_HANDLE_PATTERN), 1)
    return F.filter(F.transform(handles, lambda h: F.lower(F.regexp_replace(h, r"\.+$", ""))), lambda h: h != "")


def hashtags(c: Column) -> Column:
    """The hashtags of raw text, in order, lower-cased, without the '#'."""
    return F.transform(F.regexp_extract_all(c, F.lit(HASHTAG_PATTERN), 1), lambda t: F.lower(t))
