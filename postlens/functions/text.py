"""Column expressions over post text: tokens, tags, links, years, lengths.

All patterns are Java regular expressions evaluated inside the JVM, passed as
literals so no SQL escaping is involved. Character classes are spelled out
because Java, Python and RE2 disagree on ``\\w`` and ``\\s``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A link to strip before tokenizing: 'http' (lower case only) followed by at
# least one character up to the next white space. White space follows Unicode
# (no-break space included) plus the separators U+001C-U+001F.
URL_RUN = r"(?U)http[^\s\x1c-\x1f]+"

# Tokens: maximal runs of lower-case ASCII letters, digits, '#' and '@'.
TOKEN_RUN = r"[a-z0-9#@]+"

# Unicode white space, as above, for normalizing profile locations.
WHITE_RUN = r"(?U)[\s\x1c-\x1f]+"

# A shared link: 'http://' or 'https://' (scheme in any case) at the start of
# the text or after white space; group 1 is the (non-empty) host, which ends
# at '/', '?', '#', ':' or white space.
LINK_HOST = r"(?U)(?:^|(?<=[\s\x1c-\x1f]))(?i:https?)://([^\s\x1c-\x1f/?#:]+)"

# Year mentions 1500-1999 with one non-word delimiter (or a text edge) on each
# side. Word characters are Unicode letters, numbers and '_'. The leading
# \G(.*?...) makes consecutive matches tile the text, so the lengths of the
# whole matches give each year's offset. Group 1 is the text up to the year.
YEAR_MATCH = r"(?s)\G(.*?(?:[^\p{L}\p{N}_]|^))(1[5-9][0-9]{2})(?:[^\p{L}\p{N}_]|$)"


def strip_links(text: Column) -> Column:
    """Remove every 'http...' run up to the next white space."""
    return F.regexp_replace(text, F.lit(URL_RUN), F.lit(""))


def tokens(text: Column) -> Column:
    """Array of word tokens: links removed, Unicode lower-cased, [a-z0-9#@] runs.

    NULL text gives NULL (and so no rows after ``explode``).
    """
    return F.regexp_extract_all(F.lower(strip_links(text)), F.lit(TOKEN_RUN), 0)


# A token that starts with the marker and has at least one more character:
# the run must start at a run boundary and then runs to its end greedily.
_TAGGED_TOKEN = r"(?<![a-z0-9#@]){marker}[a-z0-9#@]+"


def hashtags_in(text: Column) -> Column:
    """Hashtags of a text: its tokens that start with '#' and are longer than '#'.

    Same result as ``hashtags(tokens(text))``, matched in one regex pass over
    the lower-cased, link-stripped text.
    """
    return F.regexp_extract_all(F.lower(strip_links(text)), F.lit(_TAGGED_TOKEN.format(marker="#")), 0)


def mentions_in(text: Column) -> Column:
    """Mentions of a text ('@' kept): tokens that start with '@' and are longer than '@'."""
    return F.regexp_extract_all(F.lower(strip_links(text)), F.lit(_TAGGED_TOKEN.format(marker="@")), 0)


def hashtags(token_array: Column) -> Column:
    """Tokens that start with '#' and have at least one more character."""
    return F.filter(token_array, lambda t: t.startswith("#") & (F.length(t) > 1))


def mentions(token_array: Column) -> Column:
    """Tokens that start with '@' and have at least one more character."""
    return F.filter(token_array, lambda t: t.startswith("@") & (F.length(t) > 1))


def link_hosts(text: Column) -> Column:
    """Lower-cased host names of the links in a text; links with an empty host
    are skipped (the host part of the pattern needs at least one character)."""
    return F.regexp_extract_all(F.lower(text), F.lit(LINK_HOST), 1)


def code_points(text: Column) -> Column:
    """Length in Unicode code points, as BIGINT."""
    return F.length(text).cast("bigint")


def normalize_place(text: Column) -> Column:
    """Lower-case, trim and collapse white space runs to one space."""
    return F.trim(F.regexp_replace(F.lower(text), F.lit(WHITE_RUN), F.lit(" ")))


def year_matches(text: Column, padding: int = 30) -> Column:
    """Array of structs (prefix, year, suffix) for each year mention in ``text``.

    Context is cut from the original text, up to ``padding`` code points on
    each side, and may overlap neighbouring matches. NULL text gives NULL.
    ``text`` should be a column reference (it is used inside a lambda).

    The whole matches tile the text, so one pass over (match, lead) pairs
    accumulates each year's 0-based offset; the per-match lambda then only
    reads its own offset.
    """
    segments = F.regexp_extract_all(text, F.lit(YEAR_MATCH), 0)
    leads = F.regexp_extract_all(text, F.lit(YEAR_MATCH), 1)
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("offsets"))
    offsets = F.aggregate(
        F.arrays_zip(segments.alias("seg"), leads.alias("lead")),
        start,
        lambda acc, m: F.struct(
            (acc["end"] + F.length(m["seg"])).alias("end"),
            F.concat(acc["offsets"], F.array(acc["end"] + F.length(m["lead"]))).alias("offsets")),
        lambda acc: acc["offsets"],
    )
    return F.transform(offsets, lambda o: F.struct(
        F.substring(text, F.greatest(o - padding, F.lit(0)) + 1, F.least(o, F.lit(padding))).alias("prefix"),
        F.substring(text, o + 1, 4).alias("year"),
        F.substring(text, o + 5, padding).alias("suffix"),
    ))
