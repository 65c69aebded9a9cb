"""Shared pieces of the DuckDB reference SQL that states what queries return.

The reference SQL is written for DuckDB over the same Parquet tables, each
registered as a view under its table name. RE2 and DuckDB's ``lower`` differ
from Java in two places, handled here: white space classes are spelled out,
and U+0130 is lower-cased to 'i' plus U+0307 as Unicode's full mapping does.
"""

from postlens.functions.places import CITIES, STATES


def lower_full(x: str) -> str:
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


def tokens(x: str) -> str:
    """Token list of a text: links removed, lower-cased, [a-z0-9#@] runs."""
    return ("regexp_extract_all(" + lower_full(
        f"regexp_replace({x}, 'http[^\\s\\p{{Z}}\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}]+', '', 'g')")
        + ", '[a-z0-9#@]+')")


def city_key(loc: str) -> str:
    low = lower_full(loc)
    return "CASE " + " ".join(f"WHEN contains({low}, '{c}') THEN '{c}'" for c in CITIES) + " END"


def state_tokens(loc: str) -> str:
    return f"regexp_extract_all({loc}, '[A-Za-z\\x{{130}}\\x{{131}}\\x{{17F}}\\x{{212A}}]+')"


def _code_match(tok: str) -> str:
    return " ".join(f"WHEN list_contains({tok}, '{code}') THEN '{code}'" for _, code in STATES)


def state_key(tok: str) -> str:
    name, code = STATES[0]
    first = (f"len(list_filter({tok}, lambda x: {lower_full('x')} = '{name.lower()}' OR x = '{code}')) > 0")
    return f"CASE WHEN {first} THEN '{code}' {_code_match(tok)} END"


def state_key_by_name(tok: str) -> str:
    padded = f"(' ' || array_to_string(list_transform({tok}, lambda x: {lower_full('x')}), ' ') || ' ')"
    ordered = sorted(enumerate(STATES), key=lambda item: (-len(item[1][0]), item[0]))
    names = " ".join(f"WHEN contains({padded}, ' {n.lower()} ') THEN '{c}'" for _, (n, c) in ordered)
    return f"CASE {_code_match(tok)} {names} END"


ELIGIBLE = "actor.language = 'en' AND actor.location IS NOT NULL AND actor.location <> ''"


def utc(ts: str) -> str:
    return f"timezone('UTC', {ts})"


YEAR_PATTERN = "(?s)(.*?(?:[^\\p{L}\\p{N}_]|^))(1[5-9][0-9]{2})(?:[^\\p{L}\\p{N}_]|$)"


def year_matches(source: str, text: str, keep: str) -> str:
    """prefix, year, suffix (plus ``keep`` columns) of the year mentions of ``text``."""
    return f"""
SELECT {keep} substr(t, greatest(o - 30, 0) + 1, least(o, 30)) AS prefix,
       substr(t, o + 1, 4) AS "year",
       substr(t, o + 5, 30) AS suffix
FROM (
  SELECT *, coalesce(length(array_to_string(segs[1:i - 1], '')), 0) + length(leads[i]) AS o
  FROM (
    SELECT *, unnest(range(1, len(segs) + 1)) AS i
    FROM (
      SELECT {keep} {text} AS t,
        regexp_extract_all({text}, '{YEAR_PATTERN}', 0) AS segs,
        regexp_extract_all({text}, '{YEAR_PATTERN}', 1) AS leads
      FROM {source})))"""
