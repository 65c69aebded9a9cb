"""Place gazetteers and the column expressions that match profile locations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

# Default city list of the city tagger, in match order (the first listed city
# found as a substring wins). 'tuscon' is spelled as in the original job.
CITIES = [
    "new york", "los angeles", "chicago", "houston", "phoenix", "philadelphia",
    "san antonio", "san diego", "dallas", "san jose", "austin", "jacksonville",
    "san francisco", "columbus", "indianapolis", "fort worth", "charlotte",
    "seattle", "denver", "el paso", "washington", "boston", "detroit",
    "nashville", "memphis", "portland", "oklahoma city", "las vegas",
    "louisville", "baltimore", "milwaukee", "albuquerque", "tuscon", "fresno",
    "sacramento", "mesa", "kansas city", "atlanta", "long beach",
    "colorado springs", "raleigh", "miami", "virginia beach", "omaha",
    "oakland", "minneapolis", "tulsa", "arlington", "new orleans", "wichita",
]

# The 50 US states plus the District of Columbia as (full name, code),
# ordered by full name; the state tagger tries codes in this order.
STATES = [
    ("Alabama", "AL"), ("Alaska", "AK"), ("Arizona", "AZ"), ("Arkansas", "AR"),
    ("California", "CA"), ("Colorado", "CO"), ("Connecticut", "CT"),
    ("Delaware", "DE"), ("District of Columbia", "DC"), ("Florida", "FL"),
    ("Georgia", "GA"), ("Hawaii", "HI"), ("Idaho", "ID"), ("Illinois", "IL"),
    ("Indiana", "IN"), ("Iowa", "IA"), ("Kansas", "KS"), ("Kentucky", "KY"),
    ("Louisiana", "LA"), ("Maine", "ME"), ("Maryland", "MD"),
    ("Massachusetts", "MA"), ("Michigan", "MI"), ("Minnesota", "MN"),
    ("Mississippi", "MS"), ("Missouri", "MO"), ("Montana", "MT"),
    ("Nebraska", "NE"), ("Nevada", "NV"), ("New Hampshire", "NH"),
    ("New Jersey", "NJ"), ("New Mexico", "NM"), ("New York", "NY"),
    ("North Carolina", "NC"), ("North Dakota", "ND"), ("Ohio", "OH"),
    ("Oklahoma", "OK"), ("Oregon", "OR"), ("Pennsylvania", "PA"),
    ("Rhode Island", "RI"), ("South Carolina", "SC"), ("South Dakota", "SD"),
    ("Tennessee", "TN"), ("Texas", "TX"), ("Utah", "UT"), ("Vermont", "VT"),
    ("Virginia", "VA"), ("Washington", "WA"), ("West Virginia", "WV"),
    ("Wisconsin", "WI"), ("Wyoming", "WY"),
]

# Letter runs of the state matcher, case kept: ASCII letters plus the four
# non-ASCII letters that case-insensitive [a-z] accepts (U+0130 capital I with
# dot, U+0131 dotless i, U+017F long s, U+212A Kelvin sign).
STATE_TOKEN = r"[A-Za-z\x{130}\x{131}\x{17F}\x{212A}]+"


def city_key(lowered_location: Column, cities: Sequence[str] = CITIES) -> Column:
    """First city of ``cities`` that is a substring of the lower-cased location."""
    return F.coalesce(*[F.when(lowered_location.contains(c), F.lit(c)) for c in cities])


def state_tokens(location: Column) -> Column:
    """Letter runs of a profile location, case kept."""
    return F.regexp_extract_all(location, F.lit(STATE_TOKEN), 0)


def state_code_match(tokens: Column, states: Sequence[tuple[str, str]] = STATES) -> Column:
    """First state, in list order, whose code equals one of the tokens."""
    codes = F.array(*[F.lit(code) for _, code in states])
    return F.get(F.array_intersect(codes, tokens), 0)


def state_key(tokens: Column, states: Sequence[tuple[str, str]] = STATES) -> Column:
    """State code as the default matcher assigns it.

    The first state's full name (lower-cased) or code wins outright; after
    that only codes match, in list order, case-sensitively.
    """
    first_name, first_code = states[0]
    # Tokens hold no spaces, so lower-casing them joined and splitting again
    # gives the lower-cased tokens without a per-element lambda.
    lowered = F.split(F.lower(F.array_join(tokens, " ")), " ")
    first = F.array_contains(tokens, first_code) | F.array_contains(lowered, first_name.lower())
    return F.when(first, F.lit(first_code)).otherwise(state_code_match(tokens, states))


def padded_words(tokens: Column) -> Column:
    """' ' + lower-cased tokens joined by ' ' + ' ', for whole-word name tests."""
    return F.concat(F.lit(" "), F.lower(F.array_join(tokens, " ")), F.lit(" "))


def state_key_by_name(tokens: Column, padded: Column | None = None,
                      states: Sequence[tuple[str, str]] = STATES) -> Column:
    """State code from a code token, else from a full name spelled by the tokens.

    Names are compared as lower-case words against runs of consecutive
    lower-cased tokens; the longest name wins, ties by list order. ``padded``
    is ``padded_words(tokens)``, best passed as a column computed once.
    """
    padded = padded_words(tokens) if padded is None else padded
    by_length = sorted(enumerate(states), key=lambda item: (-len(item[1][0]), item[0]))
    by_name = F.coalesce(*[
        F.when(padded.contains(f" {name.lower()} "), F.lit(code)) for _, (name, code) in by_length
    ])
    return F.coalesce(state_code_match(tokens, states), by_name)
