"""Small pure-Python models of the text and place rules, for comparisons."""

import re

WHITE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
URL = re.compile("http[^" + re.escape(WHITE) + "]+")
TOKEN = re.compile(r"[a-z0-9#@]+")
YEAR = re.compile(r"([^\w]|^)(?P<year>1[5-9][0-9]{2})([^\w]|$)")


def tokens(text):
    if text is None:
        return []
    return TOKEN.findall(URL.sub("", text).lower())


def years(text, padding=30):
    out = []
    for m in YEAR.finditer(text):
        a, b = m.start("year"), m.end("year")
        out.append((text[max(a - padding, 0):a], m.group("year"), text[b:b + padding]))
    return out


def city(location, cities):
    low = location.lower()
    return next((c for c in cities if c in low), None)


def state_tokens(location):
    # Case-insensitive [a-z] also takes the four non-ASCII letters the matcher accepts.
    return re.findall("[a-z]+", location, re.I)


def state(location, states):
    toks = state_tokens(location)
    first_name, first_code = states[0]
    if any(t.lower() == first_name.lower() or t == first_code for t in toks):
        return first_code
    return next((code for _, code in states if code in toks), None)


def state_by_name(location, states):
    toks = state_tokens(location)
    coded = next((code for _, code in states if code in toks), None)
    if coded:
        return coded
    words = [t.lower() for t in toks]
    best = None
    for i, (name, code) in enumerate(states):
        parts = name.lower().split()
        hit = any(words[j:j + len(parts)] == parts for j in range(len(words) - len(parts) + 1))
        if hit and (best is None or len(name) > best[0] or (len(name) == best[0] and i < best[1])):
            best = (len(name), i, code)
    return best[2] if best else None


def link_hosts(text):
    hosts = []
    for word in re.split("[" + re.escape(WHITE) + "]+", text):
        m = re.match(r"(?i:https?)://([^/?#:]*)", word)
        if m and m.group(1):
            hosts.append(m.group(1).lower())
    return hosts


def normalize_place(text):
    return " ".join(text.lower().split())
