from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from postlens.functions import places
from postlens.operators import geo
from tests import models

CITY_CASES = [
    ("New York, NY", "new york"), ("Boston / Chicago", "chicago"), ("Seattle, Washington", "seattle"),
    ("Spokane, Washington", "washington"), ("Costa Mesa, CA", "mesa"), ("Charlottesville", "charlotte"),
    ("Tucson, AZ", None), ("Tuscon", "tuscon"), ("NYC", None),
]

STATE_CASES = [
    ("Austin, TX", "TX"), ("austin, tx", None), ("Texas", None), ("sweet home ALABAMA", "AL"),
    ("NY / CA", "CA"), ("LA", "LA"), ("MADE IN TX", "IN"), ("New York", None),
    ("West Virginia", None), ("N.Y.", None), ("TX2020", "TX"),
]

STATE_NAME_CASES = [
    ("Texas", "TX"), ("New York", "NY"), ("West Virginia", "WV"), ("Arkansas", "AR"),
    ("Kansas City, MO", "MO"), ("Washington, DC", "DC"), ("austin, tx", None),
]


def _locations(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, location string")


def _keys(df, column):
    return {r.i: r[column] for r in df.collect()}


def test_city_list_shape():
    assert len(places.CITIES) == 50 and len(set(places.CITIES)) == 50
    assert places.CITIES[0] == "new york" and places.CITIES[-1] == "wichita" and "tuscon" in places.CITIES
    assert len(places.STATES) == 51 and [s for s, _ in places.STATES] == sorted(s for s, _ in places.STATES)


def test_city_golden_cases(spark):
    got = _keys(geo.with_city(_locations(spark, [c for c, _ in CITY_CASES])), "city")
    assert [got[i] for i in range(len(CITY_CASES))] == [k for _, k in CITY_CASES]


def test_state_golden_cases(spark):
    got = _keys(geo.with_state(_locations(spark, [c for c, _ in STATE_CASES])), "state")
    assert [got[i] for i in range(len(STATE_CASES))] == [k for _, k in STATE_CASES]


def test_state_by_name_golden_cases(spark):
    got = _keys(geo.with_state(_locations(spark, [c for c, _ in STATE_NAME_CASES]), by_name=True), "state")
    assert [got[i] for i in range(len(STATE_NAME_CASES))] == [k for _, k in STATE_NAME_CASES]


def test_state_tokens_take_odd_letters(spark):
    df = _locations(spark, ["İN x", "KS", "ſTX"])
    got = [r.t for r in df.select(places.state_tokens(F.col("location")).alias("t")).orderBy("i").collect()]
    assert got == [["İN", "x"], ["KS"], ["ſTX"]]


def _posts(spark, rows):
    """Made-up posts: (id, language, location, body)."""
    schema = ("id string, body string, posted_time timestamp, "
              "actor struct<id:string,display_name:string,summary:string,preferred_username:string,location:string,language:string>")
    data = [(i, b, None, (f"u{i}", None, None, None, loc, lang)) for i, lang, loc, b in rows]
    return spark.createDataFrame(data, schema)


def test_eligibility_rules(spark):
    posts = _posts(spark, [("1", "en", "Austin, TX", "a"), ("2", "en", "", "b"), ("3", "en", " ", "c"),
                           ("4", "EN", "Austin, TX", "d"), ("5", None, "Austin, TX", "e"), ("6", "en", None, "f"),
                           ("1", "en", "Austin, TX", None)])
    assert sorted(r.id for r in geo.english_profile_posts(posts).collect()) == ["1", "1", "3"]
    tagged = geo.tag_cities(posts).collect()
    assert sorted((r.key, r.text) for r in tagged if r.text) == [("austin", "a")]
    assert len(tagged) == 2


def _brute_force_gazetteer(locations, gaz):
    import regex
    out = {}
    for i, loc in locations:
        low = loc.lower()
        best = None
        for pid, kind, name, code, prec in gaz:
            phrase = name.strip().lower()
            if not phrase:
                continue
            pat = r"(?<![\p{L}\p{N}])" + regex.escape(phrase) + r"(?![\p{L}\p{N}])"
            if regex.search(pat, low):
                cand = (prec, pid, kind, code)
                best = cand if best is None or cand < best else best
        if best:
            out[i] = (best[1], best[2], best[3])
    return out


def test_gazetteer_tagging_matches_brute_force(spark):
    gaz = [(1, "state", "Texas", "TX", 5), (2, "city", " Austin ", "TX", 1), (3, "city", "Portland", "OR", 2),
           (4, "city", "Portland", "ME", 3), (5, "alias", "St. Louis", "MO", 1), (6, "city", "New York", "NY", 2),
           (7, "state", "New York", "NY", 4), (8, "city", "Coeur d'Alene", "ID", 1), (9, "city", "Zürich", "ZH", 1),
           (10, "city", "York", "PA", 1), (11, "alias", "D.C.", "DC", 1), (12, "alias", "(Saint) Paul", "MN", 1),
           (13, "alias", " Nola", "LA", 1)]
    locs = ["Austin, Texas", "austintx", "PORTLAND", "st. louis!", "St Louis", "New York City", "new-york",
            "Coeur d'Alene, ID", "zürich", "xzürich", "yorkshire", "York", "Texas  Austin", "🙂austin🙂", " ",
            "Washington, D.C.", "D.C.x", "xD.C.", "D.C", "d.c.!", "(saint) paul", "x(saint) paul", "NOLA baby"]
    gdf = spark.createDataFrame(gaz, "place_id bigint, kind string, name string, state_code string, precedence int")
    posts = _posts(spark, [(str(i), "en", loc, "b") for i, loc in enumerate(locs)])
    got = {int(r.id): (r.place_id, r.kind, r.state_code) for r in geo.tag_gazetteer(posts, gdf).collect()}
    assert got == _brute_force_gazetteer(list(enumerate(locs)), gaz)

_pieces = st.sampled_from(["New York", "new york", "NY", "CA", "Ca", "TX", "IN", "Texas", "West Virginia", "Virginia",
                           "Kansas", "Arkansas", "Kansas City", "ALABAMA", "AL", "İN", "ſ", "K", "Boston", "Chicago",
                           "Charlottesville", "Mesa", "DC", "District of Columbia", "Washington", ",", " ", "/", ".",
                           "2020", "🙂", "é", "-", "North", "Dakota", "SAN DIEGO"])
_location_texts = st.lists(_pieces, min_size=1, max_size=6).map("".join)


@settings(max_examples=6, deadline=None)
@given(st.lists(_location_texts, min_size=20, max_size=80))
def test_taggers_match_python_models(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, location string")
    both = geo.with_state(geo.with_state(geo.with_city(df), out="state"), by_name=True, out="by_name").collect()
    for r in both:
        v = values[r.i]
        assert r.city == models.city(v, places.CITIES), v
        assert r.state == models.state(v, places.STATES), v
        assert r.by_name == models.state_by_name(v, places.STATES), v
