"""Word bursts, against every run of hours in plain Python, with exact fractions."""

import datetime
import random
from collections import Counter
from fractions import Fraction

from postlens.operators import bursts

START = datetime.datetime(2017, 3, 1)


def _expected(tokens):
    counts = Counter((w, int((t - START).total_seconds() // 3600)) for w, t in tokens)
    hours, total = Counter(), Counter()
    for (w, h), c in counts.items():
        hours[h] += c
        total[w] += c
    span, n, out = range(min(hours), max(hours) + 1), sum(hours.values()), {}
    for w in total:
        runs = []
        for a in span:
            c, excess = 0, Fraction(0)
            for b in range(a, span.stop):
                c += counts[w, b]
                excess += counts[w, b] - Fraction(total[w] * hours[b], n)
                runs.append((-excess, b - a, a, b, c))
        excess, _, a, b, c = min(runs)
        out[w] = (START + datetime.timedelta(hours=a), START + datetime.timedelta(hours=b + 1), c, float(-excess))
    return out


def test_bursts_equal_the_best_of_all_runs(spark):
    rng = random.Random(4)
    for words, span, n in (("ab", 3, 12), ("abcd", 12, 40), ("a", 5, 9), ("abcdefgh", 30, 90), ("ab", 1, 4)):
        for _ in range(3):
            tokens = [(rng.choice(words), START + datetime.timedelta(minutes=rng.randrange(span * 60))) for _ in range(n)]
            got = bursts.word_bursts(spark.createDataFrame([*tokens, ("a", None)], "word string, time timestamp")).collect()
            got = {r["word"]: tuple(r)[1:] for r in got}
            expected = _expected(tokens)
            assert got.keys() == expected.keys()
            for w, (start, end, c, excess) in expected.items():
                assert got[w][:3] == (start, end, c), (w, tokens)
                assert abs(got[w][3] - excess) < 1e-9


def test_no_tokens_have_no_bursts(spark):
    assert bursts.word_bursts(spark.createDataFrame([], "word string, time timestamp")).count() == 0
