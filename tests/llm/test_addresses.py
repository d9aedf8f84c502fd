"""Address rules and host names on made-up addresses."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import functions as F

from fleetcast.llm import addresses

WORDS = {"cheap": 50, "the": 900, "she": 80, "heap": 9, "pill": 5, "ape": 7, "red": 40, "a": 500}


def _all_splits(name):
    for cuts in itertools.product((0, 1), repeat=len(name) - 1):
        ends = [k + 1 for k, c in enumerate(cuts) if c] + [len(name)]
        yield [name[a:b] for a, b in zip([0, *ends], ends)]


def test_splits_like_a_search_over_all_splits():
    total = 10_000

    def chance(piece):
        count = max(WORDS.get(piece, 0), total * addresses.UNWANTED_SHARE if piece in addresses.UNWANTED else 0)
        return math.log(count / total) if count else math.log(10 / total) - len(piece) * math.log(10)

    for name in ("cheappills", "theredape", "shetheap", "qqq", "casinothe", "x"):
        got = addresses.split_name(name, WORDS, total)
        assert "".join(got) == name
        assert math.isclose(sum(map(chance, got)), max(sum(map(chance, s)) for s in _all_splits(name)))
    assert addresses.split_name("cheappills", WORDS, total) == ["cheap", "pills"]


def test_rules_and_odd_addresses(spark):
    expected = {
        "http://A.Example.NET/en/x?q=/de/#t": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "https://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "https://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
        "ftp://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://b.net?x=/": ("b.net", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "x\ny://H/É\n#": ("h", "/É\n", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "w", "h") for k, u in enumerate(expected)], "page_id bigint, url string, word string, host string")
    texts = spark.createDataFrame([("the bad example of words",), (None,), ("",)], "text string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in addresses.judge_addresses(pages, texts).collect()}
    assert got == dict(enumerate(expected.values()))
    assert addresses.judge_addresses(pages.limit(0), texts.limit(0)).count() == 0


def test_learns_words_beside_the_unwanted_ones(spark):
    hosts = [f"{a}{b}.com" for a in ("cheap", "great", "fast") for b in ("casino", "pills", "poker")]
    hosts += [f"{a}{b}.com" for a in ("green", "river", "stone", "north") for b in ("garden", "school", "museum", "kitchen")]
    hosts += ["cheapfast.com", "greenriver.com", "h" * 300 + ".com"]
    texts = spark.createDataFrame([("cheap great fast green river stone north garden school museum kitchen " * 9,)], "text string")
    pages = spark.createDataFrame([(k, f"http://{h}/a/{k}") for k, h in enumerate(hosts)], "page_id bigint, url string")
    got = {r.host: r.verdict for r in addresses.judge_addresses(pages, texts).collect()}
    assert {h for h, v in got.items() if v == "block"} == {*hosts[:9], "cheapfast.com"}


def test_all_pages_get_a_verdict(spark, sf001):
    got = addresses.address_verdicts(spark, sf001)
    unwanted = got.filter("rule IS NULL AND host LIKE '%casino%'")
    assert got.filter("verdict IN ('allow', 'block')").count() == spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert unwanted.filter("verdict = 'allow'").isEmpty()
    assert got.filter("rule IS NULL").agg(F.avg((F.col("verdict") == "block").cast("int"))).first()[0] < 0.3
