import pyarrow as pa

from parcelake.llm import queries
from parcelake.llm.url_templates import classify_urls
from tests.llm.corpus import make_df
from tests.support import assert_same_rows

LABELLED = pa.schema({"page_id": pa.int64(), "url": pa.string(), "bad": pa.bool_()})


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "HTTP://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?to=http://b.com/de/", "example.org", "", None, "allow"),
        ("http://É.com/de/a\nb", "É.com", "/de/a\nb", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("x://h/" + "a" * 50_000, "h", "/" + "a" * 50_000, None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = make_df(
        spark, LABELLED, [(None, case[0]) for case in cases], ["host", "verdict"]
    )
    results = classify_urls(pages, queries.URL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert_same_rows(results, [case[1:] for case in cases])


def test_templates_merge_similar_branches_and_block_high_purity_ones(
    spark, spread, scalable_plans
):
    sections = {"news": False, "blog": False, "tag": True, "search": True}
    labelled = [
        (f"a/{name}/{i}.html", is_bad)
        for name, is_bad in sections.items()
        for i in range(30)
    ]
    labelled += [(f"b/user/name{i}", i == 0) for i in range(20)] + [("b/tag", True)]
    expected = {
        "a/tag/999.html": ("/{search..tag}/{n}.html", "block"),
        "a/news/999.html": ("/{blog..news}/{n}.html", "allow"),
        "a/about": ("/*", "allow"),
        "a": ("/", "allow"),
        "b/user/someone": ("/user/*", "allow"),
        "b/tag": ("/tag", "allow"),
        **{f"c/tag/{i}f3a9c2e-77": ("/tag/{id}", "allow") for i in range(3)},
    }
    rows = [(0, f"http://{url}", is_bad) for url, is_bad in labelled]
    rows += [(1, f"http://{url}", None) for url in expected]
    results = (
        classify_urls(make_df(spark, LABELLED, rows)).filter("page_id = 1").collect()
    )
    assert {
        row.host + row.path: (row.template, row.verdict) for row in results
    } == expected
    assert max(row.purity for row in results) == (60 + 2 * 0.5) / (60 + 2)


def test_branches_are_distinguished_at_any_depth(spark, scalable_plans):
    prefixes = {"a": "/a/b/c/d/e/f", "b": "/x" * 2000}
    sections = {
        "spam": True,
        "news": False,
        "more/on/this/ads": True,
        "more/on/this/blog": False,
    }
    cases = [
        (
            f"{host}{prefix}/{name}/{i}",
            is_bad,
            f"{prefix}/{name}/**",
            "block" if is_bad else "allow",
        )
        for host, prefix in prefixes.items()
        for name, is_bad in sections.items()
        for i in range(20)
    ]
    cases += [
        ("c" + "/y" * 2000, is_bad, "/*" * 2000, "allow") for is_bad in (True, False)
    ]
    rows = [(i, f"http://{url}", is_bad) for i, (url, is_bad, *_) in enumerate(cases)]
    results = sorted(classify_urls(make_df(spark, LABELLED, rows)).collect())
    assert (
        sum(row.verdict != case[3] for row, case in zip(results, cases, strict=True))
        == 0
    )
    # The bad-page rate under "more" matches the overall rate (50%), so it becomes a wildcard.
    assert [row.template for row in results] == [
        case[2].replace("more", "*") for case in cases
    ]


def test_corpus_spam_hosts_are_blocked_without_explicit_rules(spark, large_dir):
    results = queries.url_verdicts(spark, large_dir).filter("rule IS NULL").collect()
    spam, non_spam = (
        [r.verdict for r in results if ("-" in r.host) == is_spam]
        for is_spam in (True, False)
    )
    assert spam.count("block") > 0.8 * len(spam) and non_spam.count(
        "block"
    ) < 0.01 * len(non_spam)
