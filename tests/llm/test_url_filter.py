import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from linkready.llm.queries import URL_RULES
from linkready.llm.url_filter import filter_urls, match_rules, create_rule_table
from linkready.llm.urls import declared_aliases, resolve_url
from linkready.scaling import joins
from tests.llm.support import make_docs_df, sort_rows
from tests.support import apply_column_function, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def make_canonical_link(url):
    return f'<link rel="canonical" href="{url}">'


def test_longest_matching_rule_takes_precedence(spark, native_only):
    cases = {
        "https://A.Example.ORG/es/1?x": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#/": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/\n://y": ("com", "/de/\n://y", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "block"),
        "http://c.com:81/de/": ("c.com:81", "/de/", None, "allow"),
        "http://c.com/de/": ("c.com", "/de/", "com/de/", "block"),
        "http://c.com/de": ("c.com", "/de", None, "allow"),
        f"http://{'a.' * 9000}com/fr/": (
            f"{'a.' * 9000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(n % 3 or None, url, None) for n, url in enumerate(cases)] * 2
    verdicts_df = native_only(
        filter_urls(
            make_docs_df(spark, pages, PAGES_SCHEMA),
            create_rule_table(spark, URL_RULES),
        )
    )
    assert collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == sort_rows((page_id, *cases[url]) for page_id, url, _ in pages)


def test_site_with_many_rules_matches_brute_force_search(
    spark, monkeypatch, native_only
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)
    hosts = ("example", "hot.example", "a.hot.example")

    def generate_host_and_path():
        return rng.choice(hosts), "/" + "".join(
            rng.choices("ab/é🙂", k=rng.randint(0, 6))
        )

    def find_best_rule(host, path):
        matching_rules = (
            (len(domain + prefix), action == "allow", domain + prefix, action)
            for action, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        )
        return max(matching_rules)[2:]

    rules = [
        (rng.choice(("allow", "block")), *generate_host_and_path()) for _ in range(2000)
    ]
    parts_by_url = {
        f"http://{host}{path}": (host, path)
        for host, path in (generate_host_and_path() for _ in range(300))
    }
    matched_df = match_rules(
        make_docs_df(spark, zip(parts_by_url), "url string", ()),
        create_rule_table(spark, rules),
    )
    assert collect_sorted_rows(
        native_only(matched_df), "url", "rule", "action"
    ) == sort_rows(
        (url, *find_best_rule(*parts)) for url, parts in parts_by_url.items()
    )


def test_blocks_propagate_to_aliases_unless_one_is_allowed(spark, native_only):
    rules = [
        ("block", "bad.example", None),
        ("allow", "good.example", "/"),
        ("block", None, "/"),
    ]
    rules += [
        ("block", "tie.example", "/"),
        ("allow", "TIE.example", "/"),
        (None, "example", "/"),
    ]
    cases = [
        (
            "http://mirror.example/a",
            make_canonical_link("https://bad.example/1"),
            "block",
            "alias",
        ),
        ("http://www.mirror.example/a/?utm_source=x", "", "block", "alias"),
        ("http://hop.example/0", "", "block", "alias"),
        ("http://mirror.example/b", "x" * 500_000, "allow", "default"),
        (
            "http://bad.example/2",
            make_canonical_link("//shared.example/"),
            "block",
            "rule",
        ),
        (
            "http://shared.example/",
            make_canonical_link("http://good.example/"),
            "allow",
            "alias",
        ),
        (
            "http://good.example/3",
            make_canonical_link("http://bad.example/3"),
            "allow",
            "rule",
        ),
        ("http://tie.example/", make_canonical_link(""), "allow", "rule"),
        (None, make_canonical_link("http://bad.example/1"), "allow", "default"),
    ]
    redirects = [(f"http://hop.example/{n}", f"{n + 1}") for n in range(8)]
    redirects += [("http://hop.example/8", "http://mirror.example/a#x")]
    redirects += [(None, "/"), ("http://a/", None)]
    verdicts_df = filter_urls(
        make_docs_df(
            spark, [(n, *case[:2]) for n, case in enumerate(cases)], PAGES_SCHEMA
        ),
        create_rule_table(spark, rules),
        make_docs_df(spark, redirects, "url string, target string"),
        assume_conventions=True,
    )
    assert collect_sorted_rows(
        native_only(verdicts_df), "page_id", "verdict", "decided_by"
    ) == [(n, *case[2:]) for n, case in enumerate(cases)]


def test_verdicts_on_random_graph_match_union_find(spark):
    rng, n_sites = random.Random(2), 400
    actions = {
        n: rng.choice(["allow", "block", "block"])
        for n in rng.sample(range(n_sites), 70)
    }
    edges = [(rng.randrange(300), rng.randrange(n_sites)) for _ in range(190)]
    parent = list(range(n_sites))

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    def reference_verdict(node):
        inherited_actions = [
            action
            for other, action in actions.items()
            if find_root(other) == find_root(node)
        ]
        if node in actions:
            return actions[node], "rule"
        return (
            (min(inherited_actions), "alias")
            if inherited_actions
            else ("allow", "default")
        )

    for src, dst in edges:
        parent[find_root(src)] = find_root(dst)
    make_url = "http://site{}.example/".format
    pages = [(n, make_url(n), None) for n in range(300)]
    pages += [
        (src, make_url(src), make_canonical_link(make_url(dst)))
        for src, dst in edges[::2]
    ]
    verdicts_df = filter_urls(
        make_docs_df(spark, pages, PAGES_SCHEMA),
        create_rule_table(
            spark, [(action, f"site{n}.example", "/") for n, action in actions.items()]
        ),
        make_docs_df(
            spark,
            [(make_url(src), make_url(dst)) for src, dst in edges[1::2]],
            "url string, target string",
        ),
    )
    expected = sort_rows((n, *reference_verdict(n)) for n, _, _ in pages)
    assert (
        collect_sorted_rows(verdicts_df, "page_id", "verdict", "decided_by") == expected
    )


def test_resolve_url_matches_urljoin(spark):
    base = "https://a.example/b/c/d?q=1"
    links = ["g", "./g", "g/", "/g", "//g/h", "?y", "g?y/../x#s", ""]
    links += [".", "..", "../g", "../../../g"]
    resolved = apply_column_function(
        spark, lambda link: resolve_url(F.lit(base), link), [*links, "ftp://x/"]
    )
    assert resolved == [urljoin(base, link) for link in [*links, "ftp://x/"]]


def test_extracts_aliases_only_from_active_canonical_and_refresh_tags(spark):
    cases = {
        "<LINK href='/a?x=1&amp;y=2' REL=canonical>": ["/a?x=1&y=2"],
        """<meta http-equiv="Refresh" content="0; URL='/b'"/>""": ["/b"],
        '<link rel="stylesheet" href="/c"><a rel="canonical" href="/c">': [],
        f"<!-- {make_canonical_link('/d')} --><script>'{make_canonical_link('/d')}'</script>{make_canonical_link('/e')}": [
            "/e"
        ],
    }
    assert apply_column_function(spark, declared_aliases, list(cases)) == list(
        cases.values()
    )


def test_empty_tables(spark):
    assert (
        filter_urls(
            make_docs_df(spark, [], PAGES_SCHEMA), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    pages_df = make_docs_df(spark, [(1, "http://a/b", "")], PAGES_SCHEMA)
    verdicts_df = filter_urls(pages_df, create_rule_table(spark, []), default="block")
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [(None, "block")]
