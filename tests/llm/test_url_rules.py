import random

from pyspark.sql import functions as F

from callsift.llm import queries, queries_sql
from callsift.llm.url_rules import apply_url_rules
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.corpus import preserves_input_columns, with_conflicting_columns


def make_pages(spark, rows):
    return spark.createDataFrame(list(rows), "page_id bigint, url string")


def make_rules(spark, rows):
    return spark.createDataFrame(list(rows), "host string, path string, verdict string")


def test_nested_rules_match_brute_force_across_many_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 23)
    rng = random.Random(4)

    def generate_host_and_path():
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "b", "1", "é"], k=rng.randint(1, 4))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(300)
    }
    urls = [generate_host_and_path() for _ in range(1500)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )

    pages_df = make_pages(
        spark, ((n, f"https://{host}{path}?q=1") for n, (host, path) in enumerate(urls))
    )
    result_df = apply_url_rules(
        pages_df,
        make_rules(spark, ((*rule, verdict) for rule, verdict in rules.items())),
        default="block",
    )
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_same_rows(result_df.drop("url"), expected)


def test_skewed_url_is_spread_across_partitions(spark):
    pages_df = spark.range(8000).select(
        F.col("id").alias("page_id"), F.lit("http://hot.example.org/").alias("url")
    )
    result_df = apply_url_rules(pages_df, make_rules(spark, [("org", "/", "block")]))
    partition_counts = (
        result_df.filter("verdict = 'block'")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 8000
        and max(count for _, count in partition_counts) < 2000
    )


def test_handles_edge_cases_ties_and_column_name_conflicts(spark):
    rules = [
        ("Example.ORG", None, "allow"),
        ("example.org", "", "block"),
        ("", "", "block"),
        (None, "/", "block"),
    ]
    rules += [("net", "/", "block"), ("net", "/", "block"), ("com", "/", None)]
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/a", "", "", None, "allow"),
        ("HTTP://WWW.Example.org#x/y", "www.example.org", "", "example.org", "block"),
        (
            "http://badexample.org/A?u=ftp://a.net/",
            "badexample.org",
            "/A",
            None,
            "allow",
        ),
        ("http://É.net", "É.net", "", None, "allow"),
        ("http://a.com/", "a.com", "/", None, "allow"),
        ("x:///\n", "", "/\n", None, "allow"),
        *[("://a.net/" + "p" * 100_000, "a.net", "/" + "p" * 100_000, "net/", "block")]
        * 2,
    ]
    pages_df = with_conflicting_columns(
        make_pages(spark, ((None, case[0]) for case in cases)),
        "host",
        "verdict",
        "page",
    )
    result_df = apply_url_rules(pages_df, make_rules(spark, rules))
    assert_same_rows(result_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert preserves_input_columns(result_df.collect())
    assert apply_url_rules(pages_df, make_rules(spark, [])).filter(
        "rule IS NULL"
    ).count() == len(cases)
    assert apply_url_rules(make_pages(spark, []), make_rules(spark, rules)).isEmpty()


def test_canonical_matching_normalizes_equivalent_urls(spark):
    rules_df = make_rules(
        spark,
        [("a.net", "/", "block"), ("a.net", "/en/", "allow"), ("[::1]", "/é", "block")],
    )
    # The usernames and password are dummy test values.
    cases = [
        ("http://a.net", "a.net/"),
        ("http://www.A.net.:8080/x", "a.net/"),
        ("http://me:secret@a.net:/", "a.net/"),
        ("http://a.net@b.org/", None),
        ("http://a.net/en/../de/", "a.net/"),
        ("http://a.net/en/%2E%2e", "a.net/"),
        ("http://a.net/en", "a.net/"),
        ("http://a.net//./%65n/x/..", "a.net/en/"),
        ("http://a.net/../../en/%ff%", "a.net/en/"),
        ("http://a.net" + "/x/.." * 50_000 + "/en/", "a.net/en/"),
        ("http://[::1]:80/%C3%A9t%C3%A9", "[::1]/é"),
        (None, None),
    ]
    pages_df = make_pages(spark, enumerate(url for url, _ in cases))
    canonical_df = apply_url_rules(pages_df, rules_df, canonical=True)
    literal_df = apply_url_rules(pages_df, rules_df)
    assert_same_rows(canonical_df.select("url", "rule"), cases)
    assert_same_rows(
        canonical_df.drop("rule", "verdict"), literal_df.drop("rule", "verdict")
    )
    assert literal_df.filter("page_id < 3 AND rule IS NOT NULL").isEmpty()


def test_sample_page_verdicts_match_reference_sql(spark, medium_tables):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_tables),
        queries_sql.URL_VERDICTS,
        medium_tables,
    )
