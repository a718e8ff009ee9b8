"""Test URL classification with listed and mined rules, using synthetic URLs."""

import random
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
from pyspark.sql.functions import col, when

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import run_with_both_plans, pages, run_sql, table
from tillhouse.llm import queries, url_rules
from tillhouse.llm.url_rules import ALLOW, BLOCK


def make_labelled_urls(spark, rows):
    return table(spark, rows, url=pa.string(), verdict=pa.string())


def test_longest_listed_rule_takes_precedence_and_malformed_urls_are_allowed(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("x://net/", "net", "/", "net/", BLOCK),
        ("http://example.net?/en/", "example.net", "", None, ALLOW),
        ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
        ("http://É.org/fr/a://b", "É.org", "/fr/a://b", "org/fr/", ALLOW),
        (
            "http://example.com/de/" + "a/" * 50_000,
            "example.com",
            "/de/" + "a/" * 50_000,
        )
        + ("example.com/de/", BLOCK),
        *[(url, "", "", None, ALLOW) for url in ("example.net/", "", None, None)],
    ]
    empty_rules_df = url_rules.mine_rules(
        make_labelled_urls(spark, [(None, BLOCK), ("http://a.net/", None)])
    )
    pages_df = pages(spark, [(None, case[0], None) for case in cases])
    classified_df = url_rules.classify_urls(
        pages_df, empty_rules_df, queries.LISTED_RULES
    )
    assert_rows_equal(classified_df, [(None, *case[1:], None, None) for case in cases])
    assert url_rules.classify_urls(pages(spark, []), empty_rules_df).isEmpty()


def test_mined_rules_and_verdicts_match_brute_force(spark):
    rng, examples = random.Random(4), []
    for _ in range(600):
        host, path = rng.choice(["free", "news", "shop"]), rng.sample(
            ["bets", "maps", "tea"], 2
        )
        is_blocked = (host == "free" and "bets" in path) != (rng.random() < 0.05)
        tokens = sorted(
            [f"host:{host}", "host:example", *(f"path:{word}" for word in path)]
        )
        url = f"http://{host}.example/{'-'.join(path)}"
        examples.append((url, BLOCK if is_blocked else ALLOW, tokens))

    def list_itemsets(tokens):
        return [itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)]

    counts = Counter(
        (subset, verdict)
        for _, verdict, tokens in examples
        for subset in list_itemsets(tokens)
    )
    confident_rules = {
        itemset: (n / support, support, verdict, itemset)
        for (itemset, verdict), n in counts.items()
        if n / (support := counts[itemset, ALLOW] + counts[itemset, BLOCK]) >= 0.8
    }

    def is_redundant(confidence, _, verdict, itemset):
        subrules = (
            confident_rules[subset]
            for subset in list_itemsets(itemset)[:-1]
            if subset in confident_rules
        )
        return any(
            subrule[2] == verdict and subrule[0] >= confidence for subrule in subrules
        )

    rules = [rule for rule in confident_rules.values() if not is_redundant(*rule)]
    assert ("host:free", "path:bets") in [rule[3] for rule in rules if rule[2] == BLOCK]

    def mine_and_classify(session):
        rules_df = url_rules.mine_rules(
            make_labelled_urls(session, [example[:2] for example in examples])
        )
        pages_df = pages(
            session, [(n, example[0], "") for n, example in enumerate(examples)]
        )
        classified_df = url_rules.classify_urls(pages_df, rules_df).select(
            "page_id", "verdict", "mined_rule"
        )
        return collect_rows(
            rules_df.select("confidence", "support", "verdict", "words")
        ), collect_rows(classified_df)

    best_rules = [
        max(rule for rule in rules if set(rule[3]) <= set(tokens))
        for *_, tokens in examples
    ]
    for mined_rules, classified_rows in run_with_both_plans(spark, mine_and_classify):
        assert_rows_equal(mined_rules, [(*rule[:3], list(rule[3])) for rule in rules])
        assert_rows_equal(
            classified_rows,
            [(n, rule[2], " ".join(rule[3])) for n, rule in enumerate(best_rules)],
        )


def test_mines_jointly_predictive_tokens_from_long_urls(spark):
    # Twelve tokens correlated with BLOCK fill the baskets, and no rule reaches the minimum support
    # of five from the long URLs or the short URLs alone.
    query, examples, expected = "&".join("abcdefghijkl"), [], []
    for path in product(("red", "blue"), ("tea", "maps"), ("old", "new")):
        verdict = (ALLOW, BLOCK)[len({"red", "tea", "old"} & set(path)) % 2]
        url = f"http://example/{'/'.join(path)}"
        examples += [(f"{url}?{query}", verdict)] * 3 + [(url, verdict)] * 2
        expected.append((sorted(f"path:{word}" for word in path), verdict, 5, 1.0))
    examples += [(f"http://example/?{query}", BLOCK), ("http://example/", ALLOW)] * 4

    def collect_mined_rules(session):
        return collect_rows(
            url_rules.mine_rules(make_labelled_urls(session, examples)).drop("rarest")
        )

    for mined_rules in run_with_both_plans(spark, collect_mined_rules):
        assert len(mined_rules) == len(expected)
        assert_rows_equal(mined_rules, expected)


def test_sample_verdicts_match_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    result_df = queries.url_verdicts(spark, data_dir)
    listed_verdict = when(col("rule").isNotNull(), col("verdict"))
    pages_df = queries.read_table(spark, data_dir, "pages")
    expected = run_sql(queries.LISTED_VERDICTS_SQL, pages=pages_df)
    assert_rows_equal(
        result_df.select("page_id", "host", "path", "rule", listed_verdict), expected
    )
    assert {row.verdict for row in result_df.filter("rule IS NULL").collect()} == {
        ALLOW,
        BLOCK,
    }


def test_duplicate_labels_do_not_cause_join_fan_out(spark):
    hot_key_urls = [f"http://a.example/{'x' * n}/1" for n in range(1, 60)]
    other_urls = [f"http://a.example/{suffix}" for suffix in ("2", "3", "4", "none")]
    rows = [
        (id, url, None)
        for id, url in enumerate([*hot_key_urls, *other_urls, "http://b.net/2", None])
    ]
    label_rows = [*[(1, 1, 1)] * 60, (2, 1, 0), (3, None, None), (None, 0, 1)]
    labels_df = spark.createDataFrame(
        label_rows, "doc_id bigint, quality int, toxic int"
    )
    expected = [
        *((url, BLOCK) for url in [*hot_key_urls, "http://b.net/2"]),
        (other_urls[0], ALLOW),
    ]
    assert_rows_equal(
        queries.labelled_urls(pages(spark, rows), labels_df).drop("doc_id"), expected
    )
