"""Tests for point-in-time URL filtering of page captures. All hosts and lists are synthetic."""

import random
from datetime import datetime, timedelta

from ridelake.llm.url_filter import classify_captures, build_validity_intervals
from tests.llm.corpus import assert_no_python_udfs, add_conflicting_columns
from tests.support import values

LIST_ENTRIES_DDL = "list_name string, effect string, pattern string, dated_at timestamp_ntz, listed boolean"


def day_to_timestamp(day: int | None) -> datetime | None:
    return None if day is None else datetime(2020, 1, 1) + timedelta(days=day)


def entries(spark, rows):
    timestamped_rows = [
        (*entry, day_to_timestamp(day), listed) for *entry, day, listed in rows
    ]
    return spark.createDataFrame(timestamped_rows, LIST_ENTRIES_DDL)


def make_captures_df(spark, rows):
    timestamped_rows = [
        (page_id, url, day_to_timestamp(day)) for page_id, url, day in rows
    ]
    schema = "page_id bigint, url string, fetched_at timestamp_ntz"
    return add_conflicting_columns(spark.createDataFrame(timestamped_rows, schema))


def collect_verdicts(
    spark, changelog, captures: list[tuple[str | None, int | None]]
) -> list[str]:
    captures_df = make_captures_df(
        spark, [(n, *capture) for n, capture in enumerate(captures)]
    )
    classified_df = classify_captures(captures_df, entries(spark, changelog))
    assert_no_python_udfs(classified_df)
    return [verdict for _, verdict in values(classified_df, "page_id", "verdict")]


def test_validity_intervals_ignore_no_op_and_invalid_entries(spark):
    changes = [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
        (4, False),
        (5, False),
        (5, True),
    ]
    changelog = [
        ("l", "block", "A.example/", *change)
        for change in [*changes, (None, False), (9, None)]
    ]
    changelog += [("l", "block", None, 1, True), ("l", "maybe", "b.example", 1, True)]
    assert values(build_validity_intervals(entries(spark, changelog))) == [
        ("a.example", "l", "block", day_to_timestamp(1), day_to_timestamp(3)),
        ("a.example", "l", "block", day_to_timestamp(5), None),
    ]


def test_validity_interval_includes_start_and_excludes_end(spark):
    changelog = [
        ("l", "block", "a.example", day, listed)
        for day, listed in [(1, True), (3, False), (5, True)]
    ]
    verdicts = collect_verdicts(
        spark, changelog, [("http://a.example", day) for day in (0, 1, 2, 3, 5, 999)]
    )
    assert [verdict == "blocked" for verdict in verdicts] == [
        False,
        True,
        True,
        False,
        True,
        True,
    ]


def test_patterns_match_subdomains_and_subpaths_and_most_specific_wins(spark):
    changelog = [
        ("spam", "block", "bad.example", 0, True),
        ("spam", "block", "https://www.ok.example/Shop/", 0, True),
        (None, "block", "[::1]", 0, True),
        ("reviewed", "allow", "news.bad.example", 0, True),
        ("spam", "block", "news.bad.example", 0, True),
    ]
    expected = {
        " HTTPS://me:pw@Deep.BAD.example.:8080/x?y#z ": "blocked",
        "bad.example": "blocked",
        "http://ok.example@bad.example/": "blocked",
        "http://[::1]:80/": "blocked",
        "http://ok.example//shop/cart?id=1": "blocked",
        "http://ok.example/shop" + "/a" * 50_000: "blocked",
        "http://notbad.example/bad.example": "unlisted",
        "http://bad.example.org": "unlisted",
        "http://ok.example/shopping?/shop": "unlisted",
        "http://news.bad.example/today": "allowed",
        "no host here": "invalid",
        "http:///shop": "invalid",
        "": "invalid",
        None: "invalid",
    }
    captures = [*((url, 1) for url in expected), ("bad.example", None)]
    assert collect_verdicts(spark, changelog, captures) == [
        *expected.values(),
        "undated",
    ]


def test_skewed_host_with_many_intervals_matches_changelog_replay(spark, either_join):
    rng = random.Random(1)
    hosts = ["hot.example"] * 5 + [f"site{n}.example" for n in range(10)]
    changelog = [
        (rng.choice("kl"), "block", rng.choice(hosts), day, rng.random() < 0.4)
        for day in rng.choices(range(200), k=600)
    ]
    captures = [
        (f"http://m.{rng.choice(hosts)}/", rng.randrange(220)) for _ in range(1500)
    ]

    def replay_changelog(url: str, day: int) -> str:
        history = sorted(
            e[3:] + e[:1] for e in changelog if f".{e[2]}/" in url and e[3] <= day
        )
        return (
            "blocked"
            if any({name: listed for _, listed, name in history}.values())
            else "unlisted"
        )

    assert collect_verdicts(spark, changelog, captures) == [
        replay_changelog(*capture) for capture in captures
    ]


def test_deduplicates_captures_and_handles_empty_inputs(spark):
    duplicates = [(1, "a.example", 1)] * 2
    captures_df = make_captures_df(
        spark, [*duplicates, (1, "b.example", 1), (None, "a.example", 1)]
    )
    entries_df = entries(spark, [("l", "block", "a.example", 0, True)] * 2)
    assert values(classify_captures(captures_df, entries_df), "page_id", "verdict") == [
        (1, "blocked"),
        (1, "unlisted"),
        (None, "blocked"),
    ]
    assert (
        values(classify_captures(captures_df, entries(spark, [])), "verdict")
        == ["unlisted"] * 3
    )
    assert values(classify_captures(make_captures_df(spark, []), entries_df)) == []
